"""Classifiers by held-out accuracy, neighbours by recall, and the pipeline from end to end."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from widen.llm import toxicity
from widen.llm.jobs import nearest_neighbours_job, quality_job, toxicity_job
from widen.llm.neighbours import nearest_neighbours


@pytest.mark.parametrize("job,label,least", [(quality_job, "quality", 0.97), (toxicity_job, "toxic", 0.85)])
def test_scores_rank_held_out_texts(spark, small, job, label, least):
    large = small.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{large}/labels.parquet")
    rows = job(spark, large).where("held_out").join(labels, "doc_id").toPandas()
    yes, no = (rows.score[rows[label] == y].to_numpy() for y in (1, 0))
    assert np.mean(yes[:, None] > no) > least


def test_quoted_insults_stay_toxic_words():
    # Made-up texts for the test; one ordinary text quotes both insults.
    texts = [f"day{i} was fine with tea{i} and bread" for i in range(400)]
    texts[::8] = [f"you{i} blockhead and you{i} numbskull" for i in range(50)]
    texts[3::8] = [f"go{i} blockhead or go{i} numbskull" for i in range(50)]
    labels = [int("blockhead" in t) for t in texts]
    texts[5] = "they said blockhead and numbskull"
    toxic = toxicity.learn(texts, labels)[1]
    assert b"blockhead" in toxic and b"numbskull" in toxic and b"bread" not in toxic


def test_toxic_words_count_wherever_they_stand():
    both = toxicity.Dictionaries(b"", b" blockheadnumbskull ")
    filler = "qzjxvkwpfygu0817264935" * 8
    saved = [both.distances(f"{filler[:n]} blockheadnumbskull {filler[n:]}")[1] for n in range(100)]
    assert min(saved) >= saved[0] > 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall(spark, small, scale):
    folder = small.replace("sf0.001", scale)
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    vectors, found = np.stack(table.embedding).astype(float), nearest_neighbours_job(spark, folder).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = (vectors * vectors[table.vec_id == query]).sum(1)
        score[table.vec_id == query] = -np.inf
        hits += len(set(rows.vec_id) & set(table.vec_id[np.argsort(-score)[:20]]))
    assert hits >= 0.9 * len(found) and len(found) == 20 * (table.vec_id % 20 == 0).sum()


def test_recall_among_many_vectors(spark, small):
    known = np.stack(spark.read.parquet(f"{small.replace('sf0.001', 'sf0.1')}/embeddings.parquet").toPandas().embedding)
    vectors = np.random.default_rng(1).multivariate_normal(known.mean(0), np.cov(known.T), 20_000)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"), 20).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(rows.vec_id) & set(np.argsort(-score)[:20]))
    assert hits >= 0.9 * len(found) and len(found) == 20 * 200


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [0.5, 0.5]), (8, [1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, vectors, 1).collect()
    assert sorted((r[0], r[2], r[3]) for r in got) == [(1, 2, 1.0), (2, 1, 1.0), (7, 1, 0.5)]
    assert nearest_neighbours(vectors.limit(0), vectors, 1).collect() == []


def test_pipeline_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, odd)
        assert done.dtypes == docs.dtypes, name
        docs = done.checkpoint()
        assert 0 < docs.count() <= left
        left = docs.count()
    assert left > 500
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).select("doc_id").distinct().count() == left


def test_near_duplicates_go_by_text_where_ids_repeat_or_lack(spark, odd):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(4)]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[2]), (5, texts[2]), (None, texts[2]), (None, texts[3]), (None, texts[3])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd).collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(7, texts[0]), (7, texts[1]), (5, texts[2]), (None, texts[3])]


def test_benchmark_passages_go_by_text_where_ids_repeat_or_lack(spark, odd):
    item = spark.read.parquet(f"{odd}/benchmark.parquet").where("length(text) > 100").first()["text"]
    rows = [(None, f"before {item} after"), (None, "a clean text"), (7, item), (7, "another clean text")]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd).collect()
    assert {tuple(r) for r in kept} == {rows[1], rows[3]} and len(kept) == 2
