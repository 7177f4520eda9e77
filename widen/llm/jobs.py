"""The operators applied to whole tables: each job takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.llm.contamination import contaminated_texts
from widen.llm.conversations import repaired_conversations, transcript_digests
from widen.llm.filling import filled_sequences
from widen.llm.labelled import held_out
from widen.llm.neighbours import nearest_neighbours
from widen.llm.packing import packed_sequences
from widen.llm.periods import repeated_runs
from widen.llm.pii import KINDS, personal_data
from widen.llm.quality import quality_model, quality_scores
from widen.llm.simhash import near_duplicates
from widen.llm.suffixes import repeated_passages
from widen.llm.tokens import token_counts
from widen.llm.toxicity import toxicity_model, toxicity_scores
from widen.llm.urls import judge_urls

#: Sites and their sections that are taken into the corpus or left out.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The BPE file `name` in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document, what is left once every 50-byte string stays only where it came first."""
    return repeated_passages(read(spark, base, "documents")).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")


def benchmark_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items, and in which items."""
    found = contaminated_texts(read(spark, base, "documents"), read(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def token_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    return token_counts(read(spark, base, "documents"), vocabulary())


def url_verdicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page may be used, by its site and section."""
    return judge_urls(read(spark, base, "pages"), URL_RULES)


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = read(spark, base, "documents"), read(spark, base, "labels")
    scores = toxicity_scores(docs, toxicity_model(docs, labels.where(~held_out("doc_id"))))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, labels = read(spark, base, "documents"), read(spark, base, "labels")
    scores = quality_scores(docs, quality_model(docs, labels.where(~held_out("doc_id"))))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences of 1,024 tokens."""
    pieces = packed_sequences(read(spark, base, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def filled_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    """Which document, or part of a long one, lies where in sequences of 2,048 tokens."""
    pieces = filled_sequences(read(spark, base, "documents"), vocabulary(name="word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    return near_duplicates(read(spark, base, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(read(spark, base, "documents")).select(
        "doc_id", *map(count, KINDS),
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def listed(spans: str) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation, what its repair costs, and a digest of the repaired one.

    All ids in `conversations` are reported, also those without turns.
    """
    repair = repaired_conversations(turns)
    digests = transcript_digests(repair.turns)
    every, report = conversations.select(F.col("conv_id").alias("id")).distinct(), repair.report
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (every.join(report, every["id"].eqNullSafe(report["conv_id"]), "left").drop("conv_id")
            .join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left")
            .select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document, how many runs of repeated words it has, the longest, and digests of the runs and of
    the text without repetitions."""
    found = repeated_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, length, period = (longest[c] for c in ("col2", "length", "col3"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"),
        (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
