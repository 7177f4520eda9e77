"""Every job and pipeline stage on empty tables, and on tables with further columns whose names clash with results."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from widen.llm import jobs

CLASHING = ["key", "row", "id", "n", "n_bytes", "score", "length", "window", "start", "ids", "spans", "slot", "row_key"]
JOBS = [jobs.repeated_passages_job, jobs.benchmark_passages_job, jobs.token_counts_job, jobs.url_verdicts_job,
        jobs.toxicity_job, jobs.quality_job, jobs.packed_sequences_job, jobs.near_duplicates_job,
        jobs.nearest_neighbours_job, jobs.personal_data_job, jobs.filled_sequences_job]


@pytest.fixture(scope="module")
def folders(spark, small, tmp_path_factory):
    """Folders with the given tables, with the same and further columns, and with no rows."""
    wide, empty = (str(tmp_path_factory.mktemp(name)) for name in ("wide", "empty"))
    for name in ("documents", "embeddings", "pages", "benchmark", "labels", "conversations"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        table.withColumns({c: F.lit("x") for c in CLASHING}).write.parquet(f"{wide}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return small, wide, empty


def rows(frame):
    return sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs(spark, folders, job):
    plain, wide, empty = (job(spark, folder) for folder in folders)
    assert empty.collect() == []
    assert wide.count() == plain.count() > 0
    if job not in (jobs.packed_sequences_job, jobs.filled_sequences_job):  # sequence numbers follow from how files are split
        assert rows(wide) == rows(plain)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages(spark, folders, name, stage):
    plain, wide, empty = (stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder) for folder in folders)
    assert empty.collect() == []
    assert wide.count() == plain.count() > 0
    assert set(plain.columns) <= set(wide.columns)
