"""From raw documents to packed training sequences, as five stages over the whole corpus.

Every stage takes (spark, docs, folder of the tables) and returns a DataFrame, which is stored and
read again as the next stage's documents. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.llm.contamination import contaminated_texts
from widen.llm.jobs import read, vocabulary
from widen.llm.packing import packed_sequences
from widen.llm.pii import redact, span_model
from widen.llm.quality import good_enough, quality_model
from widen.llm.simhash import near_duplicates
from widen.session import new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that a classifier trained on the labels rejects."""
    return good_enough(docs, quality_model(docs, read(spark, base, "labels")))


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number for every row, which tells rows apart whose ids repeat or are NULL, and
    the name of that column, which no other column has.

    The rows are stored with it, as a second evaluation of `docs` might number them differently.
    """
    path, key = new_work_dir(spark, "numbered"), "row_key".ljust(1 + max(map(len, docs.columns)), "_")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: the one with the smallest id.

    Only texts decide what is a duplicate, so rows that share an id or have none are judged like
    all others; a row without an id is kept only if its whole group has none.
    """
    rows, key = numbered(spark, docs)
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.col(key).alias("key"))
    groups = near_duplicates(rows.select(place.alias("place"), "text"), id_column="place")
    others = groups.where("place.key != component_id.key").select(F.col("place.key").alias(key))
    return rows.join(others, key, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops the rows whose own text has passages of benchmark items, whatever their id."""
    rows, key = numbered(spark, docs)
    found = contaminated_texts(rows, read(spark, base, "benchmark"), id_column=key)
    return rows.join(found.where("n_hit > 0").select(key), key, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces personal data by its kind; n_chars follows the new text."""
    clean = redact(docs, span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of the documents in training sequences of 1,024 tokens, with their token ids."""
    return packed_sequences(docs, vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over `documents`; each result is stored in the shared folder for job state."""
    docs, folder = read(spark, base, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
