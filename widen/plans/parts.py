"""Stored tables in parts, so that an update rewrites only the parts that hold its keys.

Every row lies in the part that its key's hash names. An update writes new contents of the parts it
touches to a fresh folder and then, in one file, a new list of where every part now lies. Readers go
by the newest list, so a run that fails before writing it leaves the table as it was.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widen.session import path_exists


def part_of(keys: list[str], n_parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_parts)).cast("int")


#: A part's path is NULL if it has no rows; its mark is whatever its writer wants to know of it in the next run.
LISTS = "version long, part int, path string, mark string"


def newest_list(spark: SparkSession, root: str) -> dict[int, tuple[str | None, str | None]]:
    """(path, mark) of each part of the table under ``root``."""
    if not path_exists(spark, f"{root}/lists"):
        return {}
    lists = spark.read.schema(LISTS).parquet(f"{root}/lists")
    newest = lists.agg(F.max("version")).first()[0]
    return {r["part"]: (r["path"], r["mark"]) for r in lists.where(F.col("version") == newest).collect()}


def current_parts(spark: SparkSession, root: str) -> dict[int, str]:
    """Where each part of the table under ``root`` lies; a part without rows is missing."""
    return {part: path for part, (path, _) in newest_list(spark, root).items() if path}


def read_parts(spark: SparkSession, root: str, schema: str | StructType, only: set[int] | None = None) -> DataFrame:
    """The table's rows, or those of some parts."""
    paths = [path for part, path in current_parts(spark, root).items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_parts(spark: SparkSession, root: str, rows: DataFrame, marks: dict[int, str | None]) -> None:
    """Make ``rows``, which name their part in the column ``part``, the new contents of the parts in ``marks``."""
    fresh = f"{root}/parts/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy("part").parquet(fresh)
    parts = newest_list(spark, root)
    for part, mark in marks.items():
        path = f"{fresh}/part={part}"
        parts[part] = (path if path_exists(spark, path) else None, mark)
    version = time.time_ns()
    (spark.createDataFrame([(version, part, *found) for part, found in parts.items()], LISTS)
     .coalesce(1).write.mode("append").parquet(f"{root}/lists"))


def update_parts(spark: SparkSession, root: str, schema: str, keys: list[str], rows: DataFrame,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], n_parts: int = 64) -> set[int]:
    """Replace the parts that hold the keys of ``rows`` by ``merge(their stored rows, rows)``; returns those parts.

    ``n_parts`` must stay the same for a table's whole life. No rows change nothing.
    """
    part = part_of(keys, n_parts)
    touched = {r[0] for r in rows.select(part).distinct().collect()}  # at most n_parts numbers
    if touched:
        merged = merge(read_parts(spark, root, schema, touched), rows)
        replace_parts(spark, root, merged.withColumn("part", part).repartition("part", *keys), dict.fromkeys(touched))
    return touched
