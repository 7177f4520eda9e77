"""Data-quality operators: exact duplicates, conflicting versions, rule checks.

All of them are aggregations or joins that Spark combines map-side, so a key
repeated a billion times costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widen.functions.columns import present_reasons


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULL equals NULL, text exact."""
    return df.distinct()


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys carried by at least two distinct rows: ``(key, versions, copies)``."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.count(F.lit(1)).alias("versions"),
                                       F.sum("_copies").cast("bigint").alias("copies"))
    return per_key.where(F.col("versions") >= 2).select(key, "versions", "copies")


def with_reasons(df: DataFrame, rules: Mapping[str, Column], name: str = "reasons") -> DataFrame:
    """Add the sorted names of the broken rules (empty when the row is clean)."""
    return df.withColumn(name, present_reasons(rules))


def split_by_reasons(checked: DataFrame, name: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """``(clean rows without the reasons column, rows with at least one reason)``."""
    clean = checked.where(F.size(name) == 0).drop(name)
    quarantine = checked.where(F.size(name) > 0)
    return clean, quarantine


def known_keys(parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL keys of a parent table with a ``flag`` column set true,
    ready to be left-joined: rows that find no partner are orphans."""
    return parent.where(F.col(key).isNotNull()).select(F.col(key).alias(flag + "_key")).distinct() \
        .withColumn(flag, F.lit(True))


def mark_orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true where ``column`` is NULL or names no parent row."""
    keys = known_keys(parent, parent_key, "_found_" + flag)
    joined = child.join(keys, child[column] == keys["_found_" + flag + "_key"], "left")
    return joined.withColumn(flag, F.col("_found_" + flag).isNull()).drop(
        "_found_" + flag, "_found_" + flag + "_key")
