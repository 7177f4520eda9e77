"""What a new delivery of the tables changed against an old one, key by key and column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.columns import hash_pieces
from widen.sources.deliveries import Delivery, read_delivered
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES


def _differs(columns: list[str]) -> Column:
    """Whether the values of ``columns`` over a group's old rows differ from those over its new ones, repeats counted."""
    return reduce(Column.__or__, (F.sum(F.col("_sign") * piece) != 0 for piece in hash_pieces(columns)))


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per value of the first column whose rows differ between ``old`` and ``new``.

    Rows are compared by sums of their hashes, so a key with very many rows is compared in many tasks. Only
    rows of keys that differ though they have as many rows as before are looked at column by column: with more
    or fewer rows, all columns differ. Both kinds of keys take ``change`` from the same sums, so Spark gathers
    these once for both.
    """
    columns, key = old.columns, old.columns[0]
    rows = old.withColumn("_sign", F.lit(-1)).unionByName(new.withColumn("_sign", F.lit(1)))
    change = (F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
              .when(F.col("_differs") | (F.col("n_old") != F.col("n_new")), "altered"))
    keys = (rows.groupBy(F.col(key).alias("row_key"))
            .agg(F.count_if(F.col("_sign") < 0).alias("n_old"), F.count_if(F.col("_sign") > 0).alias("n_new"),
                 _differs(columns).alias("_differs"))
            .select("row_key", change.alias("change"), "n_old", "n_new").where("change IS NOT NULL"))
    altered = F.array_compact(F.array(*(F.when(_differs([c]), F.lit(c)) for c in sorted(columns[1:]))))
    same_number = (rows.join(keys.where("n_old = n_new"), F.col(key).eqNullSafe(F.col("row_key")))
                   .groupBy("row_key", "change", "n_old", "n_new").agg(altered.alias("altered_columns")))
    every = F.array(*map(F.lit, sorted(columns)))
    return keys.where("n_old != n_new").withColumn(
        "altered_columns", F.when(F.col("change") == "altered", every).otherwise(F.array().cast("array<string>"))).unionAll(same_number)


def delivery_changes(spark: SparkSession, old: Delivery, new: Delivery) -> DataFrame:
    """The changes of all twelve tables; equal deliveries give no rows, whatever their formats."""
    tables = (table_changes(read_delivered(spark, old, name), read_delivered(spark, new, name))
              .select(F.lit(name).alias("table_name"), "*") for name in BANK_TABLES + MOVIE_TABLES)
    return reduce(DataFrame.unionByName, tables)
