"""Wide tables without hand-written joins: the joins follow from links found in the tables' contents.

A column ``x_id`` links to a table whose first column is ``x_id`` too and identifies its rows: no NULL
and no value twice. As a link finds at most one row, following it never changes the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.plans.materialize import store_table
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, read_tables


def key_tables(tables: dict[str, DataFrame]) -> dict[str, str]:
    """From the name of an id column to the table it identifies; of several, the one that sorts first."""
    firsts = {name: df.columns[0] for name, df in tables.items() if df.columns[0].endswith("_id")}
    checks = [tables[name].select(F.col(c).alias("key")).groupBy("key").agg(F.count("*").alias("n"))
              .agg(F.coalesce(F.max((F.col("n") > 1) | F.isnull("key")), F.lit(False)).alias("broken"))
              .select(F.lit(name).alias("name"), "broken") for name, c in firsts.items()]
    broken = {r["name"] for r in reduce(DataFrame.unionAll, checks).collect() if r["broken"]}  # a row per table
    return {firsts[name]: name for name in sorted(firsts, reverse=True) if name not in broken}


def wide_table(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """The rows of ``root`` with the columns of every table its links lead to, directly or through others.

    Added columns carry the names of the link columns on the way. No way enters a table twice, and a
    table's own first column isn't followed, except the root's. Rows whose link finds nothing keep NULLs.
    """
    targets = key_tables(tables)

    def follow(wide: DataFrame, table: str, prefix: str, way: tuple[str, ...]) -> DataFrame:
        for column in tables[table].columns[0 if len(way) == 1 else 1:]:
            target = targets.get(column)
            if target and target not in way:
                found, link = tables[target], f"{prefix}{column}"
                named = found.select(F.col(column).alias("_key"), *(F.col(c).alias(f"{link}_{c}") for c in found.columns[1:]))
                wide = wide.join(named, F.col(f"`{link}`") == F.col("_key"), "left").drop("_key")
                wide = follow(wide, target, f"{link}_", (*way, target))
        return wide

    return follow(tables[root], root, "", (root,))


def wide_table_job(spark: SparkSession, base: str, root: str = "movie_roles") -> DataFrame:
    """Denormalise ``root`` and store it as ``wide_<root>``."""
    return store_table(wide_table(read_tables(spark, base, BANK_TABLES + MOVIE_TABLES), root), f"wide_{root}")
