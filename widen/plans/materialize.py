"""How a model's result is kept: as a stored table, a view, or not at all.

* ``table``     - computed once and stored, replacing the previous contents;
* ``view``      - a named definition that stores no rows and is re-read from
  the base tables every time it is queried, within the session or, when
  published from SQL text by ``publish_lasting_view``, by any later one;
* ``ephemeral`` - nothing is stored or registered: the lazy DataFrame is
  inlined into whatever consumes it, and Catalyst optimises the whole.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODES = ("table", "view", "ephemeral")


def quoted(name: str) -> str:
    """A table name, with or without its database, as SQL text names it."""
    return ".".join(f"`{part}`" for part in name.split("."))


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing its contents; returns the table.

    The rows go to a fresh version folder under the warehouse and the table is
    pointed at it in one catalog update (see ``swap_table_contents``), so
    readers never see a half-written table, a failed run leaves the previous
    contents in place, and a table whose files outlived its catalog entry is
    simply re-registered.
    """
    spark = df.sparkSession
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/widen_tables/{name}"
    return swap_table_contents(spark, name, df, root)


def publish_view(spark: SparkSession, name: str, sql_text: str) -> DataFrame:
    """Create or replace temporary view ``name`` from SQL text.

    The text (not an analysed plan) is kept, so each read re-resolves the
    tables and re-lists their files: the view always shows current data.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql_text}")
    return spark.table(name)


def unregister(spark: SparkSession, name: str) -> None:
    """Take view or table ``name`` out of the catalog, if it is there. The files of a table stay where they are;
    a table whose files Spark would delete with it is an error."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise ValueError(f"{name} is a table whose rows would be lost; move it or choose another name")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {quoted(name)}")


def publish_lasting_view(spark: SparkSession, name: str, sql_text: str) -> DataFrame:
    """Create or replace view ``name`` in the catalog, where every session that shares the catalog can read it.

    It takes the place of a stored table of that name. The text may name no temporary views.
    """
    spark.sql(sql_text)  # fails before anything is replaced, if the text doesn't fit its tables
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        unregister(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {sql_text}")
    return spark.table(name)


def materialize(df: DataFrame, name: str, mode: str = "table") -> DataFrame:
    """Keep a model's result by ``mode`` (one of ``MODES``)."""
    if mode == "table":
        return store_table(df, name)
    if mode == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if mode == "ephemeral":
        return df
    raise ValueError(f"unknown materialisation {mode!r}; expected one of {MODES}")


def swap_table_contents(spark: SparkSession, name: str, df: DataFrame, versions_root: str) -> DataFrame:
    """Replace the rows of table ``name`` with ``df`` in one catalog update.

    ``df`` is written to a fresh folder below ``versions_root``; only then is
    the table pointed at it. A run that fails while writing leaves the table as
    it was, and ``df`` may read the table's current contents.
    """
    version = f"{versions_root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary:
        spark.catalog.dropTempView(name)  # a view of the same name gives way to the stored table
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW":
        unregister(spark, name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {quoted(name)} USING parquet LOCATION '{version}'")
    return spark.table(name)


def upsert_table(spark: SparkSession, name: str, updates: DataFrame, keys: list[str],
                 versions_root: str) -> DataFrame:
    """Merge ``updates`` into table ``name`` by ``keys`` (NULL-safe): stored rows
    with a key in ``updates`` are replaced, others kept, new keys inserted.

    Only the anti-join of the stored rows against the update keys and the
    union cross the network; ``updates`` must hold one row per key.
    """
    if spark.catalog.tableExists(name):
        current = spark.table(name)
        update_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
        cond = [current[k].eqNullSafe(update_keys[f"_u_{k}"]) for k in keys]
        kept = current.join(update_keys, cond, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    else:
        merged = updates
    return swap_table_contents(spark, name, merged, versions_root)


def reattach_table(spark: SparkSession, name: str, versions_root: str) -> None:
    """Register table ``name`` again from its newest complete version, if the catalog has lost it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(versions_root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not spark.catalog.tableExists(name) and files.exists(path):
        versions = [status.getPath() for status in files.listStatus(path)]
        complete = sorted(v.toString() for v in versions if files.exists(v.suffix("/_SUCCESS")))
        if complete:
            spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{complete[-1]}'")
