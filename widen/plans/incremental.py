"""Incremental upkeep of stored tables as new source rows arrive.

A run processes only the source files that arrived since the previous run
(tracked in a streaming checkpoint folder), using Structured Streaming with
``trigger(availableNow=True)`` as a scheduled incremental batch:

* the credits table is append-only: a file sink commits each batch's files
  atomically, so a failed run leaves no partial rows behind;
* the ledger is upserted by (trans_id, client_id): each batch's rows are
  merged into a new version of the table and the catalog entry is switched
  to it in one step, so a failed run leaves the previous version in place.

A run with nothing new commits nothing and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widen.plans.bank import DEFAULT_CUTOFF, bank_ledger
from widen.plans.materialize import reattach_table, swap_table_contents
from widen.session import lasting_state
from widen.sources.tables import read_tables
from widen.streaming.jobs import start_movie_credits
from widen.streaming.sources import read_stream

LEDGER_KEY = ["trans_id", "client_id"]


POSITION = ["_file", "_row"]


def last_in_table_order(rows: DataFrame) -> DataFrame:
    """One row per (trans_id, client_id): the one from the last transaction row in table order
    (file name, then row index). As the position is stored too, it decides alike within a run and
    between runs."""
    best = F.max(F.struct(*POSITION, F.struct(*rows.columns).alias("v"))).alias("b")
    return rows.groupBy(*LEDGER_KEY).agg(best).select("b.v.*")


def ledger_rows(trans_batch: DataFrame, dims: dict[str, DataFrame], cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Ledger rows of a batch of positioned transactions, with their positions."""
    return bank_ledger(trans_batch, dims["account"], dims["district"], dims["disp"], dims["client"],
                       cutoff, carry=("trans_id", *POSITION))


def start_ledger_increments(spark: SparkSession, base: str, table_name: str, versions_root: str,
                            checkpoint_dir: str, cutoff: str = DEFAULT_CUTOFF,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge the ledger rows of newly arrived transaction files into ``table_name``."""
    trans = read_stream(spark, base, "trans", max_files_per_trigger, with_position=True)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        dims = read_tables(spark, base, ("account", "district", "disp", "client"))
        rows = ledger_rows(batch, dims, cutoff)
        if spark.catalog.tableExists(table_name):
            rows = spark.table(table_name).unionByName(rows)
        swap_table_contents(spark, table_name, last_in_table_order(rows), versions_root)

    return (trans.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def run_ledger_increment(spark: SparkSession, base: str, table_name: str, state_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One incremental run of the ledger; ``state_dir`` holds progress and versions."""
    reattach_table(spark, table_name, f"{state_dir}/versions")
    query = start_ledger_increments(spark, base, table_name, f"{state_dir}/versions",
                                    f"{state_dir}/checkpoint", cutoff)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.table(table_name).drop(*POSITION)


def run_credits_increment(spark: SparkSession, base: str, table_name: str, state_dir: str) -> DataFrame:
    """One incremental run of the credits table; ``state_dir`` holds progress and data."""
    data_dir = f"{state_dir}/data"
    query = start_movie_credits(spark, base, data_dir, f"{state_dir}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not spark.catalog.tableExists(table_name):
        spark.sql(f"CREATE TABLE `{table_name}` USING parquet LOCATION '{data_dir}'")
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def bank_ledger_incremental_job(spark: SparkSession, base: str, name: str = "bank_ledger_live") -> DataFrame:
    """Bring the ledger over ``base`` up to date: only transactions that came since the last call are read."""
    return run_ledger_increment(spark, base, *lasting_state(spark, name, base, "trans"))


def movie_credits_incremental_job(spark: SparkSession, base: str, name: str = "movie_credits_live") -> DataFrame:
    """Bring the credits table over ``base`` up to date with the role rows that came since the last call."""
    return run_credits_increment(spark, base, *lasting_state(spark, name, base, "movie_roles"))
