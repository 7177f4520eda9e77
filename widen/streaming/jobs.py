"""Stream jobs: ledger, credits, lookups, validation, deduplication, latest balances.

Each ``start_*`` function starts a streaming query writing below ``out_dir``
with its progress in ``checkpoint_dir`` and returns the query; ``trigger``
defaults to ``availableNow`` (process what has arrived, then stop). Restarting
with the same checkpoint folder resumes where the previous run stopped: no
row is lost or written twice.

Static tables (accounts, districts, movies, ...) in stream-static joins are
scanned again for every micro-batch, over the files listed when the query
started; jobs routing through ``foreachBatch`` re-read them inside each batch,
so they also see files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widen.plans.bank import DEFAULT_CUTOFF, bank_ledger, lookup_account_for_trans
from widen.plans.materialize import reattach_table, upsert_table
from widen.plans.movies import movie_credits
from widen.plans.quality import check_trans
from widen.session import lasting_state, new_work_dir
from widen.sources.tables import read_table, read_tables
from widen.streaming.sources import read_stream

TRANS_COLUMNS = ["trans_id", "account_id", "date", "type", "operation", "amount", "balance",
                 "k_symbol", "bank", "account"]


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(out_dir)


def start_bank_ledger(spark: SparkSession, base: str, out_dir: str, checkpoint_dir: str,
                      cutoff: str = DEFAULT_CUTOFF, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ledger rows of arriving transactions; late rows are kept (no watermark)."""
    trans = read_stream(spark, base, "trans", max_files_per_trigger)
    t = read_tables(spark, base, ("account", "district", "disp", "client"))
    ledger = bank_ledger(trans, t["account"], t["district"], t["disp"], t["client"], cutoff)
    return _start(ledger, out_dir, checkpoint_dir, trigger)


def start_lookup_account(spark: SparkSession, base: str, out_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every arriving transaction enriched from its first account."""
    trans = read_stream(spark, base, "trans", max_files_per_trigger)
    out = lookup_account_for_trans(trans, read_table(spark, base, "account"))
    return _start(out, out_dir, checkpoint_dir, trigger)


def start_movie_credits(spark: SparkSession, base: str, out_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Credits rows of arriving role rows against the static movie tables."""
    roles = read_stream(spark, base, "movie_roles", max_files_per_trigger)
    t = read_tables(spark, base, ("movies", "movies_directors", "movies_genres", "directors", "actors"))
    credits = movie_credits(t["movies"], t["movies_directors"], t["movies_genres"], roles,
                            t["directors"], t["actors"])
    return _start(credits, out_dir, checkpoint_dir, trigger)


def start_trans_dedup(spark: SparkSession, base: str, out_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each distinct transaction row once, however late its resend arrives.

    The set of rows seen lives in the streaming state store (one entry per
    distinct row, hash-partitioned across the cluster); with no watermark it
    is never pruned, which is what "however late" asks for.
    """
    trans = read_stream(spark, base, "trans", max_files_per_trigger)
    return _start(trans.dropDuplicates(TRANS_COLUMNS), out_dir, checkpoint_dir, trigger)


def start_validate_trans(spark: SparkSession, base: str, clean_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route arriving transactions to clean and quarantine folders.

    Each micro-batch writes both outputs under ``batch=<id>`` with overwrite,
    so a batch replayed after a failure replaces its own partial output.
    """
    trans = read_stream(spark, base, "trans", max_files_per_trigger)

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = check_trans(batch, read_table(spark, base, "account")).persist()
        try:
            checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
                f"{clean_dir}/batch={batch_id}")
            checked.where(F.size("reasons") > 0).select("trans_id", "reasons").write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch={batch_id}")
        finally:
            checked.unpersist()

    writer = trans.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_latest_balance(spark: SparkSession, base: str, table_name: str, versions_root: str,
                         checkpoint_dir: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``table_name`` holding each account's latest balance.

    A streaming aggregation keeps the per-account maximum of
    (date, trans_id, balance) in the state store; each micro-batch's changed
    accounts are upserted into the table by account_id.
    """
    trans = read_stream(spark, base, "trans", max_files_per_trigger)
    latest = (trans.where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
              .groupBy("account_id").agg(F.max(F.struct("date", "trans_id", "balance")).alias("m"))
              .select("account_id", F.col("m.date").alias("last_date"), F.col("m.trans_id").alias("trans_id"),
                      F.col("m.balance").alias("balance")))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_table(spark, table_name, batch, ["account_id"], versions_root)

    writer = latest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------------------
# Jobs over a base location: run the stream over what has arrived, return its output.

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bank_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "stream_bank_ledger")
    _run(start_bank_ledger(spark, base, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_lookup_account_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "stream_lookup_account")
    _run(start_lookup_account(spark, base, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_movie_credits_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "stream_movie_credits")
    _run(start_movie_credits(spark, base, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_trans_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "stream_trans_dedup")
    _run(start_trans_dedup(spark, base, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_validate_trans_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "stream_validate_trans")
    _run(start_validate_trans(spark, base, f"{work}/clean", f"{work}/quarantine", f"{work}/checkpoint"))
    return read_batches(spark, f"{work}/quarantine", ["trans_id", "reasons"])


def read_batches(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Rows written by a foreachBatch router, without the batch partition column."""
    return spark.read.parquet(folder).select(*columns)


def stream_latest_balance_job(spark: SparkSession, base: str, name: str = "account_latest_balance_live") -> DataFrame:
    """Bring the balances over ``base`` up to date; a later call goes on where this one stopped."""
    table_name, state = lasting_state(spark, name, base, "trans")
    reattach_table(spark, table_name, f"{state}/versions")
    _run(start_latest_balance(spark, base, table_name, f"{state}/versions", f"{state}/checkpoint"))
    return spark.table(table_name)
