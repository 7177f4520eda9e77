"""Histories of bookings: versions of corrected transactions, running balances, and unusual amounts.

One clearing account holds a large share of all bookings, so nothing here orders a whole account in one
task: bookings are ordered within a day, and only an account's daily totals, one row a day, are
gathered to carry sums from one day to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widen.functions.columns import normalised_text
from widen.plans.materialize import store_table
from widen.plans.parts import read_parts, update_parts
from widen.session import lasting_state
from widen.sources.tables import SCHEMAS, read_table, read_tables
from widen.streaming.sources import read_stream

TRANS_COLUMNS = SCHEMAS["trans"].names
CONTENTS = [c for c in TRANS_COLUMNS if c != "trans_id"]
VERSION_COLUMNS = ["trans_id", "version", *CONTENTS, "copies", "is_current"]
_TYPES = {f.name: f.dataType.simpleString() for f in SCHEMAS["trans"]} | {
    "version": "bigint", "copies": "bigint", "is_current": "boolean"}
VERSION_SCHEMA = ", ".join(f"{c} {_TYPES[c]}" for c in VERSION_COLUMNS)


def next_versions(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The version history after ``rows``, which have their place in the table in ``_file`` and ``_row``.

    A transaction's current version goes before its new rows, so versions don't depend on where one run
    ends and the next begins. Equal rows in a row are one version and add to its copies.
    """
    ids = rows.select(F.col("trans_id").alias("_id")).distinct()
    arrived = F.col("trans_id").eqNullSafe(F.col("_id"))
    contents = F.struct(*CONTENTS).alias("contents")
    last = (stored.where("is_current").join(ids, arrived, "left_semi")
            .select("trans_id", contents, "version", "copies", F.lit("").alias("_file"), F.lit(-1).cast("long").alias("_row")))
    new = rows.select("trans_id", contents, F.lit(0).cast("long").alias("version"), F.lit(1).cast("long").alias("copies"), "_file", "_row")
    whole = Window.partitionBy("trans_id")
    along = whole.orderBy("_file", "_row")
    changed = (~F.col("contents").eqNullSafe(F.lag("contents").over(along))).cast("long")
    versions = (last.unionByName(new).withColumn("changed", changed)
                .withColumn("version", F.sum("changed").over(along) + F.greatest(F.max("version").over(whole) - 1, F.lit(0)))
                .groupBy("trans_id", "version").agg(F.first("contents").alias("contents"), F.sum("copies").alias("copies"))
                .withColumn("is_current", F.col("version") == F.max("version").over(whole))
                .select("trans_id", "version", "contents.*", "copies", "is_current"))
    earlier = stored.where("not is_current").unionByName(stored.where("is_current").join(ids, arrived, "left_anti"))
    return earlier.select(VERSION_COLUMNS).unionByName(versions)


def run_version_history(spark: SparkSession, base: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the transactions that came since the last run; progress and history lie under ``state_dir``."""
    root = f"{state_dir}/history"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        update_parts(spark, root, VERSION_SCHEMA, ["trans_id"], batch, next_versions)

    query = (read_stream(spark, base, "trans", max_files_per_trigger, with_position=True).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, root, VERSION_SCHEMA)


def latest_deliveries(trans: DataFrame) -> DataFrame:
    """The last row of every trans_id in table order, which repeats or corrects the earlier ones."""
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), F.struct(*TRANS_COLUMNS).alias("t"))
    return trans.groupBy("trans_id").agg(F.max(place).alias("last")).select("last.t.*")


def running_balances(bookings: DataFrame) -> DataFrame:
    """``bookings`` with running_balance: the account's signed amounts so far, by date and trans_id.

    Credits add and all else subtracts. Sums run within each day; what earlier days add up to comes from
    one total a day.
    """
    credit = normalised_text(F.col("type")) == "credit"
    amount = F.coalesce("amount", F.lit(0.0))
    signed = bookings.withColumn("_signed", F.when(credit, amount).otherwise(-amount))
    days = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = (signed.groupBy("account_id", "date").agg(F.sum("_signed").alias("_day"))
              .withColumn("_before", F.coalesce(F.sum("_day").over(days), F.lit(0.0))).drop("_day"))
    day = Window.partitionBy("account_id", "date").orderBy("trans_id").rowsBetween(Window.unboundedPreceding, 0)
    return (signed.withColumn("_within", F.sum("_signed").over(day)).join(before, ["account_id", "date"])
            .withColumn("running_balance", F.round(F.col("_before") + F.col("_within"), 2)).drop("_signed", "_within", "_before"))


def account_bookings(trans: DataFrame, account: DataFrame) -> DataFrame:
    """The dated bookings of known accounts, each as last delivered."""
    return latest_deliveries(trans).where("date IS NOT NULL").join(account.select("account_id"), "account_id", "left_semi")


def account_clients(disp: DataFrame, client: DataFrame) -> DataFrame:
    """(client_id, account_id) of the accounts that known clients hold, once each."""
    return disp.select("client_id", "account_id").distinct().join(client.select("client_id"), "client_id", "left_semi")


def client_ledger_history(trans: DataFrame, account: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Every client's bookings on the accounts they hold, with a running balance per account."""
    holders, bookings = account_clients(disp, client), account_bookings(trans, account)
    return running_balances(bookings).join(holders, "account_id").select(
        "client_id", "account_id", "trans_id", "date", F.col("type").alias("type_trans"),
        "operation", "amount", "balance", "k_symbol", "bank", "account", "running_balance")


def unusual_bookings(trans: DataFrame, days: int = 365, least_history: int = 10, factor: float = 3.0) -> DataFrame:
    """Bookings whose amount exceeds the mean of their account's last ``days`` days (their own day left out)
    by more than ``factor`` standard deviations.

    The window slides over daily counts, means and squared deviations. These are taken from a mean
    of the account itself, so equal amounts have a deviation of exactly 0.
    """
    rows = trans.where("account_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL").select(TRANS_COLUMNS).distinct()
    daily = rows.groupBy("account_id", "date").agg(F.count("*").alias("n"), F.avg("amount").alias("mean"), F.var_pop("amount").alias("spread"))
    window = Window.partitionBy("account_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    near = F.col("mean") - F.col("pivot")
    past = (daily.withColumn("pivot", F.min("mean").over(Window.partitionBy("account_id")))
            .select("account_id", "date", "pivot", F.sum("n").over(window).alias("n_history"),
                    F.sum(F.col("n") * near).over(window).alias("total"),
                    F.sum(F.col("n") * (F.col("spread") + near * near)).over(window).alias("squares"))
            .where(F.col("n_history") >= least_history))
    mean = F.col("total") / F.col("n_history")
    deviation = F.sqrt(F.greatest(F.col("squares") / F.col("n_history") - mean * mean, F.lit(0.0)))
    limits = past.select("account_id", "date", (F.col("pivot") + mean).alias("usual_amount"),
                         (F.col("pivot") + mean + factor * deviation).alias("limit_amount"), "n_history")
    return (rows.join(limits, ["account_id", "date"]).where(F.col("amount") - F.col("limit_amount") >= 0.01)
            .select("trans_id", "account_id", "date", "amount", "usual_amount", "limit_amount", "n_history"))


def trans_version_history_job(spark: SparkSession, base: str, name: str = "trans_versions") -> DataFrame:
    """Bring the version history over ``base`` up to date and return it whole."""
    return run_version_history(spark, base, lasting_state(spark, name, base, "trans")[1])


def client_ledger_history_job(spark: SparkSession, base: str, table_name: str = "client_ledger_history") -> DataFrame:
    t = read_tables(spark, base, ("trans", "account", "disp", "client"))
    return store_table(client_ledger_history(t["trans"], t["account"], t["disp"], t["client"]), table_name)


def unusual_bookings_job(spark: SparkSession, base: str) -> DataFrame:
    return unusual_bookings(read_table(spark, base, "trans"))
