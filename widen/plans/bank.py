"""Bank jobs: the wide transaction ledger and the smaller joins it is made of.

Tables: ``trans`` (bookings, by far the largest, with one clearing account
holding about a tenth of the rows), ``account``, ``district`` (77 rows),
``disp`` (who may use an account) and ``client``.

The ledger joins the dimensions to each other first and the transactions
once at the end: the fact table is filtered at the scan and shuffled a single
time (or not at all when adaptive execution measures the holder side small
enough to broadcast), instead of once per dimension. Inner joins are
associative, so the rows are the same as joining in table order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.lookup import cogroup_by_key, key_by, lookup_first
from widen.plans.materialize import store_table
from widen.sources.nested import flatten, nest_account_holders
from widen.sources.tables import BANK_TABLES, read_table, read_tables

DEFAULT_CUTOFF = "1998-12-01"
DISTRICT_ATTRIBUTES = [f"A{i}" for i in range(2, 17)]
TRANS_COLUMNS = ["trans_id", "account_id", "date", "type", "operation", "amount", "balance",
                 "k_symbol", "bank", "account"]


def recent_trans(trans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Transactions dated on or after ``cutoff``; NULL dates drop. Pushed to the scan."""
    return trans.where(F.col("date") >= F.lit(cutoff).cast("date"))


def register_staging(spark: SparkSession, tables: dict[str, DataFrame],
                     cutoff: str = DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """Register each table under its short logical name as a temporary view.

    ``trans`` is registered as its recent selection; the others unfiltered.
    Nothing is stored: the views are lazy plans inlined into their consumers.
    """
    staged = {}
    for name, df in tables.items():
        staged[name] = recent_trans(df, cutoff) if name == "trans" else df
        staged[name].createOrReplaceTempView(name)
    return staged


def ledger_holders(account: DataFrame, district: DataFrame, disp: DataFrame, client: DataFrame,
                   disp_type_alias: str | None = None) -> DataFrame:
    """Account x district x disp x client, the per-holder side of the ledger."""
    a = account.select("account_id", "district_id", "frequency")
    p = disp.select("account_id", "client_id", "type")
    c = client.select("client_id", "gender", "birth_date")
    joined = a.join(district, "district_id").join(p, "account_id").join(c, "client_id")
    if disp_type_alias:
        joined = joined.withColumn(disp_type_alias, F.col("type"))
    return joined


LEDGER_TRANS = ["date", "type_trans", "operation", "amount", "balance", "k_symbol", "bank", "account"]


def _holder_bookings(tables: dict[str, DataFrame], cutoff: str, carry: tuple[str, ...] = (),
                     disp_type_alias: str | None = None) -> DataFrame:
    """Recent transactions with the holders of their accounts; `type` is the holder's."""
    t = recent_trans(tables["trans"], cutoff).withColumnRenamed("type", "type_trans").select(
        *carry, "account_id", *LEDGER_TRANS)
    sides = (tables[name] for name in ("account", "district", "disp", "client"))
    return t.join(ledger_holders(*sides, disp_type_alias), "account_id")


def bank_ledger(trans: DataFrame, account: DataFrame, district: DataFrame, disp: DataFrame,
                client: DataFrame, cutoff: str = DEFAULT_CUTOFF, carry: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per recent transaction and holder of its account (29 columns).

    ``carry`` names further transaction columns to keep, placed first.
    """
    tables = {"trans": trans, "account": account, "district": district, "disp": disp, "client": client}
    return _holder_bookings(tables, cutoff, carry).select(
        *carry, *LEDGER_TRANS, "frequency", "district_id", *DISTRICT_ATTRIBUTES, "type", "gender", "birth_date",
        "client_id")


def bank_ledger_adhoc(tables: dict[str, DataFrame], cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The ledger's rows with 30 columns: with the account and the holder's type under two names,
    and without the client."""
    rows = _holder_bookings(tables, cutoff, disp_type_alias="disp_type").withColumnRenamed("type_trans", "trans_type")
    return rows.select("date", "trans_type", *LEDGER_TRANS[2:], "frequency", "account_id", *DISTRICT_ATTRIBUTES,
                       "district_id", "type", "disp_type", "gender", "birth_date")


def trans_account_inner(trans: DataFrame, account: DataFrame) -> DataFrame:
    """Every (transaction, account) pair with equal non-NULL account_id."""
    a = account.select("account_id", "district_id", "frequency", F.col("date").alias("account_date"))
    return trans.join(a, "account_id").select(*TRANS_COLUMNS, "district_id", "frequency", "account_date")


def trans_account_district(trans: DataFrame, account: DataFrame, district: DataFrame) -> DataFrame:
    """Transaction -> account -> district: each transaction's district name and region."""
    a = account.select("account_id", "district_id").join(
        district.select("district_id", "A2", "A3"), "district_id")
    t = trans.select("trans_id", "account_id", "date", "amount")
    return t.join(a, "account_id").select("trans_id", "account_id", "date", "amount",
                                          "district_id", "A2", "A3")


def account_holders(account: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Accounts to clients through the disp bridge: one row per holder."""
    a = account.select("account_id", F.col("district_id").alias("account_district_id"), "frequency")
    c = client.select("client_id", "gender", "birth_date", F.col("district_id").alias("client_district_id"))
    return (a.join(disp.select("disp_id", "client_id", "account_id", "type"), "account_id")
            .join(c, "client_id")
            .select("account_id", "account_district_id", "frequency", "disp_id", "type",
                    "client_id", "gender", "birth_date", "client_district_id"))


def district_star_accounts(account: DataFrame, district: DataFrame) -> DataFrame:
    """Each account with every column of its district, key included."""
    joined = account.select("account_id", F.col("district_id").alias("_d")).join(
        district, F.col("_d") == district["district_id"])
    return joined.select("account_id", *[district[c] for c in district.columns])


def district_ledger_summary(trans: DataFrame, account: DataFrame, district: DataFrame,
                            disp: DataFrame, client: DataFrame,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Ledger rows, distinct accounts and summed amount per district.

    Transactions are first reduced to one row per account (count and sum,
    combined map-side), then multiplied by each account's holder rows, so the
    fact table never travels through the joins. The totals equal summing the
    ledger row by row.
    """
    per_account = (recent_trans(trans, cutoff).where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    holders = ledger_holders(account, district.select("district_id", "A2"), disp, client)
    joined = per_account.join(holders, "account_id")
    return (joined.groupBy("district_id", "A2")
            .agg(F.sum("n").alias("n_rows"),
                 F.count_distinct("account_id").alias("n_accounts"),
                 F.sum("s").alias("total_amount"))
            .select("district_id", "A2", "n_rows", "n_accounts", "total_amount"))


def lookup_account_for_trans(trans: DataFrame, account: DataFrame) -> DataFrame:
    """Each transaction enriched from its first account (all columns ascending, NULLs last)."""
    order = ["account_id", "district_id", "frequency", "date"]
    return lookup_first(trans, account, "account_id", order).select(
        *TRANS_COLUMNS, "district_id", "frequency")


def key_by_account(trans: DataFrame) -> DataFrame:
    """Every transaction as ``(key = account_id, row = whole transaction)``."""
    return key_by(trans, "account_id")


def cogroup_trans_account(trans: DataFrame, account: DataFrame) -> DataFrame:
    """One row per account_id in either table with both sides' rows as lists."""
    return cogroup_by_key({"trans_rows": (trans, "account_id"),
                           "account_rows": (account, "account_id")}, key_name="account_id")


def flatten_nested_holders(account: DataFrame, disp: DataFrame) -> DataFrame:
    """Nest accounts with their holders, then flatten back to one row per holder."""
    flat = flatten(nest_account_holders(account, disp))
    return flat.select("account_id", "info_district_id", "info_frequency",
                       "holders_disp_id", "holders_client_id", "holders_type")


def account_latest_balance(trans: DataFrame) -> DataFrame:
    """Each account's balance after its latest transaction by booking date.

    Latest means greatest date, then trans_id, then balance; arrival order is
    irrelevant. ``max`` over a struct is combined map-side, so a hot account
    costs one partial row per task.
    """
    latest = (trans.where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
              .groupBy("account_id")
              .agg(F.max(F.struct("date", "trans_id", "balance")).alias("m")))
    return latest.select("account_id", F.col("m.date").alias("last_date"),
                         F.col("m.trans_id").alias("trans_id"), F.col("m.balance").alias("balance"))


# ---------------------------------------------------------------------------
# Jobs over a base location: read the tables, run, keep the result.

def _bank(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, base, BANK_TABLES)


def bank_ledger_job(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                    table_name: str = "bank_ledger") -> DataFrame:
    """Build the ledger and store it as ``table_name``, replacing its contents."""
    t = _bank(spark, base)
    ledger = bank_ledger(t["trans"], t["account"], t["district"], t["disp"], t["client"], cutoff)
    return store_table(ledger, table_name)


def bank_ledger_adhoc_job(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return bank_ledger_adhoc(_bank(spark, base), cutoff)


def staging_trans_job(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Register every bank table under its logical name; return the trans selection."""
    return register_staging(spark, _bank(spark, base), cutoff)["trans"]


def scan_table_job(spark: SparkSession, base: str, name: str = "trans") -> DataFrame:
    return read_table(spark, base, name)


def trans_account_inner_job(spark: SparkSession, base: str) -> DataFrame:
    t = _bank(spark, base)
    return trans_account_inner(t["trans"], t["account"])


def trans_account_district_job(spark: SparkSession, base: str) -> DataFrame:
    t = _bank(spark, base)
    return trans_account_district(t["trans"], t["account"], t["district"])


def account_holders_job(spark: SparkSession, base: str) -> DataFrame:
    t = _bank(spark, base)
    return account_holders(t["account"], t["disp"], t["client"])


def district_star_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    t = _bank(spark, base)
    return district_star_accounts(t["account"], t["district"])


def district_ledger_summary_job(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    t = _bank(spark, base)
    return district_ledger_summary(t["trans"], t["account"], t["district"], t["disp"], t["client"], cutoff)


def lookup_account_for_trans_job(spark: SparkSession, base: str) -> DataFrame:
    t = _bank(spark, base)
    return lookup_account_for_trans(t["trans"], t["account"])


def key_by_account_job(spark: SparkSession, base: str) -> DataFrame:
    return key_by_account(read_table(spark, base, "trans"))


def cogroup_trans_account_job(spark: SparkSession, base: str) -> DataFrame:
    t = _bank(spark, base)
    return cogroup_trans_account(t["trans"], t["account"])


def flatten_nested_holders_job(spark: SparkSession, base: str) -> DataFrame:
    t = _bank(spark, base)
    return flatten_nested_holders(t["account"], t["disp"])


def account_latest_balance_job(spark: SparkSession, base: str) -> DataFrame:
    return account_latest_balance(read_table(spark, base, "trans"))
