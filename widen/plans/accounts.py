"""Questions about accounts: which are dormant, who holds them, and which bookings the ledger misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.lookup import cogroup_by_key, unnest_cogroup
from widen.plans.bank import DEFAULT_CUTOFF, account_latest_balance
from widen.sources.tables import BANK_TABLES, read_tables


def unnest_holder_accounts(disp: DataFrame, account: DataFrame) -> DataFrame:
    """Every holder row with the first account row of its group, if there is one."""
    groups = cogroup_by_key({"holders": (disp, "account_id"), "accounts": (account, "account_id")})
    order = ["account_id", "district_id", "frequency", "date"]
    return unnest_cogroup(groups, "holders", "accounts", order).select(
        "disp_id", "client_id", "account_id", "type", "district_id", "frequency", "date")


def dormant_accounts(trans: DataFrame, account: DataFrame, disp: DataFrame, client: DataFrame,
                     reference: str = "1998-12-01", months: int = 12) -> DataFrame:
    """Accounts whose latest booking lies more than ``months`` before ``reference``, with balance and holders.

    Later bookings keep an account out; accounts without any dated booking are absent.
    """
    before = F.add_months(F.lit(reference).cast("date"), -months)
    quiet = (account_latest_balance(trans).where(F.col("last_date") < before)
             .join(account.select("account_id"), "account_id", "left_semi"))
    holders = (disp.join(client.select("client_id"), "client_id", "left_semi").groupBy("account_id")
               .agg(F.array_sort(F.collect_set("client_id")).alias("holders")))
    return quiet.join(holders, "account_id", "left").select(
        "account_id", "last_date", F.col("balance").alias("last_balance"),
        F.coalesce("holders", F.array().cast("array<bigint>")).alias("holders"))


def ledger_missing_trans(trans: DataFrame, account: DataFrame, district: DataFrame, disp: DataFrame,
                         client: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Transactions not dated before ``cutoff`` that give no ledger row, with the first link that fails (lost_at).

    What an account's links lead to is found once per account; transactions then look it up.
    """
    known = lambda table, key: table.select(F.col(key).alias(f"_{key}")).distinct()
    districts = (account.join(known(district, "district_id"), F.col("district_id") == F.col("_district_id"), "left")
                 .groupBy("account_id").agg(F.max(F.isnotnull("_district_id")).alias("has_district")))
    clients = (disp.join(known(client, "client_id"), F.col("client_id") == F.col("_client_id"), "left")
               .groupBy("account_id").agg(F.max(F.isnotnull("_client_id")).alias("has_client")))
    links = districts.join(clients, "account_id", "left")
    lost_at = (F.when(F.isnull("date"), "date").when(F.isnull("has_district"), "account").when(~F.col("has_district"), "district")
               .when(F.isnull("has_client"), "disp").when(~F.col("has_client"), "client"))
    recent = trans.where(F.isnull("date") | (F.col("date") >= F.lit(cutoff).cast("date"))).select("trans_id", "account_id", "date", "amount")
    return recent.join(links, "account_id", "left").withColumn("lost_at", lost_at).where("lost_at IS NOT NULL").select(
        "trans_id", "account_id", "date", "amount", "lost_at")


def unnest_holder_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ("disp", "account"))
    return unnest_holder_accounts(t["disp"], t["account"])


def dormant_accounts_job(spark: SparkSession, base: str, reference: str = "1998-12-01", months: int = 12) -> DataFrame:
    t = read_tables(spark, base, ("trans", "account", "disp", "client"))
    return dormant_accounts(t["trans"], t["account"], t["disp"], t["client"], reference, months)


def ledger_missing_trans_job(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    t = read_tables(spark, base, BANK_TABLES)
    return ledger_missing_trans(t["trans"], t["account"], t["district"], t["disp"], t["client"], cutoff)
