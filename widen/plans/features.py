"""What was known about each client at the start of every month, for models of risk and churn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widen.functions.columns import normalised_text
from widen.plans.history import account_bookings, account_clients
from widen.plans.materialize import store_table
from widen.sources.tables import read_tables

#: What a year's bookings are summed up to.
SUMS = ["n", "paid_in", "paid_out"]


def account_features(bookings: DataFrame, first: str, last: str, holders: DataFrame | None = None) -> DataFrame:
    """(account_id, feature_date) with the account's activity in the twelve months before and its latest booking.

    With ``holders``, pairs of client_id and account_id: (client_id, feature_date) with these of all the client's accounts.

    Bookings are first reduced to one row a month, which then stands for the feature dates up to the account's
    next active month, as its latest booking does. It has the sums of the eleven active months before beside its own,
    as a year holds no more, so every account has one row for a feature date, and only the groups of the result are kept.
    """
    credit, amount = normalised_text(F.col("type")) == "credit", F.coalesce("amount", F.lit(0.0))
    monthly = bookings.groupBy("account_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(F.when(credit, amount).otherwise(0.0)).alias("paid_in"),
        F.sum(F.when(credit, 0.0).otherwise(amount)).alias("paid_out"),
        F.max(F.struct("date", "trans_id", "balance")).alias("latest"))
    months = Window.partitionBy("account_id").orderBy("month")
    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    earlier = {f"back_{k}": F.lag(F.struct("month", *SUMS), k).over(months) for k in range(11, -1, -1)}
    known = monthly.select("account_id", "latest", F.add_months("month", 1).alias("next_month"),
                           F.lead("month").over(months).alias("next_active"), *(c.alias(name) for name, c in earlier.items()))
    owner, known = ("account_id", known) if holders is None else ("client_id", known.join(holders, "account_id"))
    seen = (known.withColumn("from", F.greatest("next_month", begin)).withColumn("to", F.least("next_active", end))
            .withColumn("feature_date", F.explode(F.when(F.col("from") <= F.col("to"), F.expr("sequence(`from`, `to`, INTERVAL 1 MONTH)")))))
    year_start = F.add_months("feature_date", -12)
    in_year = {c: reduce(Column.__add__, (F.when(F.col(f"{m}.month") >= year_start, F.col(f"{m}.{c}")).otherwise(0) for m in earlier))
               for c in SUMS}
    return seen.groupBy(owner, "feature_date").agg(
        *(F.sum(total).alias(c) for c, total in in_year.items()),
        F.sum("latest.balance").alias("latest_balance"), F.max("latest.date").alias("latest_date"))


def client_features(trans: DataFrame, account: DataFrame, disp: DataFrame, client: DataFrame,
                    first: str = "1994-01-01", last: str = "1998-12-01") -> DataFrame:
    """One row per client and first day of a month from ``first`` to ``last``, both of which are such days.

    Only bookings dated before the feature date count, so later ones never change a row. An account counts
    fully for each of its holders. Clients without bookings have zeros, and NULL for balance and last booking.
    """
    known = account_features(account_bookings(trans, account), first, last, account_clients(disp, client))
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    return (client.select("client_id", dates.alias("feature_date")).join(known, ["client_id", "feature_date"], "left")
            .select("client_id", "feature_date", F.coalesce("n", F.lit(0).cast("long")).alias("n_bookings"),
                    F.coalesce("paid_in", F.lit(0.0)).alias("amount_in"), F.coalesce("paid_out", F.lit(0.0)).alias("amount_out"),
                    F.col("latest_balance").alias("total_balance"), F.date_diff("feature_date", "latest_date").alias("days_since_last")))


def client_features_job(spark: SparkSession, base: str, table_name: str = "client_features_by_month") -> DataFrame:
    t = read_tables(spark, base, ("trans", "account", "disp", "client"))
    return store_table(client_features(t["trans"], t["account"], t["disp"], t["client"]), table_name)
