"""Monthly client features against a plain loop over the clients' bookings."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from widen.plans.features import account_features, client_features, client_features_job
from widen.plans.history import account_bookings, client_ledger_history_job
from widen.sources.tables import read_table, read_tables

DATES = [dt.date(year, month, 1) for year in range(1994, 1999) for month in range(1, 13)]


def features_by_hand(bookings, date):
    before = [b for b in bookings if b["date"] < date]
    year = [b for b in before if b["date"] >= date.replace(year=date.year - 1)]
    paid = {True: 0.0, False: 0.0}
    for b in year:
        paid[b["type_trans"].strip().lower() == "credit"] += b["amount"] or 0
    latest = {}
    for b in sorted(before, key=lambda b: (b["date"], b["trans_id"])):
        latest[b["account_id"]] = b["balance"]
    return (len(year), paid[True], paid[False], sum(latest.values()) if latest else None,
            (date - max(b["date"] for b in before)).days if before else None)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_features_equal_plain_loop(spark, request, where):
    base = request.getfixturevalue(where)
    bookings = defaultdict(list)
    for row in client_ledger_history_job(spark, base, "history_to_compare").collect():
        bookings[row["client_id"]].append(row.asDict())
    ids = [r[0] for r in read_table(spark, base, "client").select("client_id").collect()]
    want = sorted(((i, d, *features_by_hand(bookings.get(i, []), d)) for i in ids for d in DATES), key=lambda r: repr(r[:2]))
    got = sorted(map(tuple, client_features_job(spark, base).collect()), key=lambda r: repr(r[:2]))
    assert [(*r[:3], r[6]) for r in got] == [(*r[:3], r[6]) for r in want]
    assert all(a == pytest.approx(b, abs=0.005) for g, w in zip(got, want, strict=True) for a, b in zip(g[3:6], w[3:6], strict=True))


def test_later_bookings_change_nothing(spark, small):
    t = read_tables(spark, small, ("trans", "account", "disp", "client"))
    rest = (t["account"], t["disp"], t["client"])
    early = client_features(t["trans"].where("date < '1996-05-01'"), *rest, last="1996-05-01")
    assert rows_of(early) == rows_of(client_features(t["trans"], *rest).where(F.col("feature_date") <= "1996-05-01"))


def test_feature_dates_are_gathered_without_sorting(spark, small):
    t = read_tables(spark, small, ("trans", "account"))
    plan = account_features(account_bookings(t["trans"], t["account"]), "1994-01-01", "1998-12-01")._jdf.queryExecution().executedPlan().toString()
    by_date = [line for line in plan.splitlines() if "Aggregate(keys=" in line and "feature_date" in line]
    assert by_date and not any("SortAggregate" in line for line in by_date)


def test_clients_are_summed_once_and_years_end_in_gaps(spark, small):
    # Made-up bookings: one a month for 14 months, then none for longer than a year; and one whose values are missing.
    day = lambda month: dt.date(1994 + month // 12, month % 12 + 1, 15)
    rows = [(1, month, day(month), "Credit", float(month), 100.0 + month) for month in (*range(14), 40)]
    rows += [(2, 99, day(14), None, None, None)]
    bookings = spark.createDataFrame(rows, "account_id long, trans_id long, date date, type string, amount double, balance double")
    holders = spark.createDataFrame([(7, 1), (7, 2), (8, 1), (9, 3)], "client_id long, account_id long")
    got = {(r["client_id"], r["feature_date"]): (r["n"], r["paid_in"], r["paid_out"], r["latest_balance"], r["latest_date"])
           for r in account_features(bookings, "1994-06-01", "1998-01-01", holders).collect()}
    want = {}
    for client, accounts in {7: (1, 2), 8: (1,)}.items():
        for date in (d for d in DATES if dt.date(1994, 6, 1) <= d <= dt.date(1998, 1, 1)):
            known = [r for r in rows if r[0] in accounts and r[2] < date]
            year = [r for r in known if r[2] >= date.replace(year=date.year - 1)]
            newest = [max((r for r in known if r[0] == a), key=lambda r: r[2], default=(None,) * 6) for a in accounts]
            want[client, date] = (len(year), sum(r[4] for r in year if r[4]), 0.0, sum(r[5] or 0 for r in newest), max(r[2] for r in known))
    assert got == want
    t = read_tables(spark, small, ("trans", "account", "disp", "client"))
    plan = client_features(*t.values())._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("Aggregate(keys=" in line and "feature_date" in line for line in plan) == 2  # within each task, then over all
