"""The wide tables against rows joined by hand in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from widen.plans import bank, movies, reports
from widen.streaming import jobs as stream


def joined(rows: list[dict], base: str, table: str, key: str, prefix: str) -> list[dict]:
    """Each row with every row of `table` that has its key; names of the new columns get a prefix."""
    partners: dict = {}
    for row in pq.read_table(f"{base}/{table}.parquet").to_pylist():
        partners.setdefault(row[key.rpartition(".")[2]], []).append({f"{prefix}.{k}": v for k, v in row.items()})
    return [row | other for row in rows if row[key] is not None for other in partners.get(row[key], [])]


def same_rows(df, expected: list[dict], columns: str) -> None:
    spark, names = df.sparkSession, columns.split()
    rows = [tuple(row[n] for n in names) for row in expected]
    assert rows and rows_of(df) == rows_of(spark.createDataFrame(rows, df.schema))


@pytest.mark.parametrize("where", ["small", "odd"])
def test_ledgers(request, spark, where):
    base = request.getfixturevalue(where)
    rows = [{f"t.{k}": v for k, v in r.items()} for r in pq.read_table(f"{base}/trans.parquet").to_pylist()
            if r["date"] and r["date"] >= dt.date(1998, 12, 1)]
    for step in (("account", "t.account_id", "a"), ("district", "a.district_id", "d"), ("disp", "a.account_id", "p"),
                 ("client", "p.client_id", "c")):
        rows = joined(rows, base, *step)
    booking = "t.date t.type t.operation t.amount t.balance t.k_symbol t.bank t.account a.frequency "
    district = " ".join(f"d.A{i}" for i in range(2, 17))
    ledger = f"{booking} d.district_id {district} p.type c.gender c.birth_date c.client_id"
    same_rows(bank.bank_ledger_job(spark, base), rows, ledger)
    same_rows(stream.stream_bank_ledger_job(spark, base), rows, ledger)
    same_rows(bank.bank_ledger_adhoc_job(spark, base), rows,
              f"{booking} a.account_id {district} d.district_id p.type p.type c.gender c.birth_date")
    totals = {r["district_id"]: (r["n_rows"], r["n_accounts"]) for r in bank.district_ledger_summary_job(spark, base).collect()}
    count, accounts = Counter(r["d.district_id"] for r in rows), {(r["d.district_id"], r["a.account_id"]) for r in rows}
    assert totals == {d: (n, sum(x == d for x, _ in accounts)) for d, n in count.items()}


@pytest.mark.parametrize("where", ["small", "odd"])
def test_credits(request, spark, where):
    base = request.getfixturevalue(where)
    rows = [{f"m.{k}": v for k, v in r.items()} for r in pq.read_table(f"{base}/movies.parquet").to_pylist()]
    for step in (("movies_directors", "m.movie_id", "md"), ("directors", "md.director_id", "d"),
                 ("movies_genres", "m.movie_id", "g"), ("movie_roles", "m.movie_id", "r"), ("actors", "r.actor_id", "a")):
        rows = joined(rows, base, *step)
    columns = ("m.movie_id m.movie_name m.movie_year m.movie_rank g.genre r.role d.director_id a.actor_id "
               "a.actor_first_name a.actor_last_name a.actor_gender")
    for job in (movies.movie_credits_job, movies.movie_credits_adhoc_job, movies.movie_credits_view_job,
                stream.stream_movie_credits_job):
        same_rows(job(spark, base), rows, columns)
    want = Counter((r["g.genre"], r["m.movie_year"] and r["m.movie_year"] // 10 * 10) for r in rows)
    assert {(r["genre"], r["decade"]): r["n_credits"] for r in reports.genre_decade_credits_job(spark, base).collect()} == want
