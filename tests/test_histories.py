"""Histories, traces and wide tables against SQL statements or plain loops, on clean and odd tables."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_streaming import arrive, stage
from widen.plans import accounts, bank, bank_sql, history, links, movies, movies_sql
from widen.plans.parts import current_parts
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, read_table, read_tables

CASES = [
    (accounts.unnest_holder_accounts_job, bank_sql.HOLDER_ACCOUNTS_SQL),
    (accounts.dormant_accounts_job, bank_sql.DORMANT_ACCOUNTS_SQL),
    (movies.director_actor_collaborations_job, movies_sql.DIRECTOR_ACTOR_COLLABORATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["medium", "odd"])
def test_job_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("where", ["medium", "odd"])
def test_unusual_bookings_match_sql(spark, request, where):
    base = request.getfixturevalue(where)
    got = sorted(map(tuple, history.unusual_bookings_job(spark, base).collect()), key=repr)
    want = sorted(duck(base).execute(bank_sql.UNUSUAL_BOOKINGS_SQL).fetchall(), key=repr)
    assert [(*r[:4], r[6]) for r in got] == [(*r[:4], r[6]) for r in want]
    assert all(a == pytest.approx(b, abs=1e-6) for g, w in zip(got, want) for a, b in zip(g[4:6], w[4:6]))


def in_table_order(spark, base):
    return [tuple(r) for r in read_table(spark, base, "trans").select("*", "_metadata.row_index").orderBy("row_index").drop("row_index").collect()]


def versions_by_hand(rows):
    found = {}
    for key, *contents in rows:
        own = found.setdefault(key, [])
        if own and own[-1][0] == contents:
            own[-1][1] += 1
        else:
            own.append([contents, 1])
    return sorted(((k, i, *c, n, i == len(own)) for k, own in found.items() for i, (c, n) in enumerate(own, 1)), key=repr)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_versions_do_not_depend_on_runs(spark, request, where, tmp_path):
    base = request.getfixturevalue(where)
    want = versions_by_hand(in_table_order(spark, base))
    dest, state = str(tmp_path / "base"), str(tmp_path / "state")
    for i, part in enumerate(stage(spark, base, dest, "trans")):
        arrive(dest, "trans", part, i)
        got = history.run_version_history(spark, dest, state)
    assert got.columns == history.VERSION_COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == want
    before = current_parts(spark, f"{state}/history")
    history.run_version_history(spark, dest, state)
    assert current_parts(spark, f"{state}/history") == before  # nothing new, nothing written


def test_small_run_rewrites_its_parts_alone_and_failed_run_none(spark, small, tmp_path, monkeypatch):
    dest, state = str(tmp_path / "base"), str(tmp_path / "state")
    parts = stage(spark, small, dest, "trans")
    arrive(dest, "trans", parts[0], 0)
    first = rows_of(history.run_version_history(spark, dest, state))
    old = current_parts(spark, f"{state}/history")
    read_table(spark, small, "trans").limit(3).coalesce(1).write.parquet(str(tmp_path / "few"))
    few = next((tmp_path / "few").glob("part-*.parquet"))
    arrive(dest, "trans", str(few), 1)

    def fail(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(history, "next_versions", fail)
        with pytest.raises(Exception, match="stopped for the test"):
            history.run_version_history(spark, dest, state)
    assert current_parts(spark, f"{state}/history") == old
    assert len(rows_of(history.run_version_history(spark, dest, state))) >= len(first)
    new = current_parts(spark, f"{state}/history")
    assert 1 <= sum(new[p] != old.get(p) for p in new) <= 3


@pytest.mark.parametrize("where", ["small", "odd"])
def test_client_history_equals_plain_loop(spark, request, where):
    base = request.getfixturevalue(where)
    last = {r[0]: r for r in in_table_order(spark, base)}
    t = {n: [tuple(r) for r in df.collect()] for n, df in read_tables(spark, base, ("account", "disp", "client")).items()}
    known, clients = {r[0] for r in t["account"]}, {r[0] for r in t["client"]}
    holders = {(client, account) for _, client, account, _ in t["disp"] if client in clients and client is not None}
    want, sums = [], {}
    for r in sorted((r for r in last.values() if r[2] is not None and r[1] in known and r[1] is not None), key=lambda r: (r[2], r[0])):
        sign = 1 if r[3].strip().lower() == "credit" else -1
        sums[r[1]] = sums.get(r[1], 0) + sign * (r[5] or 0)
        want += [(client, r[1], r[0], *r[2:], sums[r[1]]) for client, account in holders if account == r[1]]
    got = history.client_ledger_history_job(spark, base).collect()
    assert sorted(r[:-1] for r in want) == sorted((tuple(r)[:-1] for r in got)) if where == "small" else len(want) == len(got)
    balance = {(r[0], r[2]): r[-1] for r in want}
    assert all(abs(r["running_balance"] - balance[r["client_id"], r["trans_id"]]) < 0.0051 for r in got)


@pytest.mark.parametrize("where", ["medium", "odd"])
def test_every_transaction_is_old_or_in_the_ledger_or_missing(spark, request, where):
    base = request.getfixturevalue(where)
    t = read_tables(spark, base, BANK_TABLES)
    marked = t["trans"].withColumn("trans_id", F.monotonically_increasing_id()).cache()
    missing = accounts.ledger_missing_trans(marked, *(t[n] for n in BANK_TABLES[1:]))
    ledger = bank.bank_ledger(marked, *(t[n] for n in BANK_TABLES[1:]), carry=("trans_id",)).select("trans_id").distinct()
    old = marked.where(F.col("date") < bank.DEFAULT_CUTOFF).select("trans_id")
    ids = [r[0] for df in (missing.select("trans_id"), ledger, old) for r in df.collect()]
    assert len(ids) == len(set(ids)) == marked.count()
    assert {r[0] for r in missing.select("lost_at").distinct().collect()} <= {"date", "account", "district", "disp", "client"}


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("root", ["movie_roles", "trans", "client", "directors_genres", "district"])
def test_wide_tables_keep_the_roots_rows(spark, request, where, root):
    base = request.getfixturevalue(where)
    tables = read_tables(spark, base, BANK_TABLES + MOVIE_TABLES)
    wide = links.wide_table(tables, root)
    assert wide.columns[:len(tables[root].columns)] == tables[root].columns
    assert rows_of(wide.select(tables[root].columns)) == rows_of(tables[root])


def test_wide_roles(spark, small):
    assert_same_rows(links.wide_table_job(spark, small), duck(small), """
        SELECT r.*, actor_first_name, actor_last_name, actor_gender, movie_name, movie_year, movie_rank
        FROM movie_roles r LEFT JOIN actors USING (actor_id) LEFT JOIN movies USING (movie_id)""")
