"""Stream and incremental jobs: the final output over the whole table equals the
batch job, whatever the arrival boundaries, across stops and restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from widen.plans import bank, incremental, movies, quality
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, read_table
from widen.streaming import jobs

CUTS = (0.13, 0.5, 0.77)  # arrival boundaries as fractions of the table's rows


def stage(spark, src: str, dest: str, table: str) -> list[str]:
    """Copy every table of ``src`` to ``dest`` except ``table``, whose rows are split,
    in table order, into part files kept aside for arriving one by one."""
    os.makedirs(dest, exist_ok=True)
    for name in BANK_TABLES + MOVIE_TABLES:
        if name != table:
            shutil.copy(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")
    df = read_table(spark, src, table).withColumn("_pos", F.col("_metadata.row_index"))
    total = df.count()
    bounds = [0] + [int(total * c) for c in CUTS] + [total]
    parts = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        out = f"{dest}/_parts/{i}"
        (df.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).orderBy("_pos").drop("_pos")
         .coalesce(1).write.parquet(out))
        parts.append(glob.glob(f"{out}/part-*.parquet")[0])
    os.makedirs(f"{dest}/{table}.parquet")
    return parts


def arrive(dest: str, table: str, part: str, i: int) -> None:
    shutil.copy(part, f"{dest}/{table}.parquet/part-{i:05d}.parquet")


@pytest.mark.parametrize("where", ["small", "odd"])
def test_stream_jobs_equal_batch_jobs(spark, request, where):
    base = request.getfixturevalue(where)
    pairs = [
        (jobs.stream_bank_ledger_job, bank.bank_ledger_job),
        (jobs.stream_lookup_account_job, bank.lookup_account_for_trans_job),
        (jobs.stream_movie_credits_job, movies.movie_credits_job),
        (jobs.stream_trans_dedup_job, quality.dedup_trans_job),
        (jobs.stream_validate_trans_job, quality.validate_trans_job),
        (jobs.stream_latest_balance_job, bank.account_latest_balance_job),
    ]
    for stream_job, batch_job in pairs:
        got, want = stream_job(spark, base), batch_job(spark, base)
        assert got.columns == want.columns, stream_job.__name__
        assert rows_of(got) == rows_of(want), stream_job.__name__


@pytest.mark.parametrize("start,batch_job,table", [
    ("ledger", bank.bank_ledger_job, "trans"),
    ("dedup", quality.dedup_trans_job, "trans"),
    ("latest", bank.account_latest_balance_job, "trans"),
    ("credits", movies.movie_credits_job, "movie_roles"),
])
def test_restart_loses_and_repeats_nothing(spark, odd, tmp_path, start, batch_job, table):
    dest = str(tmp_path / "base")
    parts = stage(spark, odd, dest, table)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, part in enumerate(parts):
        arrive(dest, table, part, i)
        if start == "ledger":
            q = jobs.start_bank_ledger(spark, dest, out, ck)
        elif start == "dedup":
            q = jobs.start_trans_dedup(spark, dest, out, ck)
        elif start == "credits":
            q = jobs.start_movie_credits(spark, dest, out, ck)
        else:
            q = jobs.start_latest_balance(spark, dest, "restart_latest", str(tmp_path / "versions"), ck)
        q.awaitTermination()
        assert q.exception() is None
    got = spark.table("restart_latest") if start == "latest" else spark.read.parquet(out)
    assert rows_of(got) == rows_of(batch_job(spark, odd))


def test_stream_validation_partitions_rows(spark, odd, tmp_path):
    dest = str(tmp_path / "base")
    parts = stage(spark, odd, dest, "trans")
    clean, bad, ck = str(tmp_path / "clean"), str(tmp_path / "bad"), str(tmp_path / "ck")
    for i, part in enumerate(parts):
        arrive(dest, "trans", part, i)
        q = jobs.start_validate_trans(spark, dest, clean, bad, ck)
        q.awaitTermination()
    got_bad = jobs.read_batches(spark, bad, ["trans_id", "reasons"])
    got_clean = jobs.read_batches(spark, clean, jobs.TRANS_COLUMNS)
    want_clean, want_bad, _ = quality.validate_trans_tables(spark, odd, "vc", "vq")
    assert rows_of(got_bad) == rows_of(want_bad)
    assert rows_of(got_clean) == rows_of(want_clean)


@pytest.mark.parametrize("kind", ["ledger", "credits"])
def test_incremental_runs_match_whole_table(spark, odd, tmp_path, kind):
    table = "trans" if kind == "ledger" else "movie_roles"
    dest = str(tmp_path / "base")
    parts = stage(spark, odd, dest, table)
    state, name = str(tmp_path / "state"), f"inc_{kind}"
    run = incremental.run_ledger_increment if kind == "ledger" else incremental.run_credits_increment
    for i, part in enumerate(parts):
        arrive(dest, table, part, i)
        stored = run(spark, dest, name, state)
    before = rows_of(stored)
    assert rows_of(run(spark, dest, name, state)) == before  # nothing new: nothing changes
    if kind == "credits":
        assert before == rows_of(movies.movie_credits_job(spark, odd))
        return
    ledger = bank.bank_ledger(*[read_table(spark, odd, t) for t in BANK_TABLES], carry=("trans_id",))
    keys = {(r["trans_id"], r["client_id"]) for r in ledger.select("trans_id", "client_id").collect()}
    got = stored.collect()
    assert {(r["trans_id"], r["client_id"]) for r in got} == keys and len(got) == len(keys)
    # trans columns come from the last row, in table order, of that trans_id that yields the pair
    trans = read_table(spark, odd, "trans").withColumn("_pos", F.col("_metadata.row_index"))
    yielding = bank.bank_ledger(trans, *[read_table(spark, odd, t) for t in BANK_TABLES[1:]],
                                carry=("trans_id", "_pos"))
    last = {}
    for r in yielding.collect():
        k = (r["trans_id"], r["client_id"])
        if k not in last or r["_pos"] > last[k]["_pos"]:
            last[k] = r
    for r in got:
        w = last[(r["trans_id"], r["client_id"])]
        assert (r["amount"], r["date"], r["type_trans"], r["balance"]) == (w["amount"], w["date"], w["type_trans"], w["balance"])


def test_later_version_wins_in_one_run_and_in_several(spark, odd, tmp_path):
    """The file that comes last in table order arrives first."""
    dest = str(tmp_path / "base")
    parts = stage(spark, odd, dest, "trans")
    arrive(dest, "trans", parts[-1], len(parts) - 1)
    for i, part in enumerate(parts[:-1]):
        incremental.run_ledger_increment(spark, dest, "several_runs", str(tmp_path / "several"))
        arrive(dest, "trans", part, i)
    several = incremental.run_ledger_increment(spark, dest, "several_runs", str(tmp_path / "several"))
    once = incremental.run_ledger_increment(spark, dest, "one_run", str(tmp_path / "once"))
    booking = ["trans_id", "client_id", "date", "type_trans", "amount", "balance"]
    assert rows_of(several.select(booking)) == rows_of(once.select(booking))


def test_jobs_keep_their_tables_between_calls(spark, odd, monkeypatch):
    first = rows_of(incremental.bank_ledger_incremental_job(spark, odd))
    monkeypatch.setattr(incremental, "bank_ledger", None)  # nothing new, so nothing is built
    assert rows_of(incremental.bank_ledger_incremental_job(spark, odd)) == first
