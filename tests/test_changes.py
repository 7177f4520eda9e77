"""Following changes of the tables: the refreshed ledger, and the comparison of two deliveries."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from widen.plans import parts, refresh
from widen.plans.bank import bank_ledger
from widen.plans.changes import delivery_changes, table_changes
from widen.sources.deliveries import Delivery, read_delivered
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, read_tables
from widen.sources.text import READ_CSV, WRITE_CSV


def changed_states(tables):
    """Made-up changes: rows missing from each table in turn, corrected values, no bookings at all, then all as given."""
    for name, df in tables.items():
        yield tables | {name: df.where(F.coalesce(F.col(df.columns[0]) % 7 != 0, F.lit(True)))}
    yield tables | {"client": tables["client"].withColumn("gender", F.lit(None).cast("string")),
                    "district": tables["district"].withColumn("A2", F.upper("A2"))}
    yield tables | {"trans": tables["trans"].where("false")}
    yield tables


@pytest.mark.parametrize("where", ["small", "odd"])
def test_refreshed_ledger_equals_a_new_one(spark, request, where, tmp_path):
    tables = read_tables(spark, request.getfixturevalue(where), BANK_TABLES)
    for state in changed_states(tables):
        got = refresh.refresh_ledger(spark, state, str(tmp_path / "ledger"), n_parts=8)
        want = bank_ledger(*(state[name] for name in BANK_TABLES))
        assert got.columns == want.columns and rows_of(got) == rows_of(want)


def test_refresh_rewrites_touched_parts_alone_and_failed_run_none(spark, small, tmp_path, monkeypatch):
    tables, root = read_tables(spark, small, BANK_TABLES), str(tmp_path / "ledger")
    first = rows_of(refresh.refresh_ledger(spark, tables, root))
    before = parts.newest_list(spark, root)
    files = sorted(map(str, (tmp_path / "ledger").rglob("*")))
    refresh.refresh_ledger(spark, tables, root)
    assert sorted(map(str, (tmp_path / "ledger").rglob("*"))) == files  # no change, nothing written
    booked = tables["trans"].where("date >= '1998-12-01'").join(tables["account"], "account_id", "left_semi").first()
    same = F.col("trans_id") == booked["trans_id"]
    corrected = tables | {"trans": tables["trans"].withColumn("amount", F.when(~same, F.col("amount")).otherwise(F.lit(0.125)))}

    def fail(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(parts, "path_exists", lambda s, path: fail() if "part=" in path else True)  # after the rows are written
        with pytest.raises(RuntimeError, match="stopped for the test"):
            refresh.refresh_ledger(spark, corrected, root)
    assert rows_of(parts.read_parts(spark, root, bank_ledger(*tables.values()).schema)) == first
    assert rows_of(refresh.refresh_ledger(spark, corrected, root)) == rows_of(bank_ledger(*corrected.values()))
    after = parts.newest_list(spark, root)
    assert sum(after[part] != before.get(part) for part in after) == 1


def write_all(tables, delivery, options=None):
    for name, df in tables.items():
        df.write.format(delivery.kind).options(**(options or {})).save(f"{delivery.base}/{name}.{delivery.kind}")


def changes_by_hand(name, old, new):
    groups = defaultdict(lambda: ([], []))
    for side, df in enumerate((old, new)):
        for row in df.collect():
            groups[row[0]][side].append(tuple(row))
    for key, (a, b) in groups.items():
        if Counter(a) != Counter(b):
            change = "added" if not a else "removed" if not b else "altered"
            columns = [c for i, c in enumerate(old.columns) if Counter(r[i] for r in a) != Counter(r[i] for r in b)]
            yield name, key, change, len(a), len(b), tuple(sorted(columns)) if change == "altered" else ()


@pytest.mark.parametrize("where", ["small", "odd"])
def test_changes_between_formats(spark, request, where, tmp_path):
    tables = read_tables(spark, request.getfixturevalue(where), BANK_TABLES + MOVIE_TABLES)
    later = {}
    for name, df in tables.items():  # made-up changes: keys gone, values lost, two columns' NULLs swapped, rows repeated
        key, second = F.coalesce(F.abs(df.columns[0]) % 10, F.lit(5)), df.columns[1]
        changed = df.where(key != 1).withColumn(second, F.when(key != 2, F.col(second)))
        later[name] = changed.unionByName(changed.where(key == 3))
    old, new = Delivery(str(tmp_path / "old"), "csv", READ_CSV), Delivery(str(tmp_path / "new"), "orc")
    write_all({name: df.where(F.coalesce(F.abs(df.columns[0]) % 10 != 0, F.lit(True))) for name, df in tables.items()}, old, WRITE_CSV)
    write_all(later, new)
    want = [row for name in tables for row in changes_by_hand(name, read_delivered(spark, old, name), later[name])]
    assert {row[2] for row in want} == {"added", "removed", "altered"}
    assert rows_of(delivery_changes(spark, old, new)) == sorted(want, key=repr)


def test_equal_deliveries_and_missing_columns(spark, odd, tmp_path):
    same = Delivery(str(tmp_path / "same"), "json")
    write_all(read_tables(spark, odd, BANK_TABLES + MOVIE_TABLES), same, {"ignoreNullFields": "false"})
    assert delivery_changes(spark, Delivery(odd), same).isEmpty()
    renamed = Delivery(str(tmp_path / "renamed"))
    write_all({"client": read_tables(spark, odd, ["client"])["client"].withColumnRenamed("gender", "sex")}, renamed)
    with pytest.raises(ValueError, match="client lacks the columns gender"):
        read_delivered(spark, renamed, "client")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_delivered(spark, renamed, "trans")


def test_only_keys_with_as_many_rows_are_compared_by_column(spark):
    rows = lambda *r: spark.createDataFrame(r, "k long, a string, b string")
    changes = table_changes(rows((1, "x", "y"), (2, "x", "y"), (3, "x", "y"), (None, "x", "y")),
                            rows((1, "x", "z"), (2, "x", "y"), (2, "x", "y"), (4, "x", "y"), (None, None, "y")))
    assert sorted(map(tuple, changes.collect()), key=repr) == [
        (1, "altered", 1, 1, ["b"]), (2, "altered", 1, 2, ["a", "b", "k"]), (3, "removed", 1, 0, []), (4, "added", 0, 1, []),
        (None, "altered", 1, 1, ["a"])]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .*n_old#\d+L = n_new#\d+L", plan)


def test_each_delivery_is_read_twice_at_most(spark, tmp_path):
    for name, start in (("old", 0), ("new", 5)):  # keys added, removed, altered with as many rows and with more
        rows = spark.range(start, start + 40).select((F.col("id") % 30).alias("k"), (F.col("id") * (start + 1)).alias("a"))
        rows.write.parquet(f"{tmp_path}/{name}")
    old, new = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("old", "new"))
    changes = table_changes(old, new)
    want = [row[1:] for row in changes_by_hand("t", old, new)]
    assert rows_of(changes) == sorted(want, key=repr)
    ran = changes._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 4
