"""Materialisation modes and flattening of nested records."""

from __future__ import annotations

from tests.conftest import rows_of
from widen.plans import bank
from widen.plans.materialize import materialize, store_table, swap_table_contents, upsert_table
from widen.sources.nested import flatten
from widen.sources.tables import BANK_TABLES, read_tables


def test_three_modes_give_the_same_rows(spark, small):
    t = read_tables(spark, small, BANK_TABLES)
    ledger = bank.bank_ledger(t["trans"], t["account"], t["district"], t["disp"], t["client"])
    want = rows_of(ledger)
    for mode in ("table", "view", "ephemeral"):
        assert rows_of(materialize(ledger, f"ledger_as_{mode}", mode)) == want
    again = materialize(ledger, "ledger_as_table", "table")
    assert rows_of(again) == want


def test_store_table_survives_a_lost_catalog_entry(spark, tmp_path):
    df = spark.range(5).withColumnRenamed("id", "x")
    store_table(df, "kept_table")
    spark.sql("DROP TABLE kept_table")  # the entry goes, the version folder stays
    assert store_table(df.where("x > 1"), "kept_table").count() == 3


def test_upsert_replaces_and_inserts_by_key(spark, tmp_path):
    # made-up keyed rows
    root = str(tmp_path / "versions")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    swap_table_contents(spark, "upserted", first, root)
    updates = spark.createDataFrame([(2, "B"), (3, "c"), (None, "N")], "k long, v string")
    got = rows_of(upsert_table(spark, "upserted", updates, ["k"], root))
    assert got == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "N")], key=repr)


def test_flatten_structs_and_lists(spark):
    # made-up nested records: a list with two entries, an empty list and a NULL list
    df = spark.createDataFrame(
        [(1, (10, "x"), [(100, "p"), (101, "q")]), (2, (20, None), []), (3, None, None)],
        "id long, info struct<a:long,b:string>, items array<struct<n:long,t:string>>")
    flat = flatten(df)
    assert flat.columns == ["id", "info_a", "info_b", "items_n", "items_t"]
    assert rows_of(flat) == sorted([(1, 10, "x", 100, "p"), (1, 10, "x", 101, "q"), (2, 20, None, None, None),
                                    (3, None, None, None, None)], key=repr)


def test_stored_table_replaces_a_view_of_the_same_name(spark):
    df = spark.range(3).withColumnRenamed("id", "x")
    materialize(df, "same_name", "view")
    assert rows_of(materialize(df.where("x > 0"), "same_name", "table")) == [(1,), (2,)]
