"""Text deliveries: an exact round trip in both kinds and any column order, and records that don't fit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from widen.sources import text
from widen.sources.tables import SCHEMAS

# Made-up bookings whose memo holds everything that text formats treat specially.
MEMOS = [None, "", " a ", "a,b", 'say "hi"', '"', "back\\slash\\", "two\nlines", "cr\r\nlf", "é ü", "null", "-", "#x", "\\\"", "{}", "'"]
ROWS = [(i, None if i % 5 == 0 else 7, dt.date(1998, 1, 1 + i), "Credit ", None, i / 3 if i % 4 else None, 1e-17 * i, memo, "AB", None)
        for i, memo in enumerate(MEMOS)]


@pytest.mark.parametrize("kind", ["csv", "json"])
@pytest.mark.parametrize("order", [1, -1])
def test_round_trip(spark, tmp_path, kind, order):
    trans = spark.createDataFrame(ROWS, SCHEMAS["trans"])
    delivery = trans.select(trans.columns[::order])
    if kind == "csv":
        delivery.write.options(**text.WRITE_CSV).csv(f"{tmp_path}/d")
    else:
        delivery.write.option("ignoreNullFields", "false").json(f"{tmp_path}/d")
    loaded = text.import_text(spark, f"{tmp_path}/d", "trans", kind, f"trans_{kind}")
    assert loaded.dtypes == trans.dtypes
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, trans.collect()))
    assert spark.table(f"trans_{kind}_rejected").count() == 0


def test_records_that_do_not_fit(spark, tmp_path):
    (tmp_path / "d.csv").write_text("account_id,disp_id,type,client_id,more\n1,2,OWNER,3,x\n1,two,USER,n/a,x\n1,two,USER,n/a,x\n")
    text.import_text(spark, str(tmp_path / "d.csv"), "disp")
    assert rows_of(spark.table("disp_imported")) == [(2, 3, 1, "OWNER")]
    assert rows_of(spark.table("disp_imported_rejected").select("disp_id", "reasons")) == [("two", ("client_id", "disp_id"))] * 2
    (tmp_path / "e.json").write_text('{"disp_id":1,"client_id":2,"account_id":3,"type":"USER"}\nnot json\n')
    good, bad = text.typed_records(text.read_text(spark, str(tmp_path / "e.json"), "json"), "disp")
    assert rows_of(good) == [(1, 2, 3, "USER")] and bad.count() == 1


def test_missing_columns_are_an_error(spark, tmp_path):
    (tmp_path / "d.csv").write_text("disp_id,client_id\n1,2\n")
    with pytest.raises(ValueError, match="account_id, type"):
        text.import_text(spark, str(tmp_path / "d.csv"), "disp")


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(20_000).select(*(F.when(F.lit(c == "trans_id"), F.col("id").cast("string")).otherwise('a "b"').alias(c) for c in SCHEMAS["trans"].names))
    rows.coalesce(1).write.options(**text.WRITE_CSV).csv(f"{tmp_path}/d")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = text.read_text(spark, f"{tmp_path}/d", "csv")
        assert read.rdd.getNumPartitions() > 5
        assert rows_of(read) == rows_of(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
