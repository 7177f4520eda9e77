"""All models in one run: the ways to keep them never change their rows, and views outlive the session."""

from __future__ import annotations

import shutil

import pytest

from tests.conftest import rows_of
from widen.plans import bank, models, movies
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, read_table


def expected(spark, base):
    counts = {name: read_table(spark, base, name).count() for name in BANK_TABLES + MOVIE_TABLES}
    counts["trans"] = bank.recent_trans(read_table(spark, base, "trans")).count()
    return counts


@pytest.mark.parametrize("where", ["small", "odd"])
def test_every_way_of_keeping_gives_the_same_rows(spark, request, where):
    base = request.getfixturevalue(where)
    ledger = rows_of(bank.bank_ledger_job(spark, base, table_name="ledger_to_compare"))
    credits = rows_of(movies.movie_credits_adhoc_job(spark, base))
    counts = expected(spark, base) | {"bank_ledger": len(ledger), "movie_credits": len(credits)}
    settings = [{"modes": models.DELIVERED_MODES}, {}, {"default_mode": "table", "modes": {"account": "view", "movies": "ephemeral"}}, {}]
    for setting in settings:  # each replaces what the one before kept
        got = {r["model"]: r for r in models.build_models(spark, base, "kept_models", **setting).collect()}
        assert {name: r["n_rows"] for name, r in got.items()} == counts
        assert got["trans"]["built_from"] == [] and got["bank_ledger"]["built_from"] == sorted(BANK_TABLES)
        later = spark.newSession()
        assert rows_of(later.table("kept_models.bank_ledger")) == ledger
        assert rows_of(later.table("kept_models.movie_credits")) == credits
        kept = {t.name: t.tableType for t in later.catalog.listTables("kept_models")}
        assert kept == {name: {"view": "VIEW", "table": "EXTERNAL"}[r["mode"]] for name, r in got.items() if r["mode"] != "ephemeral"}


def test_tables_of_a_catalog_are_read_but_never_replaced(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS source_db")
    for name in BANK_TABLES + MOVIE_TABLES:
        spark.sql(f"CREATE TABLE source_db.{name} USING parquet LOCATION '{small}/{name}.parquet'")
    got = {r["model"]: r["n_rows"] for r in models.build_models(spark, "catalog:source_db", "from_catalog").collect()}
    assert expected(spark, small).items() <= got.items()
    with pytest.raises(ValueError, match="replace the source tables"):
        models.build_models(spark, "catalog:source_db", "source_db")


def test_mistakes_are_errors(spark, small):
    with pytest.raises(ValueError, match="no such models or modes: ledger, cached"):
        models.build_models(spark, small, modes={"ledger": "cached"})
    spark.sql("CREATE DATABASE IF NOT EXISTS managed_models")
    spark.range(3).write.saveAsTable("managed_models.client")  # Spark would delete its rows with it
    with pytest.raises(ValueError, match="rows would be lost"):
        models.build_models(spark, small, "managed_models")
    assert spark.table("managed_models.client").count() == 3
