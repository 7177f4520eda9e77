"""Bank jobs against SQL statements of their expected rows, on clean and on odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from widen.plans import bank, bank_sql

CASES = [
    (bank.staging_trans_job, bank_sql.RECENT_TRANS_SQL),
    (bank.scan_table_job, bank_sql.WHOLE_TRANS_SQL),
    (bank.trans_account_inner_job, bank_sql.TRANS_ACCOUNT_PAIRS_SQL),
    (bank.trans_account_district_job, bank_sql.TRANS_DISTRICT_SQL),
    (bank.account_holders_job, bank_sql.ACCOUNT_HOLDER_ROWS_SQL),
    (bank.district_star_accounts_job, bank_sql.ACCOUNT_WITH_DISTRICT_SQL),
    (bank.lookup_account_for_trans_job, bank_sql.FIRST_ACCOUNT_PER_TRANS_SQL),
    (bank.flatten_nested_holders_job, bank_sql.FLAT_ACCOUNT_HOLDERS_SQL),
    (bank.account_latest_balance_job, bank_sql.LATEST_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_job_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_ledger_columns(spark, small):
    df = bank.bank_ledger_job(spark, small)
    assert len(df.columns) == 29
    assert df.columns[:3] == ["date", "type_trans", "operation"]
    adhoc = bank.bank_ledger_adhoc_job(spark, small)
    assert len(adhoc.columns) == 30


def test_ledger_rerun_is_stable(spark, small):
    first = sorted(map(tuple, bank.bank_ledger_job(spark, small).collect()), key=repr)
    second = sorted(map(tuple, bank.bank_ledger_job(spark, small).collect()), key=repr)
    assert first == second


def test_missing_table_fails(spark, small):
    with pytest.raises(Exception):
        bank.scan_table_job(spark, small, "no_such_table").count()


def test_date_filter_reaches_scan(spark, small):
    from widen.sources.tables import read_table
    plan = bank.recent_trans(read_table(spark, small, "trans"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan


@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_declared_schemas_match_files(spark, request, where):
    from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, SCHEMAS, table_location
    base = request.getfixturevalue(where)
    for name in BANK_TABLES + MOVIE_TABLES:
        on_disk = spark.read.parquet(table_location(base, name)).schema
        assert [(f.name, f.dataType) for f in on_disk.fields] == \
            [(f.name, f.dataType) for f in SCHEMAS[name].fields], name
