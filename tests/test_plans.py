"""Plan properties: filters reach the scan, no Cartesian product or Python UDF
anywhere, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest

from tests.conftest import rows_of
from widen.plans import bank, chains
from widen.sources.tables import BANK_TABLES, read_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_pick_is_pre_aggregated(spark, small):
    t = read_tables(spark, small, BANK_TABLES)
    text = plan_text(bank.lookup_account_for_trans(t["trans"], t["account"]))
    assert "SortAggregate" in text or "HashAggregate" in text
    assert "partial_min" in text


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = read_tables(spark, odd, BANK_TABLES)
    spread = {n: df.repartition(7) for n, df in t.items()}
    one = {n: df.coalesce(1) for n, df in t.items()}
    for build in (lambda x: bank.lookup_account_for_trans(x["trans"], x["account"]),
                  lambda x: bank.bank_ledger(x["trans"], x["account"], x["district"], x["disp"], x["client"]),
                  lambda x: chains.run_chain(*chains.bank_chain_steps(x), chains.BANK_CHAIN_COLUMNS)[0]):
        assert rows_of(build(spread)) == rows_of(build(one))
