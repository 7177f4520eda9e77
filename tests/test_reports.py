"""Reports against SQL statements of their expected rows."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from widen.plans import reports, reports_sql

CASES = [
    (reports.account_monthly_balance_job, reports_sql.ACCOUNT_MONTHLY_BALANCE_SQL),
    (reports.counterparty_bank_flows_job, reports_sql.COUNTERPARTY_BANK_FLOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_report_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), duck(base), sql)
