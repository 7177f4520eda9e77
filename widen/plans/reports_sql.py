"""SQL statements of the expected rows of the reports (DuckDB dialect)."""

ACCOUNT_MONTHLY_BALANCE_SQL = """
WITH r AS (
  SELECT account_id, date_trunc('month', date)::DATE AS month, amount, balance,
         row_number() OVER (PARTITION BY account_id, date_trunc('month', date)
                            ORDER BY date DESC, trans_id DESC, balance DESC) AS rn
  FROM trans WHERE account_id IS NOT NULL AND date IS NOT NULL)
SELECT account_id, month, count(*) AS n_trans, sum(amount) AS total_amount,
       max(CASE WHEN rn = 1 THEN balance END) AS closing_balance
FROM r GROUP BY account_id, month
"""

COUNTERPARTY_BANK_FLOWS_SQL = """
SELECT bank, date_trunc('month', date)::DATE AS month, count(*) AS n_transfers, sum(amount) AS total_amount,
       count(DISTINCT account_id) AS n_accounts
FROM trans WHERE bank IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""
