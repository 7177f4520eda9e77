"""SQL statements of the expected rows of the bank jobs, in a dialect both Spark and DuckDB accept.

Each statement states, independently of the DataFrame code, what a job
returns over tables registered under their own names; the tests run them on
DuckDB and compare row multisets.
"""

_DISTRICT = ", ".join(f"d.A{i}" for i in range(2, 17))

RECENT_TRANS_SQL = "SELECT * FROM trans WHERE date >= DATE '1998-12-01'"

WHOLE_TRANS_SQL = "SELECT * FROM trans"

TRANS_ACCOUNT_PAIRS_SQL = """
SELECT t.*, a.district_id, a.frequency, a.date AS account_date
FROM trans t JOIN account a ON t.account_id = a.account_id
"""

TRANS_DISTRICT_SQL = """
SELECT t.trans_id, t.account_id, t.date, t.amount, d.district_id, d.A2, d.A3
FROM trans t
JOIN account a ON t.account_id = a.account_id
JOIN district d ON a.district_id = d.district_id
"""

ACCOUNT_HOLDER_ROWS_SQL = """
SELECT a.account_id, a.district_id AS account_district_id, a.frequency, p.disp_id, p.type,
       c.client_id, c.gender, c.birth_date, c.district_id AS client_district_id
FROM account a
JOIN disp p ON a.account_id = p.account_id
JOIN client c ON p.client_id = c.client_id
"""

ACCOUNT_WITH_DISTRICT_SQL = """
SELECT a.account_id, d.*
FROM account a JOIN district d ON a.district_id = d.district_id
"""

FIRST_ACCOUNT_PER_TRANS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY account_id
    ORDER BY district_id ASC NULLS LAST, frequency ASC NULLS LAST, date ASC NULLS LAST) AS rn
  FROM account),
first_account AS (SELECT account_id, district_id, frequency, date, TRUE AS matched
                  FROM ranked WHERE rn = 1)
SELECT t.trans_id, t.account_id, CASE WHEN f.matched THEN f.date ELSE t.date END AS date,
       t.type, t.operation, t.amount, t.balance, t.k_symbol, t.bank, t.account,
       f.district_id, f.frequency
FROM trans t LEFT JOIN first_account f ON t.account_id IS NOT DISTINCT FROM f.account_id
"""

FLAT_ACCOUNT_HOLDERS_SQL = """
SELECT a.account_id, a.district_id AS info_district_id, a.frequency AS info_frequency,
       p.disp_id AS holders_disp_id, p.client_id AS holders_client_id, p.type AS holders_type
FROM account a LEFT JOIN disp p ON a.account_id = p.account_id
"""

LATEST_BALANCE_SQL = """
WITH ranked AS (
  SELECT account_id, date, trans_id, balance, row_number() OVER (
    PARTITION BY account_id ORDER BY date DESC, trans_id DESC, balance DESC) AS rn
  FROM trans WHERE account_id IS NOT NULL AND date IS NOT NULL)
SELECT account_id, date AS last_date, trans_id, balance FROM ranked WHERE rn = 1
"""

HOLDER_ACCOUNTS_SQL = """
WITH a AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY district_id NULLS LAST, frequency NULLS LAST,
                                        date NULLS LAST) AS place FROM account)
SELECT disp_id, client_id, disp.account_id, type, district_id, frequency, date
FROM disp LEFT JOIN a ON disp.account_id IS NOT DISTINCT FROM a.account_id AND place = 1
"""

DORMANT_ACCOUNTS_SQL = """
WITH last AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date DESC, trans_id DESC, balance DESC) AS place
              FROM trans WHERE date IS NOT NULL)
SELECT account_id, date AS last_date, balance AS last_balance,
       coalesce((SELECT list(DISTINCT client_id ORDER BY client_id) FROM disp
                 WHERE disp.account_id = last.account_id AND client_id IN (SELECT client_id FROM client)), []) AS holders
FROM last WHERE place = 1 AND date < DATE '1997-12-01' AND account_id IN (SELECT account_id FROM account)
"""

UNUSUAL_BOOKINGS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trans WHERE account_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL),
     w AS (SELECT *, avg(amount) OVER past AS usual_amount,
                  avg(amount) OVER past + 3 * stddev_pop(amount) OVER past AS limit_amount, count(*) OVER past AS n_history
           FROM t WINDOW past AS (PARTITION BY account_id ORDER BY date
                                  RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT trans_id, account_id, date, amount, usual_amount, limit_amount, n_history
FROM w WHERE n_history >= 10 AND amount - limit_amount >= 0.01
"""
