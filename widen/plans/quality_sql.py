"""SQL statements of the expected rows of the data-quality jobs (accepted by Spark and DuckDB)."""

DISTINCT_TRANS_SQL = "SELECT DISTINCT * FROM trans"

DISTINCT_ACCOUNT_SQL = "SELECT DISTINCT * FROM account"

DISTINCT_ROLES_SQL = "SELECT DISTINCT * FROM movie_roles"

CONFLICTING_TRANS_IDS_SQL = """
WITH v AS (SELECT trans_id, count(*) AS c FROM trans
           GROUP BY trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account)
SELECT trans_id, count(*) AS versions, sum(c) AS copies FROM v GROUP BY trans_id HAVING count(*) >= 2
"""

TRANS_QUARANTINE_SQL = """
WITH r AS (
  SELECT t.trans_id,
         list_filter([CASE WHEN t.account_id IS NULL THEN 'null_account_id' END,
                      CASE WHEN t.account_id IS NOT NULL AND t.account_id NOT IN
                           (SELECT account_id FROM account WHERE account_id IS NOT NULL)
                           THEN 'unknown_account' END,
                      CASE WHEN t.date IS NULL THEN 'null_date' END,
                      CASE WHEN t.amount IS NULL THEN 'null_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM trans t)
SELECT trans_id, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0
"""

BANK_LINK_ORPHANS_SQL = """
SELECT 'disp' AS source, disp_id AS row_id, account_id AS ref_id, 'unknown_account' AS reason FROM disp
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'disp', disp_id, client_id, 'unknown_client' FROM disp
WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client WHERE client_id IS NOT NULL)
UNION ALL
SELECT 'account', account_id, district_id, 'unknown_district' FROM account
WHERE district_id IS NULL OR district_id NOT IN (SELECT district_id FROM district WHERE district_id IS NOT NULL)
UNION ALL
SELECT 'client', client_id, district_id, 'unknown_district' FROM client
WHERE district_id IS NULL OR district_id NOT IN (SELECT district_id FROM district WHERE district_id IS NOT NULL)
"""

_MISSING_MOVIE = "(movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL))"
_MISSING_DIRECTOR = ("(director_id IS NULL OR director_id NOT IN "
                     "(SELECT director_id FROM directors WHERE director_id IS NOT NULL))")
_MISSING_ACTOR = "(actor_id IS NULL OR actor_id NOT IN (SELECT actor_id FROM actors WHERE actor_id IS NOT NULL))"

MOVIE_LINK_ORPHANS_SQL = f"""
SELECT 'movies_directors' AS source, movie_id, director_id AS ref_id, 'unknown_movie' AS reason
FROM movies_directors WHERE {_MISSING_MOVIE}
UNION ALL SELECT 'movies_directors', movie_id, director_id, 'unknown_director'
FROM movies_directors WHERE {_MISSING_DIRECTOR}
UNION ALL SELECT 'movies_genres', movie_id, CAST(NULL AS BIGINT), 'unknown_movie'
FROM movies_genres WHERE {_MISSING_MOVIE}
UNION ALL SELECT 'movie_roles', movie_id, actor_id, 'unknown_movie'
FROM movie_roles WHERE {_MISSING_MOVIE}
UNION ALL SELECT 'movie_roles', movie_id, actor_id, 'unknown_actor'
FROM movie_roles WHERE {_MISSING_ACTOR}
UNION ALL SELECT 'directors_genres', CAST(NULL AS BIGINT), director_id, 'unknown_director'
FROM directors_genres WHERE {_MISSING_DIRECTOR}
"""
