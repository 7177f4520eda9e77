"""SQL statements of the expected rows of the key-discovery jobs (DuckDB dialect)."""

HOT_LINK_VALUES_SQL = """
WITH v AS (
  SELECT 'trans' AS table_name, 'account_id' AS column_name, account_id AS value FROM trans
  UNION ALL SELECT 'disp', 'account_id', account_id FROM disp
  UNION ALL SELECT 'disp', 'client_id', client_id FROM disp
  UNION ALL SELECT 'account', 'district_id', district_id FROM account
  UNION ALL SELECT 'client', 'district_id', district_id FROM client
  UNION ALL SELECT 'movies_directors', 'movie_id', movie_id FROM movies_directors
  UNION ALL SELECT 'movies_directors', 'director_id', director_id FROM movies_directors
  UNION ALL SELECT 'movies_genres', 'movie_id', movie_id FROM movies_genres
  UNION ALL SELECT 'movie_roles', 'movie_id', movie_id FROM movie_roles
  UNION ALL SELECT 'movie_roles', 'actor_id', actor_id FROM movie_roles
  UNION ALL SELECT 'directors_genres', 'director_id', director_id FROM directors_genres),
totals AS (
  SELECT 'trans' AS t, count(*) AS n FROM trans UNION ALL SELECT 'disp', count(*) FROM disp
  UNION ALL SELECT 'account', count(*) FROM account UNION ALL SELECT 'client', count(*) FROM client
  UNION ALL SELECT 'movies_directors', count(*) FROM movies_directors
  UNION ALL SELECT 'movies_genres', count(*) FROM movies_genres
  UNION ALL SELECT 'movie_roles', count(*) FROM movie_roles
  UNION ALL SELECT 'directors_genres', count(*) FROM directors_genres),
c AS (SELECT table_name, column_name, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name
                                   ORDER BY n_rows DESC, value ASC) AS rank FROM c)
SELECT r.table_name, r.column_name, r.rank, r.value, r.n_rows, r.n_rows / totals.n AS share
FROM r JOIN totals ON r.table_name = totals.t WHERE r.rank <= 10
"""


def _profile_sql() -> str:
    from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, SCHEMAS
    parts = []
    for table in BANK_TABLES + MOVIE_TABLES:
        for pos, field in enumerate(SCHEMAS[table].fieldNames()):
            c = f'"{field}"'
            parts.append(
                f"SELECT '{table}' AS table_name, '{field}' AS column_name, {pos} AS col_pos, "
                f"count(*) AS n_rows, count(*) - count({c}) AS n_nulls, count(DISTINCT {c}) AS n_distinct, "
                f"(count(*) - count({c}) = 0 AND count(DISTINCT {c}) = count(*)) AS is_key FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    from itertools import combinations

    from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, SCHEMAS
    holders: dict[str, list[str]] = {}
    for table in BANK_TABLES + MOVIE_TABLES:
        for field in SCHEMAS[table].fieldNames():
            if field.endswith("_id"):
                holders.setdefault(field, []).append(table)
    parts = []
    for column, tables in holders.items():
        for left, right in combinations(sorted(tables), 2):
            parts.append(f"""
SELECT '{left}' AS left_table, '{right}' AS right_table, '{column}' AS column_name,
  coalesce(sum(CASE WHEN r.n IS NULL THEN l.n END), 0) AS left_orphans,
  coalesce(sum(CASE WHEN l.n IS NULL THEN r.n END), 0) AS right_orphans,
  coalesce(max(CASE WHEN l.n IS NOT NULL AND r.n IS NOT NULL THEN l.n END), 0) AS left_max,
  coalesce(max(CASE WHEN l.n IS NOT NULL AND r.n IS NOT NULL THEN r.n END), 0) AS right_max
FROM (SELECT {column} AS v, count(*) AS n FROM {left} WHERE {column} IS NOT NULL GROUP BY 1) l
FULL OUTER JOIN (SELECT {column} AS v, count(*) AS n FROM {right} WHERE {column} IS NOT NULL GROUP BY 1) r
ON l.v = r.v""")
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT *, CASE WHEN left_max = 0 OR right_max = 0 THEN NULL
               WHEN left_max = 1 AND right_max = 1 THEN '1:1'
               WHEN left_max = 1 THEN '1:N' WHEN right_max = 1 THEN 'N:1' ELSE 'N:M' END AS kind
FROM ({body}) links
"""


COLUMN_PROFILE_SQL = _profile_sql()
FOREIGN_KEY_LINKS_SQL = _fk_sql()
