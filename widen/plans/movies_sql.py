"""SQL statements of the expected rows of the movie jobs (accepted by Spark and DuckDB)."""

MOVIE_FANOUT_SQL = """
WITH d AS (SELECT md.movie_id, count(*) AS n FROM movies_directors md
           JOIN directors x ON md.director_id = x.director_id GROUP BY md.movie_id),
g AS (SELECT movie_id, count(*) AS n FROM movies_genres GROUP BY movie_id),
r AS (SELECT mr.movie_id, count(*) AS n FROM movie_roles mr
      JOIN actors x ON mr.actor_id = x.actor_id GROUP BY mr.movie_id)
SELECT m.movie_id, coalesce(d.n, 0) AS n_directors, coalesce(g.n, 0) AS n_genres,
       coalesce(r.n, 0) AS n_roles, coalesce(d.n, 0) * coalesce(g.n, 0) * coalesce(r.n, 0) AS credit_rows
FROM movies m
LEFT JOIN d ON m.movie_id = d.movie_id
LEFT JOIN g ON m.movie_id = g.movie_id
LEFT JOIN r ON m.movie_id = r.movie_id
"""

MOVIE_NESTED_SQL = """
WITH d AS (SELECT movie_id, list_sort(list(DISTINCT director_id)) AS ids FROM movies_directors
           WHERE director_id IN (SELECT director_id FROM directors) GROUP BY movie_id),
g AS (SELECT movie_id, list_sort(list(DISTINCT genre)) AS gs FROM movies_genres
      WHERE genre IS NOT NULL GROUP BY movie_id),
r AS (SELECT movie_id, list_sort(list(DISTINCT actor_id)) AS ids, count(*) AS n FROM movie_roles
      WHERE actor_id IN (SELECT actor_id FROM actors) GROUP BY movie_id)
SELECT m.movie_id, m.movie_name, m.movie_year, m.movie_rank,
       coalesce(d.ids, []) AS director_ids, coalesce(g.gs, []) AS genres,
       coalesce(r.ids, []) AS actor_ids, coalesce(r.n, 0) AS n_roles
FROM movies m
LEFT JOIN d ON m.movie_id = d.movie_id
LEFT JOIN g ON m.movie_id = g.movie_id
LEFT JOIN r ON m.movie_id = r.movie_id
"""

CREDITS_PER_ACTOR_SQL = """
WITH n AS (SELECT actor_id, count(*) AS n_roles FROM movie_roles GROUP BY actor_id),
f AS (SELECT r.actor_id, count(DISTINCT r.movie_id) AS n_movies, min(m.movie_year) AS first_year,
             max(m.movie_year) AS last_year
      FROM movie_roles r JOIN movies m ON r.movie_id = m.movie_id GROUP BY r.actor_id)
SELECT a.actor_id, coalesce(n.n_roles, 0) AS n_roles, coalesce(f.n_movies, 0) AS n_movies,
       f.first_year, f.last_year
FROM actors a LEFT JOIN n ON a.actor_id = n.actor_id LEFT JOIN f ON a.actor_id = f.actor_id
"""

DIRECTOR_TOP_GENRE_SQL = """
WITH ranked AS (
  SELECT director_id, genre, prob,
         row_number() OVER (PARTITION BY director_id ORDER BY prob DESC, genre ASC) AS rn,
         count(DISTINCT genre) OVER (PARTITION BY director_id) AS n_genres
  FROM directors_genres)
SELECT director_id, genre, prob, n_genres FROM ranked WHERE rn = 1
"""

DIRECTOR_GENRE_SHARES_SQL = """
WITH md AS (SELECT DISTINCT director_id, movie_id FROM movies_directors
            WHERE director_id IS NOT NULL AND movie_id IS NOT NULL),
mg AS (SELECT DISTINCT movie_id, genre FROM movies_genres WHERE movie_id IS NOT NULL AND genre IS NOT NULL),
dmg AS (SELECT md.director_id, md.movie_id, mg.genre FROM md JOIN mg ON md.movie_id = mg.movie_id),
lab AS (SELECT director_id, count(DISTINCT movie_id) AS n FROM dmg GROUP BY director_id)
SELECT dmg.director_id, dmg.genre, count(*) AS n_movies, count(*) / max(lab.n) AS prob
FROM dmg JOIN lab ON dmg.director_id = lab.director_id
GROUP BY dmg.director_id, dmg.genre
"""

GENRE_VARIANTS_SQL = """
WITH t AS (SELECT genre FROM movies_genres UNION ALL SELECT genre FROM directors_genres),
s AS (SELECT genre, count(*) AS n FROM t WHERE genre IS NOT NULL GROUP BY genre)
SELECT lower(regexp_replace(genre, '^\\s+|\\s+$', '', 'g')) AS genre_key,
       list_sort(list(genre)) AS spellings, sum(n) AS n_rows
FROM s GROUP BY 1 HAVING count(*) >= 2
"""

ACTOR_REACH_EXACT_SQL = """
WITH g AS (SELECT DISTINCT genre FROM movies_genres),
p AS (SELECT mg.genre, count(DISTINCT r.actor_id) AS n
      FROM (SELECT DISTINCT movie_id, genre FROM movies_genres) mg
      JOIN movie_roles r ON mg.movie_id = r.movie_id GROUP BY mg.genre)
SELECT g.genre, coalesce(p.n, 0) AS n_actors FROM g LEFT JOIN p ON g.genre IS NOT DISTINCT FROM p.genre
"""

DIRECTOR_ACTOR_COLLABORATIONS_SQL = """
WITH d AS (SELECT DISTINCT md.director_id, m.movie_id, m.movie_year FROM movies_directors md
           JOIN (SELECT DISTINCT movie_id, movie_year FROM movies) m USING (movie_id)
           WHERE md.director_id IN (SELECT director_id FROM directors)),
     a AS (SELECT DISTINCT actor_id, movie_id FROM movie_roles WHERE actor_id IN (SELECT actor_id FROM actors)),
     n AS (SELECT director_id, count(DISTINCT movie_id) AS n FROM d GROUP BY director_id)
SELECT director_id, actor_id, count(DISTINCT movie_id) AS n_movies, count(DISTINCT movie_id) / any_value(n) AS director_share,
       min(movie_year) AS first_year, max(movie_year) AS last_year
FROM d JOIN a USING (movie_id) JOIN n USING (director_id) GROUP BY director_id, actor_id
"""
