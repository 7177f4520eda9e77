"""Movie jobs against SQL statements of their expected rows and brute-force checks."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import assert_same_rows, duck, rows_of
from widen.plans import movies, movies_sql

CASES = [
    (movies.movie_fanout_counts_job, movies_sql.MOVIE_FANOUT_SQL),
    (movies.movie_nested_credits_job, movies_sql.MOVIE_NESTED_SQL),
    (movies.credits_per_actor_job, movies_sql.CREDITS_PER_ACTOR_SQL),
    (movies.director_top_genre_job, movies_sql.DIRECTOR_TOP_GENRE_SQL),
    (movies.derive_director_genre_shares_job, movies_sql.DIRECTOR_GENRE_SHARES_SQL),
    (movies.genre_spelling_variants_job, movies_sql.GENRE_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_job_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_fanout_predicts_credit_rows(spark, small):
    fan = movies.movie_fanout_counts_job(spark, small)
    total = sum(r["credit_rows"] for r in fan.collect())
    assert total == movies.movie_credits_job(spark, small).count()


@pytest.mark.parametrize("where", ["small", "odd"])
def test_actor_reach_within_five_percent(spark, request, where):
    base = request.getfixturevalue(where)
    est = {r["genre"]: r["n_actors"] for r in movies.approx_actor_reach_by_genre_job(spark, base).collect()}
    exact = dict(duck(base).execute(movies_sql.ACTOR_REACH_EXACT_SQL).fetchall())
    assert set(est) == set(exact)
    for genre, n in exact.items():
        assert abs(est[genre] - n) <= 0.05 * n, (genre, est[genre], n)


def test_cogroup_movie_links_matches_brute_force(spark, odd):
    from widen.sources.tables import read_table
    got = {}
    for r in movies.cogroup_movie_links_job(spark, odd).collect():
        got[r["movie_id"]] = tuple(Counter(tuple(x) for x in r[c]) for c in
                                   ("movie_rows", "director_rows", "genre_rows", "role_rows"))
    want: dict = {}
    for i, name in enumerate(["movies", "movies_directors", "movies_genres", "movie_roles"]):
        for row in read_table(spark, odd, name).collect():
            entry = want.setdefault(row["movie_id"], tuple(Counter() for _ in range(4)))
            entry[i][tuple(row)] += 1
    assert got == want


def test_view_reflects_base_tables(spark, small, tmp_path):
    import shutil
    for name in movies.MOVIE_TABLES:
        shutil.copy(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    view = movies.publish_credits_view(spark, str(tmp_path))
    before = view.count()
    # a copy of the roles with every credit twice doubles the credits read through the view
    roles = spark.read.parquet(f"{small}/movie_roles.parquet")
    roles.unionAll(roles).write.mode("overwrite").parquet(str(tmp_path / "roles2"))
    shutil.rmtree(tmp_path / "movie_roles.parquet", ignore_errors=True)
    (tmp_path / "movie_roles.parquet").unlink(missing_ok=True)
    shutil.copytree(tmp_path / "roles2", tmp_path / "movie_roles.parquet")
    assert spark.table("movie_credits_view").count() == 2 * before
    again = movies.publish_credits_view(spark, str(tmp_path))
    assert again.count() == 2 * before


def test_nested_lists_sorted(spark, odd):
    for r in movies.movie_nested_credits_job(spark, odd).collect():
        assert list(r["genres"]) == sorted(r["genres"])
        assert list(r["actor_ids"]) == sorted(r["actor_ids"])


def test_adhoc_equals_flagship(spark, odd):
    assert rows_of(movies.movie_credits_adhoc_job(spark, odd)) == rows_of(movies.movie_credits_job(spark, odd))
