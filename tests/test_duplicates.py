"""Movies entered several times against a comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

import pytest

from tests.conftest import rows_of
from widen.plans.graphs import duplicate_movies
from widen.sources.tables import SCHEMAS, read_tables

TABLES = ("movies", "movies_directors", "movie_roles")


def groups_by_hand(movies, directed, played):
    people = {}
    for person, movie, *_ in directed:
        people.setdefault(movie, set()).add(("director", person))
    for person, movie, *_ in played:
        people.setdefault(movie, set()).add(("actor", person))
    films = {}
    for movie, name, year, _ in movies:
        if None not in (movie, name, year):
            films.setdefault((name.strip().lower(), year), set()).add(movie)
    group = {}
    for same in films.values():
        for a, b in combinations(same, 2):
            if any(p[1] is not None for p in people.get(a, set()) & people.get(b, set())):
                joined = group.get(a, {a}) | group.get(b, {b})
                group |= dict.fromkeys(joined, joined)
    return sorted(((m, min(g), len(g)) for m, g in group.items()), key=repr)


@pytest.mark.parametrize("where", ["medium", "odd"])
def test_groups_equal_all_pairs(spark, request, where):
    t = read_tables(spark, request.getfixturevalue(where), TABLES)
    again = t["movies"].where("movie_id % 9 = 0").selectExpr(  # made-up second entries, some under a padded title
        "movie_id + 1000000000 AS movie_id", "concat(' ', upper(movie_name)) AS movie_name", "movie_year", "movie_rank")
    directed = t["movies_directors"].where("movie_id % 9 = 0").selectExpr("director_id", "movie_id + 1000000000 AS movie_id")
    movies, directed = t["movies"].unionByName(again), t["movies_directors"].unionByName(directed)
    want = groups_by_hand(*(df.collect() for df in (movies, directed, t["movie_roles"])))
    assert want and rows_of(duplicate_movies(movies, directed, t["movie_roles"])) == want


def test_chains_and_near_misses(spark):
    # made-up movies: 1-2-3 form a chain; 4 has another year, 5 none, 6 shares only a number between director and actor
    movies = [(1, "Dawn", 1990, None), (2, " dawn ", 1990, 5.0), (3, "DAWN", 1990, None), (4, "Dawn", 1991, None),
              (5, "Dawn", None, None), (6, "Dawn", 1990, None)]
    directed = [(7, 1), (7, 2), (7, 4), (7, 5), (8, 6), (None, 6), (None, 1)]
    played = [(8, 2, "a"), (8, 2, "b"), (8, 3, None), (7, 6, "c")]
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in zip(TABLES, (movies, directed, played), strict=True)]
    assert rows_of(duplicate_movies(*tables)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert duplicate_movies(*(df.limit(0) for df in tables)).isEmpty()
