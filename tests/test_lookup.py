"""First-match lookups, co-groups and lookup chains against brute-force versions."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.conftest import rows_of
from widen.operators.lookup import (
    ChainStep,
    cogroup_by_key,
    key_by,
    lookup_chain,
    lookup_first,
    unnest_cogroup,
    without_flags,
)
from widen.plans import chains
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, read_tables


def brute_lookup(preserved: list[dict], found: list[dict], found_cols: list[str], key: str,
                 order: tuple[str, ...]) -> list[dict]:
    """Row-by-row version: dicts whose missing keys are absent fields."""
    ordered = [c for c in order if c != key] + [c for c in found_cols if c not in order and c != key]
    groups: dict = {}
    for r in found:
        if key in r:
            groups.setdefault(r[key], []).append(r)
    first = {k: min(rows, key=lambda r: tuple((r.get(c) is None, r.get(c)) for c in ordered))
             for k, rows in groups.items()}
    out = []
    for p in preserved:
        row = dict(p)
        if p[key] in first:
            row.update(first[p[key]])
        out.append(row)
    return out


def brute_chain(tables, seed_name, steps):
    cols = list(tables[seed_name][0].keys()) if tables[seed_name] else []
    found = tables[seed_name]
    for name, key, order in steps:
        pres = tables[name]
        pres_cols = list(pres[0].keys())
        found = brute_lookup(pres, found, cols, key, order)
        cols = pres_cols + [c for c in cols if c not in pres_cols]
    return found


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def multiset(rows, columns):
    return Counter(tuple(repr(r.get(c)) for c in columns) for r in rows)


BANK_STEPS = [("trans", "account_id", ("account_id",)), ("district", "district_id", ("trans_id",)),
              ("disp", "account_id", ("district_id",)), ("client", "client_id", ("disp_id",))]
MOVIE_STEPS = [("movies_directors", "movie_id", ("movie_id",)), ("movies_genres", "movie_id", ("director_id",)),
               ("movie_roles", "movie_id", ("genre",)), ("actors", "actor_id", ("movie_id", "role")),
               ("directors", "director_id", ("actor_id",)), ("directors_genres", "director_id", ("director_id",))]


@pytest.mark.parametrize("where", ["small", "odd"])
def test_bank_chain_matches_brute_force(spark, request, where):
    base = request.getfixturevalue(where)
    frames = read_tables(spark, base, BANK_TABLES)
    got = chains.bank_lookup_chain_job(spark, base, log_table=None)
    want = brute_chain({n: as_dicts(f) for n, f in frames.items()}, "account", BANK_STEPS)
    assert got.columns == chains.BANK_CHAIN_COLUMNS
    assert got.count() == frames["client"].count()
    assert multiset(as_dicts(got), got.columns) == multiset(want, got.columns)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_movie_chain_matches_brute_force(spark, request, where):
    base = request.getfixturevalue(where)
    frames = read_tables(spark, base, MOVIE_TABLES)
    got = chains.movie_lookup_chain_job(spark, base)
    want = brute_chain({n: as_dicts(f) for n, f in frames.items()}, "movies", MOVIE_STEPS)
    assert got.count() == frames["directors_genres"].count()
    assert multiset(as_dicts(got), got.columns) == multiset(want, got.columns)


def test_first_match_hand_made(spark):
    # made-up rows covering first match, shared keys, NULL overwrite, miss and NULL keys
    src = spark.createDataFrame([(1, "a", "L1"), (1, "b", "L2"), (2, "c", "L3"), (3, "d", "L4"), (None, "e", "L5")],
                                "k long, x string, v string")
    lk = spark.createDataFrame([(1, 2, "R2"), (1, 1, "R1"), (2, 1, None), (4, 1, "R4"), (None, 1, "RN")],
                               "k long, seq int, v string")
    got = rows_of(lookup_first(src, lk, "k", ["seq"]))
    want = sorted([(1, "a", "R1", 1), (1, "b", "R1", 1), (2, "c", None, 1), (3, "d", "L4", None),
                   (None, "e", "RN", 1)], key=repr)
    assert got == want
    grouped = cogroup_by_key({"s": (src, "k"), "l": (lk, "k")})
    sizes = {r["key"]: (len(r["s"]), len(r["l"])) for r in grouped.collect()}
    assert sizes == {1: (2, 2), 2: (1, 1), 3: (1, 0), 4: (0, 1), None: (1, 1)}
    assert rows_of(unnest_cogroup(grouped, "s", "l", ["seq"])) == want
    assert lookup_first(src, lk, "k").count() == 5


def test_absent_is_not_null(spark):
    # made-up three-table chain: a value carried, a real NULL carried, absent fields not overwriting
    a = spark.createDataFrame([(1, "from_a"), (2, None)], "a long, v string")
    b = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "a long, b long")
    c = spark.createDataFrame([(10, "c1"), (20, "c2"), (30, "c3"), (40, "c4")], "b long, v string")
    stages = lookup_chain(a, [ChainStep(b, "a"), ChainStep(c, "b")])
    got = rows_of(without_flags(stages[-1], ["b", "v", "a"]))
    assert got == sorted([(10, "from_a", 1), (20, None, 2), (30, "c3", 3), (40, "c4", None)], key=repr)


def test_key_by_keeps_null_keys(spark, odd):
    from widen.sources.tables import read_table
    trans = read_table(spark, odd, "trans")
    keyed = key_by(trans, "account_id")
    assert keyed.count() == trans.count()
    assert keyed.where("key IS NULL").count() == trans.where("account_id IS NULL").count()
    assert keyed.schema["row"].dataType.fieldNames() == trans.columns


def test_row_log_names_fields(spark, small, tmp_path):
    log = chains.chain_stage_row_log_job(spark, small, log_table="test_row_log")
    counts = {r["stage"]: r["count"] for r in log.groupBy("stage").count().collect()}
    frames = read_tables(spark, small, BANK_TABLES)
    assert counts == {1: frames["trans"].count(), 2: frames["district"].count(),
                      3: frames["disp"].count(), 4: frames["client"].count()}
    for r in log.where("stage = 4").limit(50).collect():
        fields = json.loads(r["contents"])
        assert "client_id" in fields
        for name in fields:
            assert f"{name}:" in r["kind"]


def test_movie_row_log_counts_each_stage(spark, small):
    log = chains.movie_chain_stage_row_log_job(spark, small, log_table="test_movie_row_log")
    counts = {r["stage"]: r["count"] for r in log.groupBy("stage").count().collect()}
    frames = read_tables(spark, small, MOVIE_TABLES)
    preserved = ["movies_directors", "movies_genres", "movie_roles", "actors", "directors", "directors_genres"]
    assert counts == {i + 1: frames[n].count() for i, n in enumerate(preserved)}
    for r in log.where("stage = 6").limit(30).collect():
        assert "director_id" in json.loads(r["contents"])


@pytest.mark.parametrize("where", ["small", "odd"])
def test_cogroup_then_unnest_equals_lookup(spark, request, where):
    from widen.plans import bank
    base = request.getfixturevalue(where)
    t = read_tables(spark, base, ("trans", "account"))
    order = ["account_id", "district_id", "frequency", "date"]
    grouped = cogroup_by_key({"s": (t["trans"], "account_id"), "l": (t["account"], "account_id")})
    composed = unnest_cogroup(grouped, "s", "l", order).select(*bank.TRANS_COLUMNS, "district_id", "frequency")
    assert rows_of(composed) == rows_of(bank.lookup_account_for_trans(t["trans"], t["account"]))
