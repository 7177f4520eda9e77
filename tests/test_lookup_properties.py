"""Property checks of the first-match lookup on generated small tables with NULL
keys, NULL values and repeated rows (all values are made up for the test)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_lookup import brute_lookup
from widen.operators.lookup import ChainStep, lookup_chain, lookup_first, without_flags

keys = st.one_of(st.none(), st.integers(0, 4))
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", ""]))
source_rows = st.lists(st.tuples(keys, texts, st.integers(0, 3)), min_size=0, max_size=12)
lookup_rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 3)), texts), min_size=0, max_size=12)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(src=source_rows, lk=lookup_rows)
def test_lookup_first_matches_row_by_row(spark, src, lk):
    s = spark.createDataFrame(src, "k long, x string, n int")
    look = spark.createDataFrame(lk, "k long, seq int, x string")
    got = Counter(tuple(r) for r in lookup_first(s, look, "k", ["seq"]).collect())
    want_rows = brute_lookup([dict(zip(("k", "x", "n"), r)) for r in src],
                             [dict(zip(("k", "seq", "x"), r)) for r in lk], ["k", "seq", "x"], "k", ("seq",))
    want = Counter((r["k"], r["x"], r["n"], r.get("seq")) for r in want_rows)
    assert got == want
    assert sum(got.values()) == len(src)


@SETTINGS
@given(a=st.lists(st.tuples(keys, texts), max_size=8), b=st.lists(st.tuples(keys, keys), max_size=8),
       c=st.lists(st.tuples(keys, texts), max_size=8))
def test_two_step_chain_matches_row_by_row(spark, a, b, c):
    fa = spark.createDataFrame(a, "a long, v string")
    fb = spark.createDataFrame(b, "a long, b long")
    fc = spark.createDataFrame(c, "b long, v string")
    stages = lookup_chain(fa, [ChainStep(fb, "a"), ChainStep(fc, "b")])
    got = Counter(tuple(r) for r in without_flags(stages[-1], ["b", "v", "a"]).collect())
    step1 = brute_lookup([dict(zip(("a", "b"), r)) for r in b], [dict(zip(("a", "v"), r)) for r in a],
                         ["a", "v"], "a", ())
    step2 = brute_lookup([dict(zip(("b", "v"), r)) for r in c], step1, ["a", "b", "v"], "b", ())
    want = Counter((r.get("b"), r.get("v"), r.get("a")) for r in step2)
    assert got == want
