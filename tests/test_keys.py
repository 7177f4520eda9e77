"""Profiles, key discovery and graph jobs against SQL and brute-force searches."""

from __future__ import annotations

from collections import deque

import pytest
from widen.plans import graphs
from widen.sources.tables import read_table


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for n, g in pairs:
        if n is None:
            continue
        parent.setdefault(n, n)
        if g is not None:
            groups.setdefault(g, []).append(n)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in parent}
    mins = {}
    for n, root in comp.items():
        mins[root] = min(mins.get(root, n), n)
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {n: (mins[comp[n]], sizes[comp[n]]) for n in comp}


@pytest.mark.parametrize("job,table,node,group", [
    (graphs.client_household_components_job, "disp", "client_id", "account_id"),
    (graphs.actor_costar_components_job, "movie_roles", "actor_id", "movie_id"),
])
def test_components_match_union_find(spark, small, job, table, node, group):
    rows = read_table(spark, small, table).select(node, group).collect()
    want = brute_components([(r[0], r[1]) for r in rows])
    got = {r[0]: (r[1], r[2]) for r in job(spark, small).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # made-up memberships forming one chain 0-1-2-...-40 plus a loner
    pairs = [(i, i) for i in range(41)] + [(i + 1, i) for i in range(40)] + [(99, None)]
    df = spark.createDataFrame(pairs, "node long, group long")
    from widen.operators.graph import connected_components
    got = {r[0]: (r[1], r[2]) for r in connected_components(df).collect()}
    assert got == brute_components(pairs)


def test_components_of_a_chain_in_the_worst_order(spark):
    # made-up memberships: 1,200 nodes in a chain numbered 1, n, n-1, ..., 2
    from widen.operators.graph import connected_components
    order = [1, *range(1200, 1, -1)]
    pairs = [(v, i) for i, v in enumerate(order)] + [(v, i + 1) for i, v in enumerate(order)]
    got = connected_components(spark.createDataFrame(pairs, "node long, group long")).collect()
    assert len(got) == 1200 and {tuple(r[1:]) for r in got} == {(1, 1200)}


def test_costar_distance_matches_bfs(spark, small):
    rows = read_table(spark, small, "movie_roles").select("actor_id", "movie_id").collect()
    by_actor, by_movie = {}, {}
    for a, m in rows:
        if a is None or m is None:
            continue
        by_actor.setdefault(a, set()).add(m)
        by_movie.setdefault(m, set()).add(a)
    counts = {}
    for a, _ in rows:
        if a is not None:
            counts[a] = counts.get(a, 0) + 1
    source = min(counts, key=lambda a: (-counts[a], a))
    dist, queue = {source: 0}, deque([source])
    while queue:
        a = queue.popleft()
        for m in by_actor.get(a, ()):
            for b in by_movie[m]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    queue.append(b)
    got = {r[0]: r[1] for r in graphs.actor_costar_distance_job(spark, small).collect()}
    assert got == dist


def test_distance_source_without_groups(spark):
    # made-up memberships: node 7 appears only with a NULL group
    from widen.operators.graph import hop_distances
    df = spark.createDataFrame([(1, 10), (2, 10), (7, None)], "node long, group long")
    assert {r[0]: r[1] for r in hop_distances(df, 7).collect()} == {7: 0}
    assert {r[0]: r[1] for r in hop_distances(df, 1).collect()} == {1: 0, 2: 1}
    assert hop_distances(df, 99).count() == 0
