"""Graph searches expressed as iterated joins.

Most graphs here are *memberships*: ``(node, group)`` rows, where two nodes are
linked when they share a group (clients sharing an account, actors sharing a
movie). Working on memberships rather than on node pairs never materialises
the quadratic pairs of a large group: a movie with 10,000 actors contributes
10,000 rows, not 50 million edges.

Every search runs until nothing changes. Each round reduces hot nodes with a
combinable ``min`` before it joins, and ends on the shared checkpoint folder,
so that a lost executor recomputes at most one round.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.session import checkpoint_root, new_work_dir


def _edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    checkpoint_root(memberships.sparkSession)  # make sure checkpoints have a shared home
    return (memberships.where(F.col(node).isNotNull() & F.col(group).isNotNull())
            .select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
            .checkpoint(eager=True))


def smallest_linked(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, smallest)`` for every node that is linked to a smaller one, directly or not.

    Alternates two contractions: every node hands its larger neighbours, then its smaller ones,
    to the least node it knows. Trees become stars around their least node in a number of rounds
    that grows with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint(eager=True))
    before = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("smallest"))
        before = state
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionAll(least.select("u", F.col("m").alias("v"))).distinct().checkpoint(eager=True)


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``(node, component_id, component_size)``: component_id is the smallest node
    connected through shared groups (the node itself when alone)."""
    members = _edges(memberships, node, group)
    hub = members.groupBy("g").agg(F.min("n").alias("hub"))
    links = smallest_linked(members.join(hub, "g").where("n != hub"), "n", "hub")
    labels = (memberships.where(F.col(node).isNotNull()).select(F.col(node).alias("node")).distinct()
              .join(links, "node", "left").withColumn("label", F.coalesce("smallest", "node")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(node), F.col("label").alias("component_id"), "component_size")


def hop_distances(memberships: DataFrame, source, node: str = "node", group: str = "group") -> DataFrame:
    """``(node, hops)`` for every node reachable from ``source`` (0 for itself).

    Breadth-first search: each round moves from the frontier's nodes to their
    groups and on to those groups' nodes. Links run both ways, so what a round
    finds can only have been seen in the two rounds before it. Every round
    writes its new nodes alone. Absent when unreachable.
    """
    spark, kind = memberships.sparkSession, memberships.schema[node].dataType
    edges = _edges(memberships, node, group)
    found = new_work_dir(spark, "hops")

    def keep(nodes: DataFrame, hops: int) -> DataFrame:
        nodes.write.parquet(f"{found}/hops={hops}")
        return spark.read.schema(nodes.schema).parquet(f"{found}/hops={hops}")

    # the source counts as reached when it is a node at all, even without any group
    frontier = keep(memberships.where(F.col(node) == F.lit(source)).select(F.col(node).alias("n")).distinct(), 0)
    earlier, old_groups, hops = frontier, edges.limit(0).select("g"), 0
    while not frontier.isEmpty():
        hops += 1
        groups = (edges.join(frontier, "n").select("g").distinct()
                  .join(old_groups, "g", "left_anti").checkpoint(eager=True))
        reached = keep(edges.join(groups, "g").select("n").distinct()
                       .join(frontier, "n", "left_anti").join(earlier, "n", "left_anti"), hops)
        earlier, frontier, old_groups = frontier, reached, groups
    return (spark.read.parquet(found)
            .select(F.col("n").cast(kind).alias(node), F.col("hops").cast("int").alias("hops")))


@contextmanager
def _without_constraint_propagation(spark):
    """Spark 4.1 can fail optimising unions of checkpointed frames while
    propagating constraints (``key not found`` in Union constraint rewriting);
    the search below only needs the rule off while it builds its plans."""
    key = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def pair_hops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, hops)``: fewest edges between every ordered pair of distinct
    connected nodes of a directed edge list (give both directions for an
    undirected graph). Breadth-first from every node at once: paths grow by
    one edge per round, keeping only pairs not reached before."""
    with _without_constraint_propagation(edges.sparkSession):
        return _pair_hops(edges, src, dst).checkpoint(eager=True)


def _pair_hops(edges: DataFrame, src: str, dst: str) -> DataFrame:
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint(eager=True)
    nodes = e.select(F.col("a").alias("n")).unionAll(e.select(F.col("b").alias("n"))).distinct()
    reached = nodes.select(F.col("n").alias("src"), F.col("n").alias("dst"), F.lit(0).alias("hops"))
    reached = reached.checkpoint(eager=True)
    frontier = reached
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        step = (frontier.alias("f").join(e.alias("e"), F.col("f.dst") == F.col("e.a"))
                .select(F.col("f.src").alias("src"), F.col("e.b").alias("dst")).distinct())
        step = (step.join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
                .withColumn("hops", F.lit(hop)).checkpoint(eager=True))
        reached = reached.unionAll(step).checkpoint(eager=True)
        frontier = step
    return reached.where(F.col("hops") > 0).select(
        F.col("src").alias(src), F.col("dst").alias(dst), F.col("hops").cast("int").alias("hops"))
