"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into halves, and each half is quantised by its own codebook. A cell holds the
vectors with one pair of centroids. Queries visit cells by the sum of their two centroids' nearness
until they have seen enough vectors, which are then ranked by their true scores.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widen.session import new_work_dir

#: Vectors that the codebooks are trained on, and the centroids of each half.
SAMPLE, CENTROIDS = 20_000, 64
#: Share of all vectors that a query looks at. Neighbours among vectors without much structure lie in many
#: cells; where vectors cluster more, a smaller share finds as many.
SHARE = 0.5
#: Vectors and queries that meet in one group of a task; fuller cells are dealt over several.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 5_000


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, begun at evenly spaced points."""
    centroids = points[np.linspace(0, len(points) - 1, size).astype(int)].astype(np.float64)
    for _ in range(rounds):
        nearest = assign(points, centroids)
        count = np.bincount(nearest, minlength=size)
        sums = np.column_stack([np.bincount(nearest, column, size) for column in points.T])
        centroids[count > 0] = sums[count > 0] / count[count > 0, None]
    return centroids


def assign(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of every point."""
    return np.argmax(points @ centroids.T - (centroids ** 2).sum(1) / 2, axis=1)


def visit(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of centroids in falling order of first[i] + second[j], until the cells
    named by them hold `enough` vectors; empty cells are passed over."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    sizes, one, two = held[np.ix_(a, b)], first[a].tolist(), second[b].tolist()
    heap, seen, found = [(-one[0] - two[0], 0, 0)], 0, []
    while heap and seen < enough:
        _, x, y = heapq.heappop(heap)
        if sizes[x, y]:
            found.append((int(a[x]), int(b[y])))
            seen += int(sizes[x, y])
        if y + 1 < len(b):
            heapq.heappush(heap, (-one[x] - two[y + 1], x, y + 1))
        if y == 0 and x + 1 < len(a):
            heapq.heappush(heap, (-one[x + 1] - two[0], x + 1, 0))
    return found


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as one array of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_of_cells(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors (more if tied) of each query among the cells that it visits.

    All have the same first centroid; `cells` has each query's second ones.
    """
    ids, own = vectors["id"].to_numpy(), vectors["second"].to_numpy()
    places = [np.flatnonzero(own == c) for c in range(int(own.max(initial=-1)) + 1)]
    v, q = matrix(vectors["vector"]), matrix(queries["vector"])
    out: list[list[np.ndarray]] = [[], [], []]
    for query, point, cells in zip(queries["query_id"].to_pylist(), q, queries["cells"].to_pylist(), strict=True):
        at = np.concatenate([places[c] for c in cells if c < len(places)] or [np.zeros(0, int)])
        at = at[ids[at] != query]
        if len(at):
            score = (v[at] * point).sum(1)
            if len(at) > k:
                top = score >= np.partition(score, len(at) - k)[len(at) - k]
                at, score = at[top], score[top]
            for part, values in zip(out, (np.full(len(at), query), ids[at], score), strict=True):
                part.append(values)
    kinds = [pa.int64(), pa.int64(), pa.float64()]
    return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, kinds, strict=True)],
                    ["query_id", "vec_id", "score"])


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the vectors that can be compared: not NULL or zero, all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", share: float = SHARE, centroids: int = CENTROIDS) -> DataFrame:
    """The `k` nearest of `vectors` found for each of `queries`: query_id, rank (from 1), vec_id, score.

    Nearness is the inner product in double precision; ties go to the smaller id, and a query's own
    id is no candidate. Vectors that are NULL, zero or hold NULL or non-finite components take no
    part, nor do NULL ids and vectors whose length isn't the most common one. All vectors are
    indexed; only the codebooks come from a sample of `SAMPLE`. Of equal vectors a query can need
    only the k + 1 with the smallest ids, so no more are searched. Repeated rows count once.
    """
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "neighbours")
    known = usable(vectors, id_column, vector_column)
    size = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], RESULT)
    same_size = F.size("vector") == size["size"]
    order = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    known = known.where(same_size).distinct().withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
    sample = matrix(known.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vector"])
    half = max(1, size["size"] // 2)
    centroids = min(centroids, len(sample))
    books = codebook(sample[:, :half], centroids), codebook(sample[:, half:], centroids)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1))
            cells = [assign(p, book) for p, book in zip((points[:, :half], points[:, half:]), books, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)], ["id", "vector", "first", "second"])

    known.select("id", "vector").mapInArrow(index, "id long, vector array<double>, first long, second long").write.parquet(
        f"{path}/index")
    indexed = spark.read.parquet(f"{path}/index")
    held = np.zeros((centroids, centroids), np.int64)
    for first, second, count in indexed.groupBy("first", "second").count().collect():  # at most centroids squared
        held[first, second] = count
    enough = max(k + 1, int(share * held.sum()))  # k besides the query itself

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, rows = matrix(batch.column(1)), []
            nearness = points[:, :half] @ books[0].T, points[:, half:] @ books[1].T
            for n, (one, two) in enumerate(zip(*nearness, strict=True)):
                of: dict[int, list[int]] = {}
                for i, j in visit(one, two, held, enough):
                    of.setdefault(i, []).append(j)
                rows += [(n, i, js) for i, js in of.items()]
            at, firsts, cells = zip(*rows, strict=True) if rows else ((), (), ())
            taken = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(firsts, pa.int64()),
                 pa.array(cells, pa.list_(pa.int64()))], ["query_id", "vector", "first", "cells"])

    asked = usable(queries, id_column, vector_column).where(same_size).distinct()
    asked.mapInArrow(probe, "query_id long, vector array<double>, first long, cells array<long>").write.parquet(
        f"{path}/queries")
    asked = spark.read.parquet(f"{path}/queries")
    visits = dict(asked.groupBy("first").count().collect())
    parts = spark.createDataFrame(
        [(i, -(-int(held[i].sum()) // BLOCK_VECTORS), -(-visits.get(i, 0) // BLOCK_QUERIES)) for i in range(centroids)],
        "first long, v_parts long, q_parts long")
    deal = lambda rows, key, own, other: (
        rows.join(F.broadcast(parts), "first").where("v_parts > 0 and q_parts > 0")
        .withColumn(own, F.pmod(F.xxhash64(key), F.col(own + "s")))
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other + "s") - 1))).drop("v_parts", "q_parts"))
    group = ["first", "v_part", "q_part"]
    found = (deal(asked, "query_id", "q_part", "v_part").groupBy(group)
             .cogroup(deal(indexed, "id", "v_part", "q_part").groupBy(group))
             .applyInArrow(lambda q, v: best_of_cells(q, v, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


RESULT = "query_id long, rank int, vec_id long, score double"
