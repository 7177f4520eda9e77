"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from widen.operators.graph import smallest_linked

SEED = 42
BITS = 64


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lower-cased and ASCII white space parts words; a text of fewer words than a
    shingle is one shingle. A bit is set if more than half of the shingles' hashes have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1:]
    first = np.append(0, ends + 1)[:len(last)]
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)],
                      np.uint64)
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        columns = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8).T
        for byte, column in enumerate(columns):
            set_in[8 * byte:8 * byte + 8] += np.bincount(column, minlength=256) @ BYTE_BITS
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id_column` and `fingerprint` (long) of every row; a NULL text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id_column, "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(compute, f"`{id_column}` {kind}, fingerprint long")


def signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def covering_masks(radius: int) -> list[int]:
    """2^(radius + 1) - 1 bit masks, one of which misses any given `radius` bits.

    Every bit has a non-zero code of radius + 1 digits, and the mask of a vector keeps the bits
    whose code has an odd product with it. For `radius` codes there is always a vector that has
    an even product with each.
    """
    vectors = range(1, 1 << (radius + 1))
    code = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (code[i] & v).bit_count() % 2) for v in vectors]


def flips(number: str, most: int) -> F.Column:
    """Array of structs (key, n): `number` with every choice of n <= `most` bits flipped."""
    changes = [(sum(1 << i for i in bits), n) for n in range(most + 1) for bits in combinations(range(BITS), n)]
    table = F.array(*[F.struct(F.lit(signed(c)).alias("change"), F.lit(n).alias("n")) for c, n in changes])
    return F.transform(table, lambda x: F.struct(F.col(number).bitwiseXOR(x["change"]).alias("key"), x["n"].alias("n")))


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint`s with at most `radius` differing bits.

    Covering tables find the candidates: a fingerprint alone in its bucket of every table has no
    partner. Candidates are then compared through the numbers that lie between them: two are
    close exactly if flipping half of the radius in each (rounded up in one, down in the other)
    can give the same number. As few fingerprints lie that close to one number, no group grows
    with the data and no pairs within a bucket are listed.
    """
    masks = [F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bucket"))
             for t, m in enumerate(covering_masks(radius))]
    keys = distinct.select("fingerprint", F.inline(F.array(*masks)))
    shared = keys.groupBy("t", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = keys.join(shared, ["t", "bucket"], "left_semi").select("fingerprint").distinct()
    between = (candidates.select("fingerprint", F.inline(flips("fingerprint", (radius + 1) // 2)))
               .groupBy("key").agg(F.min(F.when(F.col("n") <= radius // 2, F.col("fingerprint"))).alias("a"),
                                   F.collect_list("fingerprint").alias("near"))
               .where("a is not null and size(near) > 1"))
    return between.select("a", F.explode("near").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near duplicates: `id_column`, fingerprint (long), component_id.

    Texts are linked if their fingerprints differ in at most `max_bits` bits; component_id is the
    smallest id reachable over links, the text's own if it has none. Copies share a fingerprint
    and are linked through it, so their number does not matter. Texts without words have
    fingerprint 0 and are linked like others. NULL ids are ignored when the smallest is taken, so
    a group of NULL ids has component NULL. Repeated rows are repeated; other columns aren't read.
    """
    from widen.session import new_work_dir

    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle, id_column, text_column).write.parquet(path)
    marked = spark.read.parquet(path)
    least = marked.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    groups = smallest_linked(close_fingerprints(least.select("fingerprint"), max_bits)).select(
        F.col("node").alias("fingerprint"), F.col("smallest").alias("hub"))
    linked = least.join(groups, "fingerprint", "left").withColumn("hub", F.coalesce("hub", "fingerprint"))
    component = linked.groupBy("hub").agg(F.min("least").alias("component_id"))
    of = linked.select("fingerprint", "hub").join(component, "hub").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select(id_column, "fingerprint", "component_id")
