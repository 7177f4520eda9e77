"""Benchmark passages in training texts, found by a prefix-filtered join of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.texts import Words, by_bytes
from widen.session import new_work_dir

#: Words of a shingle, and the size of the filter of benchmark shingles that every task gets:
#: 2^26 bits are 8 MB, however large the benchmark.
SHINGLE = 5
FILTER_BITS = 26
#: Parts into which the texts that hold one shingle are dealt, as a passage can be in very many.
SALTS = 16


def shingle_filter(windows: DataFrame) -> tuple[np.ndarray, list[int], int]:
    """Filter of the windows' shingles, the shingles' sizes, and the words of the shortest window."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(0))
            hashes, counts = words.hashes(), np.diff(words.first)
            found = [np.zeros(0, np.int64)]
            for size in np.unique(np.minimum(counts, SHINGLE)).tolist():
                first, slot = words.slots(hashes, size, FILTER_BITS)
                found.append(slot[np.minimum(counts, SHINGLE)[words.text[first]] == size])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)) + 1)], ["slot"])

    sizes = windows.select(F.least("n", F.lit(SHINGLE)).alias("size"), "n").groupBy("size").agg(F.min("n")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    parts = (windows.select("window").mapInArrow(slots, "slot long")
             .groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    for part, packed in parts.collect():  # at most 2^26 / 32768 rows of 4 KB
        bits[4096 * (part - 1):4096 * part] = np.frombuffer(packed, np.uint8)
    return bits, [r[0] for r in sizes], min((r[1] for r in sizes), default=1)


def suspicious_passages(docs: DataFrame, bits: np.ndarray, sizes: list[int], shortest: int,
                        id_column: str, text_column: str) -> DataFrame:
    """Every row of `docs` with a number (row), its id, n_words and `passages`: runs of words (first, text) whose shingles
    may all be benchmark shingles. Any window that occurs lies within one of them."""
    filter_bits = docs.sparkSession.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1, 2_000_000):
            words, known = Words(batch.column(1)), filter_bits.value
            hashes, n = words.hashes(), len(words.start)
            covered = np.zeros(n + 1, np.int64)
            for size in sizes:
                first, slot = words.slots(hashes, size, FILTER_BITS)
                first = first[(known[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
                covered += np.bincount(first, minlength=n + 1) - np.bincount(first + size, minlength=n + 1)
            inside = np.cumsum(covered[:n]) > 0
            begins = np.ones(n, bool)
            begins[1:] = (inside[1:] != inside[:-1]) | (words.text[1:] != words.text[:-1])
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], n)[:len(starts)]
            keep = inside[starts] & (ends - starts >= shortest)
            rows: list[list] = [[] for _ in range(batch.num_rows)]
            for a, b in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True):
                text = " ".join(words.data[s:e].tobytes().decode("utf-8", "replace")
                                for s, e in zip(words.start[a:b].tolist(), words.end[a:b].tolist(), strict=True))
                rows[words.text[a]].append({"first": a - int(words.first[words.text[a]]), "words": text})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(words.first)),
                 pa.array(rows, pa.list_(pa.struct([("first", pa.int64()), ("words", pa.string())])))],
                ["row", "id", "n_words", "passages"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), text_column, id_column).mapInArrow(
        cut, f"row long, id {kind}, n_words long, passages array<struct<first: long, words: string>>")


def item_windows(items: DataFrame, window: int, item_column: str, text_column: str) -> DataFrame:
    """Distinct (item, window, n): all runs of `window` words of the items; shorter items are one."""
    lower = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    return (items.select(F.col(item_column).alias("item"), words.alias("w")).where("size(w) > 0")
            .select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, window))).alias("w"))
            .select("item", F.array_join("w", " ").alias("window"), F.size("w").alias("n")).distinct())


def shingles(words: F.Column, size: F.Column, around: int = 0) -> F.Column:
    """Array of structs (at, shingle): all runs of `size` words and where they begin, from 0.

    With `around`, the structs also hold the words from so many before a run's begin to as many after
    (near), and the number of words before those (skipped).
    """
    def struct(i: F.Column) -> F.Column:
        fields = [i.alias("at"), F.array_join(F.slice(words, i + 1, size), " ").alias("shingle")]
        if around:
            skipped = F.greatest(F.lit(0), i - around)
            fields += [skipped.alias("skipped"), F.slice(words, skipped + 1, i - skipped + around).alias("near")]
        return F.struct(*fields)

    return F.transform(F.sequence(F.lit(0), F.size(words) - size), struct)


def contaminated_texts(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text") -> DataFrame:
    """Benchmark passages in every text: `id_column`, n_words, n_hit, items.

    n_hit counts the words inside occurrences of any run of `window` words of an item (of the whole
    item if it is shorter); items are the ids of the items with such runs, sorted as strings. Texts
    and items that are NULL or without words have no hits; items with a NULL id count as hits but
    aren't listed. Repeated rows are judged one by one; other columns are not read. Words and texts
    may be of any length: only the words near a shingle travel with it.

    The join follows from what containment needs: a window occurs only where its rarest shingle
    does, so only that one, by its frequency in all texts, is joined. Its place gives the place of
    the window, which must lie within the passage, and the words there are compared.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "contamination")
    of_items = item_windows(items, window, item_column, item_text_column)
    windows = of_items.select("window", "n").distinct()
    bits, sizes, shortest = shingle_filter(windows)
    suspicious_passages(docs, bits, sizes, shortest, id_column, text_column).write.parquet(path)
    texts = spark.read.parquet(path)

    runs = texts.select("row", F.inline("passages")).select("row", "first", F.split("words", " ").alias("w"))
    held = (runs.select("row", "first", "w", F.explode(F.array(*map(F.lit, sizes or [SHINGLE]))).alias("size"))
            .where("size(w) >= size").select("row", "first", F.inline(shingles(F.col("w"), F.col("size"), window))))
    frequency = held.groupBy("shingle").agg(F.count("*").alias("seen"))
    rarest = (windows.select("window", "n", F.inline(shingles(F.split("window", " "), F.least(F.lit(SHINGLE), "n"))))
              .join(frequency, "shingle", "left")
              .groupBy("window", "n").agg(F.min_by(F.struct("at", "shingle"), F.struct(F.coalesce("seen", F.lit(0)), "at"))
                                          .alias("rare"))
              .select("window", "n", F.col("rare.at").alias("before"), F.col("rare.shingle").alias("shingle"),
                      F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    start = F.col("at") - F.col("before")
    hits = (held.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(rarest, ["shingle", "salt"])
            .where(start >= 0)
            .where(F.array_join(F.slice("near", start - F.col("skipped") + 1, F.col("n")), " ") == F.col("window"))
            .select("row", "window", (F.col("first") + start).alias("start"), (F.col("first") + start + F.col("n")).alias("end")))
    words_hit = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("to")),
        lambda done, x: F.struct((done["sum"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["to"], x["start"]))).alias("sum"),
                                 F.greatest(done["to"], x["end"]).alias("to")), lambda done: done["sum"])
    n_hit = hits.groupBy("row").agg(words_hit.alias("n_hit"))
    of_texts = (hits.select("row", "window").distinct().join(of_items.select("window", "item"), "window")
                .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    return (texts.select("row", F.col("id").alias(id_column), "n_words")
            .join(n_hit, "row", "left").join(of_texts, "row", "left")
            .select(id_column, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
