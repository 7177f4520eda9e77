"""Passages that repeat themselves over and over, such as "buy now buy now buy now", found by suffix arrays.

A run is a longest stretch of words in which words one period apart are equal, at least two periods
long. At its end stands a square (two copies of one period) whose next word breaks the repetition: its
copies are suffixes in different children of an LCP interval as deep as the period. So for every
interval of the suffix array, each suffix outside the largest child is tested: does the suffix one
depth before or after it lie in another child? Squares found so are moved left, word by word in
effect, as far as the repetition goes, which gives the run. A suffix is outside the largest child at
most log n times, so the tests number n log n at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from widen.llm.texts import Words, by_bytes, byte_classes

#: Everything but spaces, tabs and line breaks.
VISIBLE = byte_classes((range(0x00, 0x09), range(0x0E, 0x20), range(0x21, 0x100)))
AS_IS = np.arange(256, dtype=np.uint8)


def starts_of(change: np.ndarray) -> np.ndarray:
    """For every place, the last place up to it where `change` is true (the first always counts)."""
    return np.maximum.accumulate(np.where(change, np.arange(len(change)), 0))


def changes(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values[:1] - 1) != 0


def prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal.

    Equal prefixes have equal ranks. The last symbol, and one in every repeated stretch's way out of its
    text, must be unique.
    """
    n, active = len(symbols), np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int32)
    rank[active] = starts_of(changes(symbols[active]))
    levels, size = [rank], 1
    while True:
        single = np.bincount(rank[active], minlength=n)[rank[active]] == 1
        active = active[~single]
        if not len(active):
            return levels
        key = rank[active].astype(np.int64) * n + rank[active + size]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        whole = rank[active]
        rank = rank.copy()
        rank[active] = whole + starts_of(changes(key)) - starts_of(changes(whole))
        levels.append(rank)
        size *= 2


def common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from places a and b on are equal; with `back`, how many before them."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step, rank = 1 << k, levels[k]
        x, y = (a - length - step, b - length - step) if back else (a + length, b + length)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(rank))
        length += step * (inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)]))
    return length


def next_smaller(values: np.ndarray) -> np.ndarray:
    """For every place, the first later one with a smaller value; there must be one, but for the last."""
    least = [values]
    while len(least[-1]) > 1 << len(least) - 1:
        step = 1 << len(least) - 1
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    place = np.arange(1, len(values) + 1)
    for k in range(len(least) - 1, -1, -1):
        inside = place < len(least[k])
        place += (inside & (least[k][np.where(inside, place, 0)] >= values)) << k
    return place


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Begins and periods of all squares that end where their repetition does."""
    rank = levels[-1].astype(np.int64)
    suffix = np.empty_like(rank)
    suffix[rank] = np.arange(len(rank))
    shared = np.concatenate([[-1], common(levels, suffix[:-1], suffix[1:]), [-1]])
    right = next_smaller(shared)
    left = len(shared) - 1 - next_smaller(shared[::-1])[::-1]
    splits = np.flatnonzero(shared > 0)  # places between an interval's children
    splits = splits[np.lexsort((splits, right[splits], left[splits]))]
    if not len(splits):
        return splits, splits
    first = changes(left[splits]) | changes(right[splits])
    heads = splits[first]  # every interval once, with its first child
    begin = np.concatenate([splits, left[heads]])
    last = np.append(first[1:], True)
    end = np.concatenate([np.where(last, right[splits], np.append(splits[1:], 0)), heads])
    interval = np.cumsum(first) - 1
    interval = np.concatenate([interval, np.arange(len(heads))])
    order = np.lexsort((end - begin, interval))
    small = order[~np.append(changes(interval[order])[1:], True)]  # all but each interval's largest child
    begin, end, head = begin[small], end[small], heads[interval[small]]
    size = end - begin
    child = np.repeat(np.arange(len(small)), size)
    x = suffix[np.arange(len(child)) + np.repeat(begin - (np.cumsum(size) - size), size)]
    period, found = shared[head][child], []
    for other in (x + period, x - period):
        inside = (other >= 0) & (other < len(rank))
        place = rank[np.where(inside, other, 0)]
        twin = (inside & (place >= left[head][child]) & (place < right[head][child])
                & ((place < begin[child]) | (place >= end[child])))
        found.append((np.minimum(x, other)[twin], period[twin]))
    return np.concatenate([b for b, _ in found]), np.concatenate([p for _, p in found])


def runs(symbols: np.ndarray, least: int) -> np.ndarray:
    """Rows of (start, end, smallest period) of all runs of `least` symbols or more, by start and end."""
    levels = prefix_ranks(symbols)
    begin, period = branching_squares(levels)
    end = begin + 2 * period
    start = begin - common(levels, begin, begin + period, back=True)
    found = np.column_stack([start, end, period])[end - start >= least]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]  # multiples of a period give the same run
    return found[changes(found[:, 0]) | changes(found[:, 1])] if len(found) else found


def repetitive(words: Words, codes: np.ndarray, least: int) -> np.ndarray:
    """The texts that hold some half of `least` words twice, as every text with a run does."""
    first, slot = words.slots(codes.astype(np.uint64), least // 2, 63)
    slot = slot ^ (words.text[first] * 0x9E3779B97F4A7C1)
    ordered = np.sort(slot)
    return np.unique(words.text[first[np.isin(slot, ordered[1:][ordered[1:] == ordered[:-1]])]])


def find_runs(words: Words, codes: np.ndarray, least: int) -> np.ndarray:
    """Rows of (start, end, period) of the runs in all texts, as numbers of words in the batch."""
    texts = repetitive(words, codes, least)
    size = (words.first[1:] - words.first[:-1])[texts]
    if not len(texts):
        return np.zeros((0, 3), np.int64)
    # The suspicious texts end to end, each followed by a symbol of its own, at which every repetition ends.
    places = np.arange((size + 1).sum())
    begins = np.cumsum(size + 1) - size - 1
    of = np.repeat(np.arange(len(texts)), size + 1)
    ends = begins + size
    symbols = np.append(codes, 0)[np.minimum(places - begins[of] + words.first[texts][of], len(codes))]
    symbols[ends] = codes.max() + 1 + np.arange(len(texts))
    found = runs(symbols, least)
    shift = (words.first[texts] - begins)[of[found[:, 0]]]
    return found + np.column_stack([shift, shift, np.zeros_like(shift)])


def repeated_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs in every text, and the text with each run cut to its first period: `id_column`, n_words,
    runs (start, length, period; in words from 0, by start and period), collapsed.

    Words are what white space (spaces, tabs, line breaks) separates; `collapsed` joins those kept by
    single spaces. Runs have at least `least` words and two periods, of the smallest period that fits, and
    extend as far as it does; they may overlap. NULL and empty texts have no words, no runs and an empty
    `collapsed`. Repeated rows and NULL ids stay; other columns are not read. Texts are searched whole, one
    batch at a time; a word of a repetitive text takes a few hundred bytes of memory.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    listed = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            words = Words(batch.column(1), VISIBLE, AS_IS)
            letters, n = words.data[VISIBLE[words.data] > 0], len(words.start)
            places = np.append(0, np.cumsum(words.end - words.start)).astype(np.int32)
            each = pa.StringArray.from_buffers(n, pa.py_buffer(places), pa.py_buffer(letters))
            found = find_runs(words, each.dictionary_encode().indices.to_numpy().astype(np.int64), least)
            start, end, period = found.T
            dropped = (np.bincount(start + period, minlength=n + 1) - np.bincount(end, minlength=n + 1)).cumsum()[:n] > 0
            left = np.append(0, np.cumsum(~dropped))[words.first].astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(left), each.filter(pa.array(~dropped)))
            text = words.text[start]
            spans = pa.StructArray.from_arrays([start - words.first[text], end - start, period], fields=list(listed.value_type))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(bounds), spans),
                 pc.binary_join(kept, " ")], [id_column, "n_words", "runs", "collapsed"])

    return docs.select(id_column, text_column).mapInArrow(
        search, f"`{id_column}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
