"""Removal of passages that an earlier document holds too, by sorting the suffixes that begin at anchors.

A suffix array over the whole corpus would be many times the corpus. Here every passage has an anchor,
the place in it whose next bytes have the smallest hash, so equal passages have equal anchors and about
one place in thirteen is one. The anchors' hashes deal them to shards. Each shard sorts what follows its
anchors and, read backwards, what precedes them: passages are equal if they agree on both sides.
Documents travel in chunks, whose shared passages are found first, so that only those are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.texts import by_bytes, utf8
from widen.session import new_work_dir

#: Bytes of a chunk of documents, and bytes of the corpus to each shard.
CHUNK, SHARD = 4_000_000, 8_000_000
#: Passages whose smallest hash is in more chunks than this are dealt out one by one: they can have
#: too many different surroundings for one shard.
COMMON = 2000
#: Bytes that are hashed together; the rest of a passage is the choice of places for them.
GRAM = 24
P = 0x9E3779B97F4A7C15
#: Places that are hashed at a time, few enough for a processor's cache, and the last bits of a hash, which
#: give way to the place in the block.
BLOCK, PLACE = 1 << 14, np.uint64(0x7FFF)
LAST = np.int64(2**63 - 1)


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * salt)
    return x ^ (x >> np.uint64(32))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from every place on."""
    value, size, power = data.astype(np.uint64) + np.uint64(1), 1, P
    while size < 16:
        eight = value
        value = value[:-size] * np.uint64(power) + value[size:]
        size, power = 2 * size, power * power % 2**64
    return mixed(value[:len(value) - 8] * np.uint64(pow(P, 8, 2**64)) + eight[16:], 0)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def passage_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages of `length` bytes with one anchor: the document, first place, number of
    passages, key and anchor of each run. Equal passages have equal keys, and anchors at the same distance."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    firsts, keys, anchors = [], [], []
    for at in range(0, len(data) - length + 1, BLOCK):
        grams = gram_hashes(data[at:at + BLOCK + length - 1])
        least = smallest(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        firsts.append(first + at)
        keys.append(least[first] & ~PLACE)
        anchors.append((least[first] & PLACE).astype(np.int64) + at)
    first, key, anchor = map(np.concatenate, (firsts, keys, anchors))
    last = bounds[1:] - length + 1  # the first place where a document's next passage would cross its end
    cuts = np.unique(np.concatenate([first, bounds[:-1], np.maximum(last, bounds[:-1])]))
    document = np.searchsorted(bounds, cuts, "right") - 1
    inside = np.flatnonzero(cuts < last[np.minimum(document, len(last) - 1)])
    run = np.searchsorted(first, cuts[inside], "right") - 1
    return document[inside], cuts[inside], np.append(cuts, len(data) - length + 1)[inside + 1] - cuts[inside], key[run], anchor[run]


def single_passages(data: np.ndarray, runs: tuple[np.ndarray, ...], common: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs, with each `common` one cut into its passages, keyed by a hash of the whole passage."""
    document, first, count, *_ = runs
    n = count[common]
    place = np.repeat(first[common], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    grams = gram_hashes(data) if len(place) else np.zeros(0, np.uint64)
    own = np.zeros(len(place), np.uint64)
    for at in (*range(0, length - GRAM, GRAM), length - GRAM):
        own = mixed(own, 3) + grams[place + at]
    return tuple(np.concatenate([old[~common], new]) for old, new in zip(
        runs, (np.repeat(document[common], n), place, np.ones(len(place), np.int64), own, place), strict=True))


def order_of(values: np.ndarray) -> np.ndarray:
    """The places of non-negative values in rising order, equal ones in their own order.

    Sorts values that carry their place in their last bits, which is much faster than sorting
    places, as long as both fit into 64 bits.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


def ranks(text: np.ndarray, covered: int, needed: int, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The place in sorted order of every suffix that begins at `places`.

    Each number in `text` stands for `covered` bytes. Suffixes that agree on `needed` bytes may come in any
    order among themselves, so no more is compared.
    """
    order, _ = sorted_suffixes(text, min(-(-needed // covered), len(text)), places)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place


def sorted_suffixes(text: np.ndarray, depth: int, places: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at `places` by their first `depth` numbers, and on how many each agrees with the one before."""
    padded = np.concatenate([text, np.zeros(depth, text.dtype)]).astype(text.dtype.newbyteorder(">"))  # sorts as bytes
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[:len(text)][places])
    order = np.argsort(heads.view(f"S{depth * text.itemsize}")[:, 0], kind="stable")
    heads = heads[order]
    differs = np.ones((len(heads), depth + 1), bool)
    differs[1:, :depth] = heads[1:] != heads[:-1]
    agree = differs.argmax(axis=1)
    agree[:1] = 0
    return order, agree


def first_owners(snippets: list[bytes], anchors: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For every passage of `length` bytes in the snippets, in order, the least owner of an equal one.

    `anchors` has the place of each snippet's anchor. All passages of a snippet begin there or before, and end
    after the bytes that were hashed for it, or have their anchor at their beginning.
    """
    sizes = np.fromiter(map(len, snippets), np.int64, len(snippets))
    text = np.frombuffer(b"".join(snippets), np.uint8)
    counts, begins = sizes - length + 1, np.cumsum(sizes) - sizes
    # From here on snippets are in the order of what follows their anchors.
    order, agree_after = sorted_suffixes(text, length, begins + anchors)
    result_at, counts, anchors, owners = (np.cumsum(counts) - counts)[order], counts[order], anchors[order], owners[order]
    # What precedes an anchor is a suffix of the text read backwards, which begins beside the anchor.
    back, agree_before = sorted_suffixes(np.append(text[::-1], np.uint8(0)), int(anchors.max(initial=0)) + 1, len(text) - begins[order] - anchors)
    place = np.empty(len(back), np.int64)
    place[back] = np.arange(len(back))
    result, bits = np.empty(int(counts.sum()), np.int64), len(order).bit_length()
    for before in range(int(anchors.max(initial=-1)) + 1):
        have = np.flatnonzero((anchors >= before) & (anchors - before < counts))
        left, right = np.cumsum(agree_before < before)[place[have]], np.cumsum(agree_after < length - before)[have]
        both = left << bits | right
        by_both = order_of(both)
        new = np.flatnonzero(np.append(True, np.diff(both[by_both]) != 0)[:len(both)])
        if len(new):
            least = np.minimum.reduceat(owners[have][by_both], new)
            result[(result_at + anchors - before)[have[by_both]]] = np.repeat(least, np.diff(new, append=len(both)))
    return result


def packed(*arrays: np.ndarray | bytes) -> bytes:
    """Arrays as one compressed value."""
    raw = [a if isinstance(a, bytes) else np.ascontiguousarray(a).tobytes() for a in arrays]
    return zstandard.compress(np.array([len(raw), *map(len, raw)], "<i8").tobytes() + b"".join(raw), 1)


def unpacked(value: bytes, *kinds: str) -> list[np.ndarray]:
    raw = zstandard.decompress(value)
    sizes = np.frombuffer(raw, "<i8", len(kinds), 8)
    ends = 8 * (len(kinds) + 1) + np.cumsum(sizes)
    return [np.frombuffer(raw[e - s:e], k) for k, s, e in zip(kinds, sizes, ends, strict=True)]


class Chunk:
    """Documents of one chunk and their runs, in an order that every pass over them repeats."""

    def __init__(self, value: bytes, length: int, shards: int):
        self.ids, self.bounds, self.data = unpacked(value, "<i8", "<i8", "u1")
        self.length, self.shards = length, shards
        self.runs = passage_runs(self.data, self.bounds, length)
        self.keys, self.key_of_run = np.unique(self.runs[3], return_inverse=True)

    def by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(shard, places in `keys`) of every shard that has any."""
        shard = (mixed(keys, 1) >> np.uint64(11)) % np.uint64(self.shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order])) + 1
        for part in np.split(order, cuts) if len(order) else ():
            yield int(shard[part[0]]), part

    def shared_runs(self, replies: pa.Table) -> None:
        """Keeps the runs whose keys other documents have as well."""
        told, answers = np.zeros(len(self.keys), np.uint8), dict(zip(*(c.to_pylist() for c in replies.columns), strict=True))
        for shard, part in self.by_shard(self.keys):
            told[part] = np.frombuffer(zstandard.decompress(answers[shard]), np.uint8)
        told = told[self.key_of_run]
        runs = tuple(column[told > 0] for column in self.runs)
        self.runs = single_passages(self.data, runs, told[told > 0] == 2, self.length)
        raw, snippet = self.data.tobytes(), {}
        first, ends = self.runs[1], self.runs[1] + self.runs[2] + self.length - 1
        self.snippet_of_run = np.array([snippet.setdefault(raw[a:b], len(snippet)) for a, b in
                                        zip(first.tolist(), ends.tolist(), strict=True)], np.int64)
        self.snippets = list(snippet)
        self.snippet_keys = np.zeros(len(snippet), np.uint64)
        self.snippet_keys[self.snippet_of_run] = self.runs[3]
        self.anchors = np.zeros(len(snippet), np.int64)
        self.anchors[self.snippet_of_run] = self.runs[4] - first
        self.owners = np.full(len(snippet), LAST)
        np.minimum.at(self.owners, self.snippet_of_run, self.ids[self.runs[0]])


def repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every text once passages stay only in the document with the smallest id.

    Removes each byte that lies in a passage of `length` bytes which also begins in a document with
    a smaller id. Returns `id_column`, n_bytes, n_removed, n_spans (longest removed runs) and kept
    (binary: the other bytes, which may cut a character in two). Texts are UTF-8, never joined, and
    judged as they are given, not on what is left. NULL texts are empty. Ids are whole numbers; rows
    with equal ids don't take from each other, and NULL ids come after all others. Repeated rows are
    repeated; other columns aren't read. `length` is 32 at least.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "passages")
    kind = docs.schema[id_column].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in by_bytes(batches, 1, CHUNK):
            data, bounds = utf8(batch.column(1))
            ids = batch.column(0).fill_null(int(LAST)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([len(data)]), pa.array([packed(ids, bounds, data)], pa.binary())],
                ["chunk", "bytes", "value"])
            number += 1

    docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        gather, "chunk long, bytes long, value binary").write.parquet(path)
    chunks = spark.read.parquet(path)
    shards = int((chunks.agg(F.sum("bytes")).first()[0] or 0) // SHARD + 1)
    message = "shard long, chunk long, value binary"

    def rows(found: list[tuple]) -> pa.Table:
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                        ["shard", "chunk", "value"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                chunk = Chunk(value.as_py(), length, shards)
                low, high = np.full(len(chunk.keys), LAST), np.full(len(chunk.keys), -1)
                np.minimum.at(low, chunk.key_of_run, chunk.runs[0])
                np.maximum.at(high, chunk.key_of_run, chunk.runs[0])
                tags = (mixed(chunk.keys, 2) >> np.uint64(32)).astype("<u4")
                found = [(s, number, packed(tags[at], np.packbits(low[at] != high[at]))) for s, at in chunk.by_shard(chunk.keys)]
                yield from rows(found).to_batches()

    def answer(table: pa.Table) -> pa.Table:
        """For each key of each chunk: 0 no other document has it, 1 another has it, 2 very many have it."""
        asked = [unpacked(v.as_py(), "<u4", "u1") for v in table["value"]]
        sizes = [len(tags) for tags, _ in asked]
        _, place, count = np.unique(np.concatenate([t for t, _ in asked]), return_inverse=True, return_counts=True)
        several = np.concatenate([np.unpackbits(bits, count=n) for (_, bits), n in zip(asked, sizes, strict=True)])
        told = np.where(count[place] > COMMON, 2, (count[place] > 1) | (several > 0)).astype(np.uint8)
        parts = np.split(told, np.cumsum(sizes)[:-1])
        return rows([(s, c, zstandard.compress(p.tobytes(), 1)) for s, c, p in zip(
            table["shard"].to_pylist(), table["chunk"].to_pylist(), parts, strict=True)])

    def send(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        own = Chunk(chunk["value"][0].as_py(), length, shards)
        own.shared_runs(replies.select(["shard", "value"]))
        sizes = np.fromiter(map(len, own.snippets), "<i4", len(own.snippets))
        return rows([(s, chunk["chunk"][0].as_py(), packed(own.owners[at], sizes[at], own.anchors[at].astype("<i4"), b"".join([own.snippets[i] for i in at.tolist()])))
                     for s, at in own.by_shard(own.snippet_keys)])

    def sort(table: pa.Table) -> pa.Table:
        """For each chunk: the least owner of every passage, as (snippet, number of passages, owner)."""
        known, anchors, owners, asked = {}, [], [], []
        for value in table["value"]:
            ids, sizes, anchor, data = unpacked(value.as_py(), "<i8", "<i4", "<i4", "u1")
            raw, ends = data.tobytes(), np.cumsum(sizes)
            at = np.array([known.setdefault(raw[a:b], len(known)) for a, b in
                           zip((ends - sizes).tolist(), ends.tolist(), strict=True)], np.int64)
            anchors.append(anchor)
            owners.append(ids)
            asked.append(at)
        least = np.full(len(known), LAST)
        np.minimum.at(least, np.concatenate(asked), np.concatenate(owners))
        anchor = np.zeros(len(known), np.int64)
        anchor[np.concatenate(asked)] = np.concatenate(anchors)
        first = first_owners(list(known), anchor, least, length)
        counts = np.fromiter(map(len, known), np.int64, len(known)) - length + 1
        snippet = np.repeat(np.arange(len(counts)), counts)
        new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (snippet[1:] != snippet[:-1])))
        parts, part_size, part_owner = np.searchsorted(snippet[new], np.arange(len(counts) + 1)), np.diff(new, append=len(first)), first[new]
        found = []
        for shard, chunk, at in zip(table["shard"].to_pylist(), table["chunk"].to_pylist(), asked, strict=True):
            n = np.diff(parts)[at]
            take = np.repeat(parts[at], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append((shard, chunk, packed(n.astype("<i4"), part_size[take].astype("<i4"), part_owner[take])))
        return rows(found)

    def remove(chunk: pa.Table, replies: pa.Table, verdicts: dict[int, bytes]) -> pa.Table:
        own = Chunk(chunk["value"][0].as_py(), length, shards)
        own.shared_runs(replies)
        starts, ends_at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        run_order = np.argsort(own.snippet_of_run, kind="stable")
        run_bounds = np.searchsorted(own.snippet_of_run[run_order], np.arange(len(own.snippets) + 1))
        for shard, at in own.by_shard(own.snippet_keys):
            n, size, owner = unpacked(verdicts[shard], "<i4", "<i4", "<i8")
            ends = np.cumsum(n)
            offset = np.cumsum(size) - size
            offset = offset - np.repeat(offset[ends - n], n)
            # every part of every snippet, for every run that has the snippet
            times = np.diff(run_bounds)[at]
            runs = run_order[np.repeat(run_bounds[at], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
            which = np.repeat(np.arange(len(at)), times)
            m = n[which]
            part = np.repeat((ends - n)[which], m) + np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
            runs = np.repeat(runs, m)
            earlier = owner[part] < own.ids[own.runs[0][runs]]
            starts.append(own.runs[1][runs[earlier]] + offset[part[earlier]])
            ends_at.append(starts[-1] + size[part[earlier]] + length - 1)
        begun, ended = (np.bincount(np.concatenate(at), minlength=len(own.data) + 1) for at in (starts, ends_at))
        gone = np.cumsum(begun - ended)[:-1] > 0
        total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[own.bounds])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        first = own.bounds[:-1][own.bounds[:-1] < len(gone)]
        begins[first] = gone[first]
        n_bytes, n_removed = np.diff(own.bounds), total(gone)
        kept = own.data[~gone].tobytes()
        ends = np.cumsum(n_bytes - n_removed).tolist()
        return pa.table([pa.array(own.ids, mask=own.ids == LAST), pa.array(n_bytes), pa.array(n_removed), pa.array(total(begins)),
                         pa.array([kept[a:b] for a, b in zip([0, *ends], ends)], pa.binary())],
                        ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    replies = (chunks.select("chunk", "value").mapInArrow(ask, message).groupBy("shard").applyInArrow(answer, message))
    replies.write.parquet(f"{path}-shared")
    replies = spark.read.parquet(f"{path}-shared")
    snippets = chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(send, message)
    verdicts = snippets.groupBy("shard").applyInArrow(sort, message)
    told = replies.select("chunk", "shard", "value", F.lit(0).alias("step")).unionAll(
        verdicts.select("chunk", "shard", "value", F.lit(1).alias("step")))

    def finish(chunk: pa.Table, told: pa.Table) -> pa.Table:
        steps = told["step"].to_numpy()
        final = told.filter(pa.array(steps == 1))
        return remove(chunk, told.filter(pa.array(steps == 0)).select(["shard", "value"]),
                      dict(zip(final["shard"].to_pylist(), final["value"].to_pylist(), strict=True)))

    result = chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
        finish, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.select(F.col("id").cast(kind).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")
