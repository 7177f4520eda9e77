"""Packing of token ids into windows of fixed size by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from widen.llm.encoding import encoder
from widen.llm.texts import by_bytes

#: Windows balanced at a time, and the longest piece that the ends of documents are cut into:
#: many small pieces to a window make the windows nearly equal.
WINDOWS = 128
PIECE = 256
#: The last ids of a group come in pieces this short, about one to a window, which even out the rest.
GRAIN = 8


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, so that the windows' sums are nearly equal.

    Every size begins as a partition with one filled window. The two partitions with the greatest
    imbalance merge, the fullest windows of one with the emptiest of the other, until one is left.
    """
    sums = {i: np.append(np.zeros(windows - 1, np.int64), s) for i, s in enumerate(sizes.tolist())}
    heap = [(-int(s), i) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(both, kind="stable")
        new = len(sizes) + len(merges)
        sums[new] = both = both[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(both[0] - both[-1]), new))
    place = {heap[0][1]: np.arange(windows)}  # of each partition: the final window of its windows
    for new in range(len(merges) - 1, -1, -1):
        a, b, order = merges[new]
        final = np.empty(windows, np.int64)
        final[order] = place.pop(len(sizes) + new)
        place[a], place[b] = final, final[::-1]
    return np.array([place[i][-1] for i in range(len(sizes))], np.int64)


def balanced(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """`differencing` into as few windows as hold the sizes, one more whenever one overflows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


class Packer:
    """Cuts documents into pieces and gathers them into sequences; yields finished pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting, self.total = [], 0
        #: A slack of 1/256 lets nearly all groups fit at the first try.
        self.full = WINDOWS * (capacity - capacity // 256)

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        count, start = len(ids) // 4, 0
        piece = lambda a, n: (doc, a, n, ids[4 * a:4 * (a + n)], count)
        while count - start >= self.capacity:
            yield *piece(start, self.capacity), self.sequence, 0
            start, self.sequence = start + self.capacity, self.sequence + 1
        share = -(-(count - start) // max(1, -(-(count - start) // PIECE)))  # pieces of all lengths balance best
        while start < count:
            left = self.full - self.total
            n = min(count - start, share if left > GRAIN * WINDOWS else GRAIN, left)
            self.waiting.append(piece(start, n))
            start, self.total = start + n, self.total + n
            if self.total == self.full:
                yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if self.waiting:
            window = balanced(np.array([p[2] for p in self.waiting], np.int64), self.capacity)
            ends = {}
            for piece, w in zip(self.waiting, window.tolist(), strict=True):
                yield *piece, self.sequence + w, ends.get(w, 0)
                ends[w] = ends.get(w, 0) + piece[2]
            self.sequence += int(window.max()) + 1
            self.waiting, self.total = [], 0


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token sequences of at most `capacity` ids, one row per piece of a document in them:

    `id_column`, start (ids of the document before the piece), length, ids (binary, little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (place in the sequence, without gaps).

    Ids are those of the `tokenizers` library for the byte-level BPE file `vocabulary`, followed by
    `end_id`; NULL and empty texts have that id alone. Every id lies in exactly one piece. Full
    windows of long documents are sequences of their own; the ends of documents are balanced over
    windows within each task, so nothing is shuffled and each task leaves one short group at most.
    Sequence ids are unique and not consecutive. `docs` should be read from a table, so that a task
    that runs again sees the same rows. Repeated rows are packed again; other columns aren't read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of_text = encoder(vocabulary)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            kinds = [ids_of, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], NAMES)

        NAMES = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        ids_of = None
        for batch in by_bytes(batches, 1):
            ids_of, rows = batch.schema.field(0).type, []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(ids_of_text(text.as_py() or ""), end_id).astype("<u4")
                rows.extend(packer.add(doc, ids.tobytes()))
            if rows:
                yield table(rows)
        if rows := list(packer.flush()):
            yield table(rows)

    return docs.select(id_column, text_column).mapInArrow(
        pack, f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
