"""Token sequences filled with whole documents, in as few sequences as possible.

How many sequences should hold which lengths is a linear program over the histogram of lengths, with a
variable for every configuration: a multiset of lengths that fit into one sequence. Multiplicative
weights solve it without listing configurations: lengths that are covered well become cheaper, and
dynamic programming (a knapsack) finds the configurations that are worth most at the current prices. The
program grows with the sequences' capacity and not with the corpus. Its solution is rounded on each
task's own documents, and what is left over goes where it fits best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.encoding import encoder
from widen.llm.texts import by_bytes
from widen.session import new_work_dir

#: Bytes of token ids that a task gathers before it fills sequences with them.
GROUP_BYTES = 48_000_000
#: Shares of the program's solution that are tried in rounding.
SHARES = (1.0, 0.5, 0.25, 0.125, 0.0)

#: From a configuration, as pairs of a length's number and how often it is in it, to how many sequences use it.
Columns = dict[tuple[tuple[int, int], ...], float]


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For all room up to `capacity`: the greatest price of what fits, and one length in it (-1: leave a place empty)."""
    worth, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if n := fitting[room]:
            total = worth[room - lengths[:n]] + prices[:n]
            best = int(total.argmax())
            if total[best] > worth[room]:
                worth[room], pick[room] = total[best], best
    return worth, pick


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 40, rate: float = 0.1,
                   step: float = 0.2, near: float = 0.002) -> Columns:
    """Approximate solution of the program for ascending `lengths`, each `counts` times.

    Prices begin at the lengths themselves and fall with e^(-`rate` * coverage). In each of the `rounds`, for every
    length the best configuration with it is used if it is worth the greatest price but for a share of
    `near`, until `step` of one of its lengths is covered.
    """
    covered, columns = np.zeros(len(lengths)), {}
    for _ in range(rounds if len(lengths) else 0):
        prices = np.exp(-rate * covered) * lengths
        worth, pick = best_fillings(lengths, prices, capacity)
        total, before = prices + worth[capacity - lengths], covered.copy()
        good = np.flatnonzero(total >= (1 - near) * total.max())
        for first in good[np.argsort(covered[good], kind="stable")].tolist():
            if covered[first] == before[first]:
                column, room = [first], capacity - int(lengths[first])
                while room:
                    column += [int(pick[room])] if pick[room] >= 0 else []
                    room -= int(lengths[pick[room]]) if pick[room] >= 0 else 1
                kinds, times = np.unique(column, return_counts=True)
                amount = step * float((counts[kinds] / times).min())
                covered[kinds] += amount * times / counts[kinds]
                if (times <= counts[kinds]).all():
                    key = tuple(zip(kinds.tolist(), times.tolist(), strict=True))
                    columns[key] = columns.get(key, 0.0) + amount
        if covered.min() >= 1:
            break
    scale = max(1.0, float(np.average(covered, weights=counts))) if len(counts) else 1.0
    return {c: x / scale for c, x in columns.items()}


def rounded(columns: Columns, share: float, lengths: list[int], counts: list[int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, numbers of the lengths in each) for all `counts`: `share` of the columns, as far as
    the lengths last, then the rest, longest first, each where it fits best."""
    left, free, due, used = list(counts), {}, 0.0, 0
    rooms: list[int] = []

    def put(room: int, times: int, held: tuple[int, ...]) -> None:
        if room not in free:
            insort(rooms, room)
        free.setdefault(room, []).append((times, held))

    for column, amount in columns.items() if share else ():
        due += share * amount
        times = min(int(due) - used, *(left[i] // n for i, n in column))
        used = int(due)
        if times > 0:
            for i, n in column:
                left[i] -= n * times
            put(capacity - sum(lengths[i] * n for i, n in column), times, tuple(i for i, n in column for _ in range(n)))
    for i in range(len(lengths) - 1, -1, -1):
        while left[i]:
            at = bisect_left(rooms, lengths[i])
            if at == len(rooms):
                put(capacity, max(1, left[i] // (capacity // lengths[i])), ())
            room = rooms[at]
            times, held = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            taken = min(times, left[i])
            left[i] -= taken
            if times > taken:
                put(room, times - taken, held)
            put(room - lengths[i], taken, (*held, i))
    return [(times, held) for groups in free.values() for times, held in groups if held]


class Filler:
    """Gathers pieces (tuples that end in their length and ids) and yields them with a sequence and their place in it.

    `columns` are the program's solution for all `total` ids, with lengths instead of their numbers."""

    def __init__(self, columns: Columns, total: int, capacity: int, first_sequence: int):
        self.columns, self.total, self.capacity, self.sequence = columns, total, capacity, first_sequence
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, piece: tuple) -> Iterator[tuple]:
        self.waiting.append(piece)
        self.tokens += piece[-2]
        if 4 * self.tokens >= GROUP_BYTES:
            yield from self.fill(last=False)

    def fill(self, last: bool) -> Iterator[tuple]:
        """Fills sequences with all that waits; unless this is the `last` time, the emptiest one waits on."""
        of_length: dict[int, list[tuple]] = {}
        for piece in self.waiting:
            of_length.setdefault(piece[-2], []).append(piece)
        lengths = sorted(of_length)
        number = {length: i for i, length in enumerate(lengths)}
        own = {tuple((number[n], times) for n, times in c): x * self.tokens / self.total
               for c, x in self.columns.items() if all(n in number for n, _ in c)}
        counts = [len(of_length[n]) for n in lengths]
        plans = [rounded(own, share, lengths, counts, self.capacity) for share in SHARES]
        plan = min(plans, key=lambda p: sum(times for times, _ in p), default=[])
        plan.sort(key=lambda group: -sum(lengths[i] for i in group[1]))
        self.waiting, self.tokens, left = [], 0, sum(times for times, _ in plan)
        for times, held in plan:
            for _ in range(times):
                left -= 1
                pieces, place = [of_length[lengths[i]].pop() for i in held], 0
                if not left and not last:
                    self.waiting, self.tokens = pieces, sum(p[-2] for p in pieces)
                    return
                for piece in pieces:
                    yield *piece, self.sequence, place
                    place += piece[-2]
                self.sequence += 1


def filled_sequences(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sequences of at most `capacity` token ids that hold whole documents, one row per document or part of one:

    `id_column`, piece (from 0), start (ids of the document before the piece), length, ids (binary,
    little-endian unsigned 32-bit), sequence_id, offset (place in the sequence, without gaps).

    Ids are those of the `tokenizers` library for the file `vocabulary`, followed by `end_id`; NULL and
    empty texts have that id alone. Only documents longer than a sequence are cut, into pieces of
    `capacity` ids and a last one. Tasks fill sequences on their own, so each may end with a short one.
    Sequence ids are unique and not consecutive. Repeated rows are packed again; other columns aren't read.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "filling")
    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary)
        for batch in by_bytes(batches, 1):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(ids_of(text.as_py() or ""), end_id).astype("<u4")
                rows += [(doc, i // capacity, i, min(capacity, len(ids) - i), ids[i:i + capacity].tobytes())
                         for i in range(0, len(ids), capacity)]
            yield table(rows, batch.schema.field(0).type, names)

    def table(rows: list[tuple], id_type: pa.DataType, columns: list[str]) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds)], columns)

    docs.select(id_column, text_column).mapInArrow(
        cut, f"id {kind}, piece long, start long, length long, ids binary").write.parquet(path)
    pieces = spark.read.parquet(path)
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n")).orderBy("length").collect()  # at most `capacity` rows
    lengths, counts = (np.array([r[i] for r in histogram], np.int64) for i in (0, 1))
    total = int(lengths @ counts)
    solution = {tuple((int(lengths[i]), n) for i, n in c): x for c, x in configurations(lengths, counts, capacity).items()}
    shared = spark.sparkContext.broadcast(solution)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler, id_type = Filler(shared.value, total, capacity, TaskContext.get().partitionId() << 33), None
        columns = [id_column, *names[1:], "sequence_id", "offset"]
        for batch in batches:
            id_type = batch.schema.field(0).type
            rows = [done for piece in zip(*(c.to_pylist() for c in batch.columns), strict=True) for done in filler.add(piece)]
            for i in range(0, len(rows), 10_000):
                yield table(rows[i:i + 10_000], id_type, columns)
        rows = list(filler.fill(last=True))
        for i in range(0, len(rows), 10_000):
            yield table(rows[i:i + 10_000], id_type, columns)

    return pieces.mapInArrow(fill, f"`{id_column}` {kind}, piece long, start long, length long, ids binary, "
                             "sequence_id long, offset long")
