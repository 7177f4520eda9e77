"""Texts of Arrow batches as flat UTF-8 bytes, which numpy works on without a loop per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2_000_000


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 places where they begin and end.

    A NULL text is empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    bounds = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def by_bytes(batches: Iterator[pa.RecordBatch], text: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts (column number `text`) hold about `most` bytes.

    A longer text gets a batch of its own, so memory follows the longest text and not the batch.
    """
    for batch in batches:
        ends = utf8(batch.column(text))[1][1:]
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(first, last - first)
            first = last


def byte_classes(*classes: range) -> np.ndarray:
    """A table from bytes to classes, numbered from 1; bytes in none of them have class 0."""
    table = np.zeros(256, np.uint8)
    for number, places in enumerate(classes, 1):
        for part in places:
            table[part.start:part.stop] = number
    return table


#: After lower-casing: words are digits, letters and everything beyond ASCII.
WORDS = byte_classes((range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of a batch of texts: where each begins and ends, and hashes of runs of them.

    Words are longest runs of bytes of one class other than 0; `letters` maps bytes to what is
    read, by default with A-Z lower-cased.
    """

    def __init__(self, column: pa.Array, classes: np.ndarray = WORDS, letters: np.ndarray = LOWER):
        data, bounds = utf8(column)
        self.data = letters[data]
        kind = np.zeros(len(data) + len(bounds), np.uint8)  # a gap after each text keeps words apart
        kind[np.arange(len(data)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = classes[self.data]
        change = np.flatnonzero(np.diff(kind, prepend=0)) if len(kind) else np.zeros(0, np.int64)
        begins = kind[change] > 0
        start, end = change[begins], change[1:][begins[:-1]]
        self.text = np.searchsorted(bounds[1:] + np.arange(len(bounds) - 1), start, "right")
        self.start, self.end = start - self.text, end - self.text
        #: Number of words before each text, and before the end.
        self.first = np.searchsorted(self.text, np.arange(len(bounds)))

    def hashes(self) -> np.ndarray:
        """A hash of every word."""
        length = self.end - self.start
        if not len(length):
            return np.zeros(0, np.uint64)
        powers = np.multiply.accumulate(np.full(int(length.max()), BASE))
        before = np.cumsum(length) - length
        place = np.arange(before[-1] + length[-1]) - np.repeat(before, length)
        letters = self.data[np.repeat(self.start, length) + place].astype(np.uint64) + np.uint64(1)
        return np.add.reduceat(letters * powers[place], before)

    def slots(self, hashes: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of `size` words within a text, and the runs' hashes of `bits` bits."""
        n = max(0, len(hashes) - size + 1)
        run = np.full(n, size, np.uint64)
        for i in range(size):
            run = run * STEP + hashes[i:i + n]
        run ^= run >> np.uint64(32)
        first = np.flatnonzero(self.text[:n] == self.text[size - 1:size - 1 + n])
        return first, ((run * BASE) >> np.uint64(64 - bits))[first].astype(np.int64)
