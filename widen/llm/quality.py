"""Text quality by logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.labelled import training_sample
from widen.llm.texts import Words, by_bytes, byte_classes

#: Weights are kept for 2^18 hashes of n-grams.
BITS = 18
#: Runs of letters and digits are words, and so are runs of other visible characters: `$$$`, `|`.
VISIBLE = byte_classes((range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100)),
                       (range(0x21, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x7F)))
AS_IS = np.arange(256, dtype=np.uint8)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word n-gram: single words, pairs, and how a word repeats those before.

    The last is what pairs of equal words have in common, whichever the word.
    """
    words = Words(column, VISIBLE, AS_IS)
    hashes, found = words.hashes(), []
    for size in (1, 2):
        first, slot = words.slots(hashes, size, BITS)
        found.append((words.text[first], slot))
    for back in (1, 2):
        same = np.flatnonzero((hashes[back:] == hashes[:-back]) & (words.text[back:] == words.text[:-back]))
        found.append((words.text[same], np.full(len(same), back, np.int64)))
    return np.concatenate([t for t, _ in found]), np.concatenate([s for _, s in found])


class FollowTheLeader:
    """Logistic regression whose weights follow the regularised leader, one text at a time."""

    def __init__(self, rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        scale = (self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / scale)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] += g * g


SCALE = 10.0


def train_quality(sample: DataFrame, passes: int = 2) -> np.ndarray:
    """Weights learnt from (text, label) rows in one partition; the last is the bias.

    Without rows of both labels the weights are 0, and so all scores 0.5.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = FollowTheLeader(), []
        for batch in by_bytes(batches, 0):
            text, slot = features(batch.column(0))
            key, count = np.unique(text << BITS | slot, return_counts=True)
            ends = np.searchsorted(key >> BITS, np.arange(batch.num_rows + 1))
            for a, b, label in zip(ends[:-1], ends[1:], batch.column(1).to_pylist(), strict=True):
                at = np.append(key[a:b] & ((1 << BITS) - 1), 1 << BITS).astype(np.int32)
                share = count[a:b] * (SCALE / max(1, count[a:b].sum()))
                rows.append((at, np.append(share, 1).astype(np.float32), label))
        if len({label for *_, label in rows}) == 2:
            for _ in range(passes):
                for row in rows:
                    model.learn(*row)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()], pa.binary())], ["weights"])

    found = sample.mapInArrow(learn, "weights binary").collect()
    return max((np.frombuffer(r[0], "<f4") for r in found), key=lambda w: np.abs(w).sum(),
               default=np.zeros((1 << BITS) + 1, "<f4"))


def score_batch(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    text, slot = features(column)
    total = np.bincount(text, weights[slot], len(column))
    return 1 / (1 + np.exp(-(total * SCALE / np.maximum(1, np.bincount(text, minlength=len(column))) + weights[-1])))


def quality_scores(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id_column` and score (0 to 1, higher is better) of every whole text.

    NULL and empty texts get the score of the bias alone. Repeated rows and NULL ids stay; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_batch(batch.column(1), shared.value))],
                                             [id_column, "score"])

    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")


def quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 8000,
                  id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Weights trained on at most `most` labelled texts."""
    return train_quality(training_sample(docs, labels, label, most, id_column, text_column))


def good_enough(docs: DataFrame, weights: np.ndarray, least: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose text scores `least` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = iter([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([score_batch(b.column(0), shared.value) for b in by_bytes(rows, 0)]))

    return docs.where(score(F.col(text_column)) >= least)
