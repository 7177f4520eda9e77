"""Toxicity by compression distance: how much a dictionary of toxic text shortens a text's windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame

from widen.llm.labelled import training_sample

#: Bytes of a window, and from one window's start to the next: windows overlap by half, so any word of
#: up to that many bytes lies whole in one of them.
WINDOW = 48
STEP = WINDOW // 2
LEVEL = 9
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096
#: A word goes into the toxic samples if it has a beginning of so many bytes that toxic texts hold in
#: this many different places, told by the word before, and this many times as often as ordinary ones.
#: Rates are compared, as some ordinary texts quote such words or are labelled wrongly.
BEGINNINGS, PLACES, TIMES = range(4, 11), 4, 20
WORD = regex.compile(rb"[0-9A-Za-z\x80-\xFF]+")


def words(text: str) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "replace").lower())


def beginnings(word: bytes) -> list[bytes]:
    return [word[:n] for n in BEGINNINGS if n <= len(word)]


def train_dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary's content, or the samples' end if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


class Dictionaries:
    """Two compressors: one knows ordinary text, the other toxic text besides."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.content = ordinary, toxic
        self.plain, self.toxic = (zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(part or b"        ", zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False, write_dict_id=False) for part in (ordinary, toxic + ordinary))

    def distances(self, text: str) -> tuple[float, float]:
        """Bytes that the toxic dictionary saves over all windows of a text: mean and greatest."""
        data = text.encode("utf-8", "replace").lower()
        plain, toxic, total, most = self.plain.compress, self.toxic.compress, 0, 0
        for i in range(0, len(data), STEP):
            window = data[i:i + WINDOW]
            saved = len(plain(window)) - len(toxic(window))
            total, most = total + saved, max(most, saved)
        return total / max(1, -(-len(data) // STEP)), float(most)


def calibrate(distances: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of mean, greatest distance and bias by logistic regression (Newton's method)."""
    x = np.column_stack([distances, np.ones(len(label))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (label - p) - 1e-2 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
    return w


def typical_beginnings(fit: list[tuple[list[bytes], int]]) -> set[bytes]:
    """Beginnings of words that mark toxic texts, from the words and label of every text."""
    after: dict[bytes, set[bytes]] = {}
    for own, y in fit:
        if y:
            for before, word in zip([b"", *own], own):
                for piece in beginnings(word):
                    after.setdefault(piece, set()).add(before + word)
    common = {g for g, places in after.items() if len(places) >= PLACES}
    texts, holding = Counter(bool(y) for _, y in fit), (Counter(), Counter())
    for own, y in fit:
        holding[bool(y)].update({g for w in set(own) for g in beginnings(w)} & common)
    return {g for g in common if holding[1][g] * texts[False] >= TIMES * holding[0][g] * texts[True]}


def learn(texts: list[str], labels: list[int]) -> tuple[bytes, bytes, list[float]]:
    """Dictionaries from three quarters of the texts, and the calibration from the others."""
    fit = [(words(t), y) for i, (t, y) in enumerate(zip(texts, labels, strict=True)) if i % 4]
    typical = typical_beginnings(fit)
    picked = [b" " + w + b" " for own, y in fit if y for w in own if not typical.isdisjoint(beginnings(w))]
    toxic = train_dictionary(TOXIC_BYTES, [b"".join(picked[i:i + 4]) for i in range(0, len(picked), 4)])
    usual = [b" ".join(own[i:i + 8]) for own, y in fit if not y for i in (0, len(own) // 2)]
    ordinary = train_dictionary(ORDINARY_BYTES, usual)
    both = Dictionaries(ordinary, toxic)
    rest = [(both.distances(t), y) for i, (t, y) in enumerate(zip(texts, labels, strict=True)) if not i % 4]
    return ordinary, toxic, calibrate(np.array([d for d, _ in rest]), np.array([y for _, y in rest])).tolist()


UNTRAINED = b"", b"", [0.0, 0.0, 0.0]


def toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 9000,
                   id_column: str = "doc_id", text_column: str = "text") -> tuple[bytes, bytes, list[float]]:
    """Dictionaries and calibration trained on at most `most` labelled texts.

    Without texts of both labels every score is 0.5.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            known += batch.column(1).to_pylist()
        model = learn(texts, known) if len(set(known)) == 2 and len(known) > 5 else UNTRAINED
        if known or not texts:
            yield pa.RecordBatch.from_arrays([pa.array([m]) for m in model], ["ordinary", "toxic", "weights"])

    sample = training_sample(docs, labels, label, most, id_column, text_column)
    found = sample.mapInArrow(train, "ordinary binary, toxic binary, weights array<double>").collect()
    return max(((bytes(r[0]), bytes(r[1]), r[2]) for r in found), key=lambda m: len(m[1]), default=UNTRAINED)


def toxicity_scores(docs: DataFrame, model: tuple[bytes, bytes, list[float]], id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """`id_column` and score (0 to 1, higher is more toxic) of every whole text.

    NULL and empty texts have no windows and get the score of the bias alone. Repeated rows and
    NULL ids stay; other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, weights = Dictionaries(*model[:2]), np.array(model[2])
        for batch in batches:
            found = np.array([(*both.distances(t.as_py() or ""), 1.0) for t in batch.column(1)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(found @ weights, -500, 500))))], [id_column, "score"])

    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")
