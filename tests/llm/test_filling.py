"""Filled sequences: exact round trips, and numbers of sequences against known best ones."""

import numpy as np
from tokenizers import Tokenizer

from widen.llm import filling
from widen.llm.jobs import vocabulary


def sequences(lengths, counts, capacity, share):
    columns = filling.configurations(np.array(lengths), np.array(counts), capacity)
    plan = filling.rounded(columns, share, lengths, counts, capacity)
    held = np.zeros(len(lengths), int)
    for times, inside in plan:
        assert sum(lengths[i] for i in inside) <= capacity
        np.add.at(held, list(inside), times)
    assert held.tolist() == counts
    return sum(times for times, _ in plan)


def test_program_beats_best_fit_where_lengths_match():
    # 1000 + 700 + 348 fill a sequence, and three of 600 have one of their own.
    lengths, counts = [348, 600, 700, 1000], [20_000, 30_000, 20_000, 20_000]
    assert sequences(lengths, counts, 2048, 1.0) == 30_000 < sequences(lengths, counts, 2048, 0.0)


def test_many_lengths_fill_sequences_to_the_end():
    lengths, counts = list(range(1, 200)), [30] * 199
    assert min(sequences(lengths, counts, 200, share) for share in filling.SHARES) <= sum(lengths) * 30 // 200 + 2


def test_sequences_hold_every_document(spark, medium, monkeypatch):
    monkeypatch.setattr(filling, "GROUP_BYTES", 400_000)  # several groups in a task
    path = vocabulary().replace("byte_bpe_50k", "word_bpe_49k")
    library, texts = Tokenizer.from_file(path), [None, "", " ", "a", "b " * 2047, "b " * 2048, "b " * 9000, "a", "a"]
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    more = spark.read.parquet(f"{medium}/documents.parquet").selectExpr("doc_id + 100", "text", "'x'")
    found = filling.filled_sequences(docs.unionAll(more).coalesce(1), path).toPandas()
    ids = {d: (b"".join(g.ids), g.start.tolist(), g.piece.tolist(), g.length.tolist())
           for d, g in found.sort_values("piece").groupby("doc_id", dropna=False)}
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        raw, start, piece, length = ids[i or np.nan] if i else next(v for k, v in ids.items() if np.isnan(k))
        assert np.frombuffer(raw, "<u4").tolist() == want
        assert start == list(range(0, len(want), 2048)) and piece == list(range(len(start)))
        assert length == [min(2048, len(want) - s) for s in start]
    for _, sequence in found.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 2048
    assert found.sequence_id.nunique() <= 1.005 * found.length.sum() / 2048 + 1
    assert filling.filled_sequences(docs.limit(0), path).collect() == []
