"""Repeated and benchmark passages against brute-force versions on made-up texts."""

import random
import re

import numpy as np
import pytest

from widen.llm import suffixes
from widen.llm.contamination import contaminated_texts

DOCS = "doc_id long, text string, n_bytes string"  # the last column clashes with a result's name


def removed_by_hand(rows, length=50):
    late, first, out = 1 << 63, {}, []
    texts = [(late if i is None else i, (t or "").encode()) for i, t, _ in rows]
    for i, b in texts:
        for k in range(len(b) - length + 1):
            first[b[k:k + length]] = min(first.get(b[k:k + length], late), i)
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if first[b[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        spans = len(re.findall(rb"\x01+", gone))
        out.append((i, len(b), sum(gone), spans, bytes(x for x, y in zip(b, gone) if not y)))
    return sorted(out)


@pytest.mark.parametrize("chunk,shard,common", [(2_000_000, 3_000_000, 2000), (500, 2000, 3)])
def test_passages_stay_where_they_came_first(spark, monkeypatch, chunk, shard, common):
    for name, value in (("CHUNK", chunk), ("SHARD", shard), ("COMMON", common)):
        monkeypatch.setattr(suffixes, name, value)
    pick = random.Random(3)
    word = lambda n: "".join(pick.choice("ab é") for _ in range(n))
    shared = word(120)
    rows = [(pick.choice([None, *range(60)]), pick.choice([
        None, "", "a" * 200, shared, shared[:70] + word(30), word(60) + shared + word(40), word(300), "ab" * 90]), "x")
        for _ in range(120)]
    got = suffixes.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((1 << 63 if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in got) == removed_by_hand(rows)


def test_no_documents(spark):
    assert suffixes.repeated_passages(spark.createDataFrame([], DOCS)).collect() == []


def test_suffix_order():
    pick = random.Random(1)
    for _ in range(500):
        text = [pick.randint(1, pick.choice([1, 2, 200])) for _ in range(pick.randint(1, 60))]
        order = np.argsort(suffixes.ranks(np.array(text), 1, 10**9)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_few_anchors_which_equal_passages_share():
    pick = np.random.default_rng(5)
    shared = pick.integers(0, 256, 3000, np.uint8)
    data = np.concatenate([pick.integers(0, 256, 20_000, np.uint8), shared, pick.integers(0, 256, 30_000, np.uint8), shared])
    _, first, count, key, anchor = suffixes.passage_runs(data, np.array([0, len(data)]), 50)
    assert count.sum() == len(data) - 49 and len(first) < len(data) / 10  # only these suffixes are sorted
    of_passage = np.repeat(np.arange(len(first)), count)
    distance, keys = anchor[of_passage] - np.arange(len(of_passage)), key[of_passage]
    for found in (distance, keys):
        assert (found[20_000:22_951] == found[53_000:55_951]).all()
    assert distance.min() >= 0 and distance.max() <= 50 - suffixes.GRAM


def test_benchmark_passages(spark):
    pick = random.Random(2)
    words = lambda n: [pick.choice("to be or not é 1".split()) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate((0, 1, 2, 12, 25, 25))] + [(7, None), (8, "!!")]
    docs = [(i, ", ".join(w.upper() if pick.random() < 0.2 and w != "é" else w for w in words(pick.choice([0, 3, 80])) + (
        items[pick.randrange(3, 6)][1].split() if pick.random() < 0.5 else [])), "x") for i in range(60)] + [(None, None, "x")]
    cut = lambda t: re.findall(r"[0-9a-zé]+", (t or "").lower())
    want = {}
    for doc, text, _ in docs:
        own, hit, found = cut(text), set(), set()
        for item, passage in items:
            w = cut(passage)
            for window in [w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for i in range(len(own) - len(window) + 1):
                    if own[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item))
        want[doc] = (len(own), len(hit), sorted(found))
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string")
    assert {r[0]: tuple(r[1:]) for r in contaminated_texts(*frames).collect()} == want
    assert all(r["n_hit"] == 0 for r in contaminated_texts(frames[0], frames[1].limit(0)).collect())
    assert contaminated_texts(frames[0].limit(0), frames[1]).collect() == []


def test_very_long_words_and_items(spark):
    word, passage = "x" * 100_000, " ".join(f"w{i}" for i in range(50_000))
    docs = spark.createDataFrame([(1, f"a {word} b"), (2, f"so {passage} ends"), (3, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(1, word), (2, passage)], "item_id int, text string")
    assert sorted(map(tuple, contaminated_texts(docs, items).collect())) == [
        (1, 3, 1, ["1"]), (2, 50_002, 50_000, ["2"]), (3, 1, 0, [])]
