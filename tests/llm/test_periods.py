"""Repetitive passages against a plain search for every start and period, on made-up words."""

import random

import numpy as np

from widen.llm.periods import repeated_runs, runs


def by_hand(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)  # the smallest period comes first
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive_words(pick):
    words = []
    while len(words) < pick.choice([0, 1, 12, 60, 200]):
        part = [pick.choice("abcdef"[:pick.choice([1, 2, 6])]) for _ in range(pick.randint(1, 9))]
        words += (part * pick.randint(1, 7))[:pick.randint(1, 50)]
    return words


def test_runs_of_symbols():
    pick = random.Random(1)
    for _ in range(1500):
        words, least = repetitive_words(pick), pick.choice([2, 5, 12])
        got = runs(np.array([*map(ord, words), 1]), least)
        assert [(a, b - a, p) for a, b, p in got.tolist()] == by_hand(words, least)


def test_runs_of_documents(spark):
    pick = random.Random(2)
    texts = [None, "", " \t ", "é " * 30, "\x00\xa0 " * 12] + [
        pick.choice(["", " "]) + pick.choice([" ", "\n\r "]).join(repetitive_words(pick)) for _ in range(400)]
    rows = [(i or None, t, "x") for i, t in enumerate([*texts, *texts])]
    got = repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert len(got) == len(rows)
    for doc, n_words, found, collapsed in got:
        words = (texts * 2)[doc or 0]
        words = words.replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ") if words else []
        words = [w for w in words if w]
        want = by_hand(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (n_words, sorted(map(tuple, found))) == (len(words), want)
        assert [tuple(r) for r in found] == sorted(map(tuple, found), key=lambda r: (r[0], r[2]))
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_documents(spark):
    assert repeated_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
