"""Tokens, URLs, fingerprints and personal data: exact results on made-up rows, odd ones included."""

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from widen.llm import jobs, pii
from widen.llm.encoding import encoder
from widen.llm.jobs import URL_RULES, vocabulary
from widen.llm.labelled import training_sample
from widen.llm.packing import packed_sequences
from widen.llm.simhash import covering_masks, near_duplicates
from widen.llm.tokens import token_counts
from widen.llm.urls import judge_urls

TEXTS = [None, "", " ", "a", "aaaaaaa  aaa ", "don't we'll I'M", "x\n y \t z", "１２ ² é́ 日本語 🙂", "a" * 3000,
         "end <|endoftext|> of <|endoftext|>", "<|endoftext|>", " lead", "the same", "the same"]

PARTS = [" ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "a", "b1", "'s", "É", "<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(vocabulary())
    want = {i or None: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    got = token_counts(docs, vocabulary()).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    path = vocabulary().replace("byte_bpe_50k.json", name)
    library, ids = Tokenizer.from_file(path), encoder(path)
    pick, parts = random.Random(4), [*PARTS, "Σ", "İ", "\ua7cb", "e\u0301", "can't", "12", "---", "🙂", "日本"]
    texts = ["", " " * 1_000_000 + "a", *("".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(20_000))]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids(text).tolist() == want.ids, text[:50]


def test_token_counts_with_every_white_space(spark):
    pick, library = random.Random(5), Tokenizer.from_file(vocabulary())
    texts = ["".join(pick.choices(PARTS, k=pick.randint(1, 9))) for _ in range(20_000)]
    rows = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary()).collect()
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [r["n_tokens"] for r in sorted(rows)] == want


def test_packed_pieces_give_back_every_document(spark, docs, medium):
    library = Tokenizer.from_file(vocabulary())
    more = spark.read.parquet(f"{medium}/documents.parquet").selectExpr("doc_id + 100", "text", "0")
    pieces = packed_sequences(docs.unionAll(more), vocabulary()).toPandas()
    ids = {d: b"".join(g.sort_values("start").ids) for d, g in pieces.groupby("doc_id", dropna=False)}
    for i, text in enumerate(TEXTS[1:], 1):
        assert np.frombuffer(ids[i], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 1024
    assert pieces.length.sum() > 0.97 * 1024 * pieces.sequence_id.nunique()


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://org", "http://ORG/", "https://a.example.org/es/x?q#f", "http://example.org/en/17",
            "http://example.org/en/2", "http://x.com/fr/", "http://x.com/de/1/2", "http://notexample.org/es/", "http://b.com/?/de/",
            "http://x.com:80/de/", "a://b://c/d"]
    verdicts = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).collect()
    for row in verdicts:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row["page_id"]] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(h.count("."), len(p), h + p, v) for v, h, p in URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        assert tuple(row)[1:] == (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_masks_cover_every_pair_of_bits():
    for pair in combinations(range(64), 2):
        assert any(all(not mask >> bit & 1 for bit in pair) for mask in covering_masks(2))


def test_near_duplicates_equal_all_pairs(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "A b", "a  B"] + [" ".join(words[:i] + ["new"] * (i % 3) + words[i:]) for i in range(0, 400, 8)]

    def fingerprint(text):
        own = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = list(map(fingerprint, texts))
    group = list(range(len(texts)))
    for _ in texts:  # labels fall to the smallest linked text
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(texts))]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r[0]: (r[1] % 2**64, r[2]) for r in got} == {i: (m, g) for i, (m, g) in enumerate(zip(marks, group))}


# Made-up values that only look like personal data.
PERSONAL = ["4111 1111 1111 1111", "4111111111111112", "joe.x@mail.example.com", "a@b", "10.0.0.255", "10.0.0.256",
            "+1 (566) 555-5977", "+1 2", "1.2.3.4.5", "a@b.c.@d.e", "0000.1.1.1", "0" * 4000 + ".2.3.4"]


def test_patterns_equal_plain_searches():
    for text in (" ".join(p) for p in combinations(PERSONAL, 3)):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                 if 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert pii.patterns(text) == want


def test_field_adds_what_patterns_miss():
    weights = pii.learn(f"call +1 ({i}) 555-{1000 + i} or {i}. Version 2.0" for i in range(300, 400))
    assert pii.find_spans("call (566) 555-5977 now", weights)[1] == [("phone", 5, 19)]
    assert pii.find_spans("version 2.0 of 1999", weights)[1] == []
    assert pii.without("at +1 (566) 555-5977, ok", weights) == "at <phone>, ok"


def test_personal_data_of_odd_texts(docs):
    assert all(r["base"] == r["spans"] == [] for r in pii.personal_data(docs).where("doc_id != 7").collect())


def test_training_sample_is_bounded_where_ids_repeat(spark):
    docs = spark.createDataFrame([(i % 3, f"text {i // 2}") for i in range(120)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 as label")
    assert training_sample(docs, labels, "label", 10).count() == 10
    every = sorted(r["text"] for r in training_sample(docs, labels, "label", 1000).collect())
    assert every == sorted(r["text"] for r in docs.distinct().collect())


def test_jobs_state_results_as_digests(spark, tmp_path):
    item = "the quick brown fox jumps over the lazy dog and runs"
    texts = {1: f"Well, {item} a_home.jp 10.0.0.9", 2: "so " + item + " on", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, item), (10, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()

    found = {r["doc_id"]: r for r in jobs.benchmark_passages_job(spark, str(tmp_path)).collect()}
    assert [found[i]["items_sha256"] for i in (1, 2, 3)] == [digest("10,9"), digest("10,9"), digest("")]
    assert [(found[i]["n_hit"], found[i]["n_items"], found[i]["contaminated"]) for i in (1, 3)] == [(11, 2, True), (0, 0, False)]

    kept = {r["doc_id"]: r["kept_sha256"] for r in jobs.repeated_passages_job(spark, str(tmp_path)).collect()}
    assert kept == {1: digest(texts[1]), 2: digest("soon"), 3: digest("")}

    spans = {r["doc_id"]: r for r in jobs.personal_data_job(spark, str(tmp_path)).collect()}
    at = texts[1].index("10.0.0.9")
    assert spans[1]["base_sha256"] == digest(f"ip:{at}:{at + 8}") and spans[1]["n_ip"] == 1 and spans[3]["spans"] == ""

    library = Tokenizer.from_file(vocabulary())
    for r in jobs.packed_sequences_job(spark, str(tmp_path)).collect():
        ids = [*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())

    marks = {r["doc_id"]: r["fingerprint"] for r in jobs.near_duplicates_job(spark, str(tmp_path)).collect()}
    assert marks[3] == "0" * 16 and all(re.fullmatch("[0-9a-f]{16}", m) for m in marks.values())
