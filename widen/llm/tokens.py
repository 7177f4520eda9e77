"""Token counts of texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens. The distinct ones of a batch are held as one ragged array of
symbols, and in every round each sequence merges all places of its own lowest-ranked pair; what
is left when no pair merges are its tokens. Counts of known words are kept between batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PRE_TOKENS = regex.compile(PRE_TOKEN).findall
SPACED = regex.compile(r" \s").search
NO_RANK = np.int32(2**31 - 1)
KNOWN_WORDS = 800_000


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: printable Latin-1
    characters stand for themselves, the others follow from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairMerges:
    """The merges of a vocabulary: rank and merged symbol of a pair, looked up for whole arrays."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        self.of_byte = np.array([ids[c] for c in byte_letters()], np.int64)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        # Hash tables of falling size, each holding the keys that found their slot taken before.
        self.tables, ranks, bits = [], np.arange(len(keys), dtype=np.int32), 20
        while len(keys):
            slots = self._slots(keys, bits)
            table, rank = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NO_RANK, np.int32)
            _, first = np.unique(slots, return_index=True)
            table[slots[first]], rank[slots[first]] = keys[first], ranks[first]
            self.tables.append((bits, table, rank))
            keys, ranks, bits = np.delete(keys, first), np.delete(ranks, first), max(12, bits - 3)

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * bits) >> np.uint64(64 - bits)).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        found = np.full(len(keys), NO_RANK, np.int32)
        for bits, table, rank in self.tables:
            slots = self._slots(keys, bits)
            found = np.where(table[slots] == keys, rank[slots], found)
        return found

    def merge(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of (not empty) pre-tokens end to end, and how many each has."""
        raw = [p.encode("utf-8", "replace") for p in pre_tokens]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        counts, active, ended = sizes.copy(), np.arange(len(raw)), []
        while len(active):
            starts = np.cumsum(sizes) - sizes
            rank = np.append(self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
            rank[starts[1:] - 1] = NO_RANK
            lowest = np.minimum.reduceat(rank, starts)
            places = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank != NO_RANK))
            if len(places):  # of overlapping places, as in "aaa", every other one merges, from the left
                run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) != 1, np.arange(len(places)), 0))
                places = places[(np.arange(len(places)) - run) % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            more = lowest != NO_RANK
            kept = np.repeat(more, sizes)
            counts[active[~more]] = sizes[~more]
            ended.append((active[~more], symbols[~kept]))
            kept[places + 1] = False
            sizes = np.add.reduceat(kept, starts, dtype=np.int64)[more]
            symbols, active = symbols[kept], active[more]
        tokens, starts = np.empty(counts.sum(), np.int64), np.cumsum(counts) - counts
        for sequences, own in ended:
            n = counts[sequences]
            tokens[np.arange(len(own)) + np.repeat(starts[sequences] - (np.cumsum(n) - n), n)] = own
        return tokens, counts


FIRST = "\x01"  # marks a text's first word, which has no space before it


class WordTokens:
    """What `resolve` says of a text's parts, remembered by word.

    A pre-token always begins at a space that a visible character follows, so the words between such
    spaces can be looked up on their own, each distinct one once in a batch. Texts with white space
    after a space, with the mark of first words or with special strings are not `plain`.
    """

    def __init__(self, resolve, special: regex.Pattern | None):
        self.resolve, self.special, self.known = resolve, special, {}

    def plain(self, text: str) -> bool:
        return not (text[-1:] == " " or SPACED(text) or FIRST in text or (self.special and self.special.search(text)))

    def look_up(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
        """Values of the distinct words, the place in them of every word, and where each text's words begin."""
        words = pc.split_pattern(pa.array([FIRST + t for t in texts], pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        new = [w for w in names if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = names
        self.known.update(zip(new, self.resolve([w[1:] if w[0:1] == FIRST else " " + w for w in new]), strict=True))
        return list(map(self.known.__getitem__, names)), coded.indices.to_numpy(), words.offsets.to_numpy()

    def pieces(self, text: str) -> list:
        """Values of a text that isn't plain, with the special strings between them."""
        cut = self.special.split(text) if self.special else [text]
        cut[::2] = self.resolve(cut[::2])
        return cut


def cut_and_merge(merges: PairMerges, parts: list[str]) -> tuple[list[list[str]], list[str], np.ndarray, np.ndarray]:
    """The pre-tokens of each part, the distinct ones, and their tokens and numbers of tokens."""
    cut = list(map(PRE_TOKENS, parts))
    distinct = list(set().union(*cut))
    return cut, distinct, *merges.merge(distinct)


def count_parts(merges: PairMerges):
    """A function from texts to their numbers of tokens."""
    def resolve(parts: list[str]) -> list[int]:
        cut, distinct, _, sizes = cut_and_merge(merges, parts)
        count = dict(zip(distinct, sizes.tolist(), strict=True)).__getitem__
        return [sum(map(count, c)) for c in cut]

    return resolve


def special_pattern(special) -> regex.Pattern | None:
    return regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None


def token_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text: `id_column`, n_bytes, n_tokens, over_limit (n_tokens > limit).

    `vocabulary` is the path, on every executor, of a byte-level BPE file for the `tokenizers`
    library; the counts equal that library's without tokens added at the ends. A vocabulary's
    special strings count as one token inside a text. NULL and empty texts have no tokens.
    Repeated rows give repeated results; NULL ids stay; other columns are not read.
    """
    from widen.llm.texts import by_bytes

    kind = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = PairMerges(vocabulary)
        words = WordTokens(count_parts(merges), special_pattern(merges.special))
        for batch in by_bytes(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            plain = list(map(words.plain, texts))
            values, at, begins = words.look_up([t if p else "" for t, p in zip(texts, plain, strict=True)])
            tokens = np.add.reduceat(np.array(values)[at], begins[:-1]).tolist()
            for i, p in enumerate(plain):
                if not p:
                    pieces = words.pieces(texts[i])
                    tokens[i] = sum(pieces[::2]) + len(pieces) // 2
            sizes = [len(t.encode("utf-8", "replace")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                [id_column, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_column, text_column).mapInArrow(
        count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
