"""Token ids of texts, equal to those of the `tokenizers` library for the same vocabulary file.

tiktoken merges byte pairs several times as fast, so it does the work wherever both agree. Texts on
which they may not go to `tokenizers` itself.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from widen.llm.tokens import KNOWN_WORDS, PRE_TOKEN, byte_letters

WORD_END = "</w>"
#: Pre-tokens of vocabularies whose words have an end mark: white space separates them and is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
#: Characters beyond common scripts, which the libraries' Unicode versions may class differently, and
#: separators that only some of them take for white space.
RARE = regex.compile(r"[^\x00-\x1b\x20-՗‐- ₠-₿぀-ヿ一-鿯가-힣]").search


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids (unsigned 32-bit).

    `vocabulary` is the path of a byte-level BPE file, with or without marks at the ends of words.
    Nothing is added at a text's ends; special strings inside it become their own ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    library = Tokenizer.from_file(vocabulary)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    marked = content["model"].get("end_of_word_suffix") == WORD_END

    def raw(token: str) -> bytes:  # the space, which no word holds, stands for the end mark
        ends = marked and token.endswith(WORD_END)
        return bytes(byte_of[c] for c in (token[:-len(WORD_END)] if ends else token)) + b" " * ends

    ranks = {raw(t): i for t, i in content["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str="[^ ]+ " if marked else PRE_TOKEN, mergeable_ranks=ranks,
                             special_tokens={} if marked else special)

    def by_library(text: str) -> np.ndarray:
        return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    def whole(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on very long runs of white space
            return by_library(text)

    known: dict[str, bytes] = {}
    last = np.zeros(len(ranks) + len(special), bool)  # whether a token ends a pre-token
    last[[i for t, i in content["model"]["vocab"].items() if marked and t.endswith(WORD_END)]] = True

    def learn(words: set[str]) -> None:
        """Adds the ids of new words to `known`, all encoded at once and cut after their last pre-tokens."""
        lower = unicodedata.normalize("NFC", " ".join(words)).replace("Σ", "σ").lower()  # no special last sigma
        parts = [[w] if w.isalpha() else WORDS(w) for w in lower.split(" ")]
        ids = fast.encode_to_numpy(" ".join([*chain.from_iterable(parts), ""]))
        ends = np.append(0, np.flatnonzero(last[ids]) + 1)[np.cumsum([0, *map(len, parts)])] * 4
        raw, bounds = ids.astype(np.uint32).tobytes(), ends.tolist()
        known.update((w, raw[a:b]) for w, a, b in zip(words, bounds, bounds[1:], strict=False))

    def by_word(text: str) -> np.ndarray:
        if RARE(text) or any(s in text for s in special):
            return by_library(text)
        words = text.split()
        new = set(words).difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = set(words)
        if new:
            learn(new)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32)

    return by_word if marked else whole
