"""Personal data in texts: plain patterns, and a semi-Markov conditional random field for the rest.

The patterns find well-formed values. The field learns from them, on a bounded sample, what whole
spans of each kind look like, and adds spans that the patterns miss, such as a phone number without
a country code.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.labelled import training_sample

KINDS = ("email", "ip", "card", "phone")
#: Most tokens in one entity, and most texts that the field is trained on.
LONGEST, SAMPLE = 24, 6000

Span = tuple[str, int, int]

MARK = re.compile(r"[0-9@]")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# Runs of digits are taken whole: a match that could begin inside one would also begin at its start.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is the check digit of payment cards."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @: a search for the part before it would read long words again and again."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_END.match(text, start - 1):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def patterns(text: str) -> list[Span]:
    """Well-formed values of every kind, by kind and start. Spans of one kind don't overlap."""
    if not MARK.search(text):
        return []
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (d.lstrip("0") for d in m[0].split(".")))]
    spans += [("card", *m.span()) for m in CARD.finditer(text)
              if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


ZONE = re.compile(r"(?:[(+]{0,2}[0-9]|(?<=[A-Za-z0-9])@)[0-9A-Za-z@_%().+-]*(?: [(+]{0,2}[0-9][0-9().+-]*)*")
TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)


def zones(text: str) -> Iterator[tuple[int, list[str]]]:
    """(start, tokens) of the stretches that may hold personal data: those with digits or an @."""
    done = 0
    for found in ZONE.finditer(text) if MARK.search(text) else ():
        start = found.start()
        while start > done and LOCAL_END.match(text, start - 1):
            start -= 1
        yield start, TOKEN.findall(text[start:found.end()])
        done = found.end()


def shape(token: str) -> str:
    return f"{len(token)}" if token[0] in "0123456789" else "a" if token.isalpha() else token


@lru_cache(100_000)
def features(shapes: tuple[str, ...], checked: bool) -> tuple[str, ...]:
    """What is seen of a whole span, which no token shows alone."""
    groups = [s for s in shapes if s.isdigit()]
    marks = "".join(sorted(set(shapes) - set(groups) - {"a"}))
    count = sum(map(int, groups))
    return ("any", f"digits {min(count, 20)}", f"groups {len(groups)} {marks}", f"lengths {'-'.join(groups[-3:])}",
            f"letters {'a' in shapes} {marks}", f"@ {shapes.count('@')} dots {min(shapes.count('.'), 4)}",
            f"ends {shapes[0].isalnum()} {shapes[-1].isalnum()} {shapes[-1].isdigit()}", f"check {checked} {count >= 16}")


def segments(tokens: list[str]) -> Iterator[tuple[int, int, tuple[str, ...]]]:
    """Candidate spans with their features. Entities end in letters or digits and have enough of them."""
    shapes = [shape(t) for t in tokens]
    for i, first in enumerate(shapes):
        if first.isalnum() or first in "+(":
            digits, at = "", False
            for j in range(i, min(len(tokens), i + LONGEST)):
                digits += tokens[j] if shapes[j].isdigit() else ""
                at |= shapes[j] == "@"
                if len(digits) > 20 and not at:
                    break
                if shapes[j].isalnum() and (at or len(digits) >= 7):
                    yield i, j + 1, features(tuple(shapes[i:j + 1]), 16 <= len(digits) <= 19 and luhn(digits))


Weights = dict[str, list[float]]
NONE = [0.0] * len(KINDS)


def scores(seen: tuple[str, ...], weights: Weights) -> list[float]:
    return [sum(column) for column in zip(*(weights.get(f, NONE) for f in seen))]


def best_segments(tokens: list[str], weights: Weights) -> list[tuple[int, int, int]]:
    """(first token, end, kind) of the entities in the likeliest division of the tokens."""
    ending: dict[int, list[tuple[float, int, int]]] = {}
    for i, j, seen in segments(tokens):
        score, kind = max((s, k) for k, s in enumerate(scores(seen, weights)))
        if score > 0:
            ending.setdefault(j, []).append((score, i, kind))
    best, back = [0.0], [None]
    for j in range(1, len(tokens) + 1):
        top = max(((best[i] + s, i, k) for s, i, k in ending.get(j, ())), default=(best[-1], None, None))
        take = top[0] > best[-1]
        back.append(top[1:] if take else None)
        best.append(max(top[0], best[-1]))
    found, j = [], len(tokens)
    while j:
        if back[j]:
            found.append((back[j][0], j, back[j][1]))
        j = back[j][0] if back[j] else j - 1
    return found[::-1]


def variants(text: str) -> Iterator[tuple[str, list[Span]]]:
    """A text with its spans, and what its values teach besides: a phone number is one without its
    country code too, and a card number with another check digit is none."""
    spans = patterns(text)
    yield text, spans
    for kind, a, b in spans:
        if kind == "phone" and (rest := text[a:b].partition(" ")[2]):
            yield rest, [(kind, 0, len(rest))]
        if kind == "card":
            yield text[a:b - 1] + str((int(text[b - 1]) + 1) % 10), []


def learn(texts: Iterator[str], passes: int = 4, rate: float = 0.1, most_tokens: int = 60) -> Weights:
    """Weights under which the spans that the patterns find are likely, by gradient steps on the
    conditional likelihood. Tokens outside entities score 0.

    Zones of more than `most_tokens` tokens, such as tables of numbers, teach nothing; they are searched
    all the same."""
    examples = []
    for text, spans in ((t, found) for whole in texts for t, found in variants(whole)):
        gold = {(a, b): KINDS.index(k) for k, a, b in spans}
        for start, tokens in zones(text):
            if len(tokens) <= most_tokens and (spans := list(segments(tokens))):
                places = [start]
                for t in tokens:
                    places.append(places[-1] + len(t))
                examples.append((len(tokens), spans, [gold.get((places[i], places[j])) for i, j, _ in spans]))
    weights: Weights = {}
    for _ in range(passes):
        for n, spans, kinds in examples:
            scored = [[math.exp(min(30.0, s)) for s in scores(seen, weights) or NONE] for *_, seen in spans]
            by_end, by_start = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
            for (i, j, _), odds in zip(spans, scored, strict=True):
                by_end[j].append((i, sum(odds)))
                by_start[i].append((j, sum(odds)))
            left, right = [1.0] * (n + 1), [1.0] * (n + 1)
            for j in range(1, n + 1):
                left[j] = left[j - 1] + sum(left[i] * s for i, s in by_end[j])
            for i in range(n - 1, -1, -1):
                right[i] = right[i + 1] + sum(right[j] * s for j, s in by_start[i])
            for (i, j, seen), odds, kind in zip(spans, scored, kinds, strict=True):
                for k in range(len(KINDS)):
                    step = rate * ((kind == k) - left[i] * odds[k] * right[j] / left[n])
                    if abs(step) > 1e-6:
                        for f in seen:
                            weights.setdefault(f, [0.0] * len(KINDS))[k] += step
    return weights


def more_spans(text: str, known: list[Span], weights: Weights) -> list[Span]:
    """Spans that the field adds: those that touch none of the known ones. Both run along the text."""
    added, taken, at = [], sorted((a, b) for _, a, b in known), 0
    reach = list(accumulate((b for _, b in taken), max))
    for start, tokens in zones(text):
        places = list(accumulate(map(len, tokens), initial=start))
        for i, j, kind in best_segments(tokens, weights):
            a, b = places[i], places[j]
            while at < len(taken) and taken[at][0] < b:
                at += 1
            if not at or reach[at - 1] <= a:
                added.append((KINDS[kind], a, b))
    return added


def span_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = SAMPLE) -> Weights:
    """Weights of the field, trained on what the patterns find in at most `most` texts."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = learn(t for batch in batches for t in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(weights), pa.string()),
                                          pa.array(list(weights.values()), pa.list_(pa.float64()))], ["feature", "weights"])

    every = docs.select(id_column, F.lit(1).alias("any label"))
    sample = training_sample(docs, every, "any label", most, id_column, text_column)
    return {r[0]: r[1] for r in sample.mapInArrow(train, "feature string, weights array<double>").collect()}


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_spans(text: str | None, weights: Weights) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans; both by kind and start."""
    known = patterns(text or "")
    return known, sorted(known + more_spans(text or "", known, weights), key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, weights: Weights | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Personal data in every text: `id_column`, base (what the patterns find) and spans (all).

    Both are lists of (kind, start, end) by kind and start, in characters, with the end exclusive.
    NULL and empty texts have none; time grows with a text's length. `weights` come from `span_model`, by default trained on `docs`.
    Repeated rows and NULL ids stay; other columns are not read.
    """
    weights = span_model(docs, id_column, text_column) if weights is None else weights
    kind = docs.schema[id_column].dataType.simpleString()
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        for batch in batches:
            found = [find_spans(t.as_py(), weights) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([named(f[i]) for f in found], listed) for i in (0, 1))],
                [id_column, "base", "spans"])

    return docs.select(id_column, text_column).mapInArrow(find, f"`{id_column}` {kind}, base {SPANS}, spans {SPANS}")


def redact(docs: DataFrame, weights: Weights, text_column: str = "text") -> DataFrame:
    """`docs` with every span of personal data replaced by its kind in angle brackets; NULL stays NULL."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([without(t.as_py(), weights) for t in texts], pa.string())

    return docs.withColumn(text_column, clean(F.col(text_column)))


def without(text: str | None, weights: Weights) -> str | None:
    if text is None or not MARK.search(text):
        return text
    parts, done = [], 0
    for kind, start, end in sorted(find_spans(text, weights)[1], key=lambda s: (s[1], -s[2])):
        if end > done:
            parts += [text[done:start], f"<{kind}>"] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])
