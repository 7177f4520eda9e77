"""Allow and block lists for URLs, matched by a trie over host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules in one broadcast trie; longer lists are applied in several passes.
RULES_PER_TRIE = 200_000


def build_trie(rules: Sequence[tuple[str, str, str]]) -> dict:
    """Nested dictionaries over reversed host labels; under None, a trie of whole path segments.

    In that, the key "" maps to the rules that end there: pairs of the start of the next segment
    and (verdict, rule). `a/b` thus hangs at segment `a` with the start `b`.
    """
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(None, {})
        *whole, start = path.split("/")
        for segment in whole:
            node = node.setdefault((segment,), {})
        starts = node.setdefault("", {0: 0})  # key 0: length of the longest start
        starts[start], starts[0] = (verdict, host + path), max(starts[0], len(start))
    return root


def longest_rule(trie: dict, host: str, path: str) -> tuple[int, int, str, str] | None:
    """(host labels, path characters, verdict, rule) of the most specific rule that fits."""
    paths, node = [], trie
    for depth, label in enumerate(reversed(host.split(".")), 1):
        node = node.get(label)
        if node is None:
            break
        if None in node:
            paths.append((depth, node[None]))
    segments = path.split("/")
    for depth, node in reversed(paths):
        best, before = None, 0
        for segment in segments:
            starts = node.get("")
            if starts:
                fits = next((n for n in range(min(len(segment), starts[0]), -1, -1) if segment[:n] in starts), None)
                if fits is not None:
                    best = (depth, before + fits, *starts[segment[:fits]])
            node, before = node.get((segment,)), before + len(segment) + 1
            if node is None:
                break
        if best:
            return best
    return None


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Verdict on every URL: `id_column`, host, path, rule, verdict.

    `rules` are (verdict, host, path) such as ("block", "example.org", "/es/"). A rule fits its
    host and all subdomains if the URL's path starts with the rule's path. The rule with the most
    host labels wins, then the one with the longest path; of two rules for one place the later
    wins. Without a fitting rule, rule is NULL and the verdict `otherwise`. NULL URLs and those
    without `://` have an empty host and path. Repeated rows and NULL ids stay; other columns are
    not read.
    """
    rest = F.when(F.instr(url_column, "://") > 0, F.regexp_extract(url_column, r"(?s)^.*?://([^?#]*)", 1)).otherwise("")
    host = F.substring_index(rest, "/", 1)
    judged = pages.select(
        id_column, F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")).alias("host"),
        F.coalesce(F.substring(rest, F.length(host) + 1, F.length(rest)), F.lit("")).alias("path"),
        F.lit(0).alias("labels"), F.lit(0).alias("length"),
        F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    for first in range(0, len(rules), RULES_PER_TRIE):
        judged = apply_rules(judged, rules[first:first + RULES_PER_TRIE])
    return judged.drop("labels", "length")


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_rules(judged: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """`judged` with the verdicts of those rules that are at least as specific as the present one."""
    trie = judged.sparkSession.sparkContext.broadcast(build_trie(rules))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, path, *now in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                found = longest_rule(trie.value, host, path)
                if found and found[:2] >= tuple(now[:2]):
                    now = [found[0], found[1], found[3], found[2]]
                rows.append(now)
            new = [pa.array(values, batch.schema.field(i).type) for i, values in enumerate(zip(*rows, strict=True), 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(new or batch.columns[3:])], schema=batch.schema)

    return judged.mapInArrow(apply, judged.schema)
