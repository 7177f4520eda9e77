"""Repair of conversations whose turns are blank, doubled, cut off or in the wrong order.

The cheapest edits that make the roles alternate are a lightest derivation. An item (place, state) says
that the turns before a place have been edited so that a partial answer of the role pattern, its state,
is reached; it follows from an item one segment earlier and that segment's own cheapest edits. Items
wait on an agenda and are final once popped, as no rule makes anything lighter, until the goal is popped.
A segment is one turn, or a block of turns whose derivations were found before, so a conversation of any
length is repaired in blocks, in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Hashable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.session import new_work_dir

#: Roles that may follow in every state: a system turn first, if any, then user and assistant in turns.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: From every state to the goal, with assistants (and users) inserted where some are missing.
COMPLETE = {(0, 0): (0, ""), (3, 0): (0, ""), (2, 0): (INSERT, "I"), (1, 0): (2 * INSERT, "II")}
#: Turns of a block, as a power of 2, and characters that are no text.
BLOCK_BITS, BLANKS = 11, " \t\n\x0b\x0c\r"
ROLE = {"u": "user", "a": "assistant"}

Table = dict[tuple[int, int], tuple[int, Hashable]]  # (state before, after) -> (cost, edits)


def derive(segments: list[Table], start: int, goals: set[int]) -> dict[int, tuple[int, list[tuple[int, int]]]]:
    """Per goal state that can be reached: cost of the lightest derivation, and its states in every segment.

    Of equally cheap ones the one with the least edits wins, compared segment by segment; within a
    segment no edits may begin with others. Two items at one place differ in the last segment at which
    they came from one item, which is looked up instead of comparing whole lists of edits.
    """
    cost, back, final, order = {(0, start): 0}, {}, set(), {}
    agenda, left = [(0, 0, start)], {(len(segments), g) for g in goals}
    leaving = [{} for _ in segments]
    for edges, table in zip(leaving, segments, strict=True):
        for (a, b), edit in table.items():
            edges.setdefault(a, []).append((b, *edit))

    def less(place: int, a: int, b: int) -> bool:
        trail = []
        while (place, a, b) not in order:
            trail.append((place, a, b))
            (p, x), (q, y) = back[place, a], back[place, b]
            if p == q:
                order[place, a, b] = x < y
                break
            place, a, b = place - 1, p, q
        order.update(dict.fromkeys(trail, order[place, a, b]))
        return order[place, a, b]

    while agenda and left:
        paid, place, state = heappop(agenda)
        if (place, state) in final:
            continue
        final.add((place, state))
        left.discard((place, state))
        for after, price, edits in leaving[place].get(state, ()) if place < len(segments) else ():
            item, total = (place + 1, after), paid + price
            known = cost.get(item)
            if known is None or total < known:
                heappush(agenda, (total, *item))
            elif total > known or not (edits < back[item][1] if back[item][0] == state else less(place, state, back[item][0])):
                continue
            cost[item], back[item] = total, (state, edits)
    found = {}
    for goal in goals:
        if (len(segments), goal) in final:
            states = [goal]
            for place in range(len(segments), 0, -1):
                states.append(back[place, states[-1]][0])
            found[goal] = cost[len(segments), goal], list(pairwise(states[::-1]))
    return found


@lru_cache
def edits_of(turn: str) -> Table:
    """Cheapest edits of one turn, inserted ones before it included. `turn` is its role's initial and its
    fault: x if it must go, t if it is cut off."""
    role, fault = turn
    table: Table = {}
    for start in NEXT:
        state, inserted = start, 0
        while inserted < 4:
            edits = [(state, DELETE, "D")]
            if fault != "x":
                extra = CUT_OFF * (fault == "t")
                edits += [(after, extra, "K") for r, after in NEXT[state].items() if r == role]
                edits += [(after, extra + REROLE, "R") for r, after in NEXT[state].items() if r in ROLE]
            for after, price, letter in edits:
                edit = price + INSERT * inserted, "I" * inserted + letter
                table[start, after] = min(edit, table.get((start, after), edit))
            state, inserted = next(after for r, after in NEXT[state].items() if r in ROLE), inserted + 1
    return table


@lru_cache(50_000)
def block_edits(turns: str) -> tuple[tuple[int, int, int, str], ...]:
    """Cheapest edits of a block, whose turns have two letters each: (state before, after, cost, edits)."""
    segments = [edits_of(turns[i:i + 2]) for i in range(0, len(turns), 2)]
    return tuple((start, goal, price, "".join(s[step][1] for s, step in zip(segments, steps, strict=True)))
                 for start in NEXT for goal, (price, steps) in derive(segments, start, set(NEXT)).items())


def conversation_edits(blocks: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of a conversation's cheapest edits, and for every block its first state and its edits."""
    found = [block_edits(b) for b in blocks]
    ranks = [{e: i for i, e in enumerate(sorted({edits for *_, edits in f}))} for f in found]
    tables = [{(a, b): (price, rank[e]) for a, b, price, e in f} for f, rank in zip(found, ranks, strict=True)]
    price, steps = derive([*tables, COMPLETE], 0, {0})[0]
    edits = [(step[0], next(e for a, b, _, e in f if (a, b) == step)) for f, step in zip(found, steps[:-1], strict=True)]
    edits[-1] = edits[-1][0], edits[-1][1] + COMPLETE[steps[-1]][1]
    return price, edits


def new_turns(turns: str, state: int, edits: str) -> Iterator[tuple[str, str, str]]:
    """For every turn of a block: initials of the roles inserted before it, its own (k: as it is; empty: it
    goes), and those inserted after it, which only a conversation's last turn has."""
    place, before, out = 0, "", []
    for letter in edits:
        if letter == "D":
            own = ""
        else:
            role = turns[2 * place] if letter == "K" else next(r for r in NEXT[state] if r in ROLE)
            state, own = NEXT[state][role], "k" if letter == "K" else role
        if letter == "I":
            before += own
        else:
            out.append((before, own, ""))
            place, before = place + 1, ""
    out[-1] = (*out[-1][:2], before)
    return iter(out)


class Repair(NamedTuple):
    """What `repaired_conversations` finds: a report per conversation, and the turns that remain."""

    report: DataFrame
    turns: DataFrame


def repaired_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                           role_column: str = "role", text_column: str = "text") -> Repair:
    """Repairs every conversation at the least cost.

    `report` has a row per `id_column`: gaps (turn numbers missing between the first and last), blank,
    duplicate, truncated (turns by their first fault), illegal (neighbours whose roles may not follow one
    another), cost, audit (an initial per edit: keep, rerole, delete, insert). `turns` has `id_column`,
    at and part (which order them), role, text.

    Turns follow their numbers, NULLs first, then role and text. A duplicate has role and text of an
    earlier turn; a truncated one doesn't end in a full stop, question or exclamation mark. A NULL role or
    text is read as one space, turns with a NULL id are one conversation, and other columns aren't read.
    No rows give no rows. Blocks of turns are repaired in parallel; only a few numbers a block are
    gathered per conversation, and the letters of its audit.
    """
    spark, path = turns.sparkSession, new_work_dir(turns.sparkSession, "conversations")
    order = [F.col("id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "spread"]
    (turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                  *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))),
                  F.monotonically_increasing_id().alias("spread"))  # equal turns may be too many for one task
     .repartitionByRange(*order).sortWithinPartitions(*order).drop("spread")
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{path}/ordered"))
    ordered = spark.read.parquet(f"{path}/ordered")

    seen = F.md5(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"))
    firsts = ordered.groupBy("id", seen.alias("seen")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.isnull("first"), "duplicate").when(~last.isin(*".!?"), "truncated")
    initial = F.left("role", F.lit(1))
    letters = F.concat(F.when(initial.isin(*"sua"), initial).otherwise("-"),
                       F.when(F.col("fault") == "truncated", "t").when(F.isnotnull("fault"), "x").otherwise("-"))
    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    blocks = (ordered.select("id", "turn", "at", "role", last.alias("last"), "text").join(firsts, "at", "left")
              .select("id", "at", "role", fault.alias("fault"))
              .groupBy("id", F.shiftright("at", BLOCK_BITS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", letters.alias("turn")))).alias("turns"),
                   *map(count, ("blank", "duplicate", "truncated")))
              .select("id", "block", F.col("turns.at").alias("at"), F.array_join("turns.turn", "").alias("turns"),
                      "blank", "duplicate", "truncated"))
    blocks.write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    kind = turns.schema[id_column].dataType.simpleString()
    whole = (blocks.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("block", "turns"))).alias("blocks"),
                                      *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated"))))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in batch.column(1).to_pylist():
                price, edits = conversation_edits([b["turns"] for b in own])
                roles = "".join(b["turns"][::2] for b in own)
                rows.append({"cost": price, "audit": "".join(e for _, e in edits),
                             "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles)),
                             "edits": [{"block": b["block"], "state": s, "edits": e} for b, (s, e) in zip(own, edits, strict=True)]})
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in (0, 2, 3, 4)), *pa.array(rows, result).flatten()],
                ["id", "blank", "duplicate", "truncated", *(f.name for f in result)])

    result = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), (
        "edits", pa.list_(pa.struct([("block", pa.int64()), ("state", pa.int64()), ("edits", pa.string())])))])
    whole.mapInArrow(repair, f"id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, "
                     "audit string, edits array<struct<block: long, state: long, edits: string>>").write.parquet(f"{path}/edits")
    edited = spark.read.parquet(f"{path}/edits")

    numbers = ordered.groupBy("id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")).withColumnRenamed("id", "own")
    report = edited.join(numbers, F.col("id").eqNullSafe(F.col("own"))).select(
        F.col("id").alias(id_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def turn_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(at, *new) for row in batch.to_pylist()
                    for at, new in zip(row["at"], new_turns(row["turns"], row["state"], row["edits"]), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["at", "before", "own", "after"])

    steps = edited.select(F.col("id").alias("own"), F.inline("edits"))
    edits = (blocks.join(steps, blocks["id"].eqNullSafe(steps["own"]) & (blocks["block"] == steps["block"]))
             .select("at", "turns", "state", "edits").mapInArrow(turn_edits, "at long, before string, own string, after string"))
    role = lambda r: F.when(r == "u", ROLE["u"]).when(r == "a", ROLE["a"])
    added = lambda column: F.transform(F.filter(F.split(column, ""), lambda r: r != ""),
                                       lambda r: F.struct(role(r).alias("role"), F.lit("").alias("text")))
    own = F.when(F.col("own") == "", F.array()).otherwise(
        F.array(F.struct(F.coalesce(role(F.col("own")), "role").alias("role"), F.col("text").alias("text"))))
    left = (ordered.join(edits, "at").select(F.col("id").alias(id_column), "at", F.posexplode(
        F.concat(added("before"), own, added("after"))).alias("part", "new")).select(id_column, "at", "part", "new.role", "new.text"))
    return Repair(report, left)


def transcript_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """`id_column` and sha256 of every conversation's `role:text` lines, from what `repaired_conversations` leaves.

    A digest has to read a conversation from its first turn to its last, so one task reads it, but
    turn by turn: it never holds a whole conversation.
    """
    kind = turns.schema[id_column].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if running is None or key != current:
                    done += [(current, running.hexdigest())] if running else []
                    current, running = key, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.as_py().encode())
            if done:
                yield table(done, batch.schema.field(0).type)
        if running:
            yield table([(current, running.hexdigest())], batch.schema.field(0).type)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], [id_column, "sha256"])

    return (turns.repartition(id_column).sortWithinPartitions(id_column, "at", "part")
            .select(id_column, F.concat("role", F.lit(":"), "text").alias("line"))
            .mapInArrow(digest, f"`{id_column}` {kind}, sha256 string"))
