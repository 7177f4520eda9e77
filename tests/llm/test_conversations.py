"""Conversation repair against a trial of all edits. All chat turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from widen.llm import conversations
from widen.llm.jobs import conversation_repairs


def cheapest(turns):
    """The least (cost, audit, repaired turns) over all edits that give a sound order of roles."""
    @lru_cache(None)
    def edits(i, inserts):  # (cost, audit, new turns) from turn i on
        out = []
        if i == len(turns):
            out.append((0, "", ()))
        else:
            role, text, fault = turns[i]
            extra = 5 * (fault == "truncated")
            for cost, audit, rest in edits(i + 1, inserts):
                out.append((2 + cost, "D" + audit, rest))
                if fault not in ("blank", "duplicate"):
                    out.append((extra + cost, "K" + audit, ((role, text), *rest)))
                    out += [(1 + extra + cost, "R" + audit, ((r, text), *rest)) for r in ("user", "assistant")]
        if inserts:
            out += [(5 + cost, "I" + audit, ((r, ""), *rest)) for cost, audit, rest in edits(i, inserts - 1)
                    for r in ("user", "assistant")]
        return out

    return min(e for e in edits(0, 2) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in e[2])))


def by_hand(rows):
    rows = sorted((t is not None, t or 0, *(" " if s is None else s for s in texts)) for _, t, *texts in rows)
    turns, seen = [], set()
    for _, _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        turns.append((role, text, "blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else ""))
        seen.add((role, text))
    numbers = {t for known, t, *_ in rows if known}
    cost, audit, left = cheapest(tuple(turns))
    count = [sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *count, illegal, cost, audit, digest)


def test_repairs(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_BITS", 1)  # blocks of two turns
    pick = random.Random(5)
    rows = [(conv or None, pick.choice([None, *range(9)]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             pick.choice(["Hi.", "What now?", "Well", "So \n", "é!\t", "", " ", None, f"No {pick.random()}."]))
            for conv in range(150) for _ in range(pick.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = conversation_repairs(turns, spark.range(-1, 150).selectExpr("if(id = 0, null, id) AS conv_id")).collect()
    want = {conv or None: by_hand([r for r in rows if r[0] == (conv or None)]) for conv in range(150)}
    want[-1] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(got) == len(want)
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_long_conversations_are_repaired_in_blocks(spark):
    turns = spark.range(30_000).selectExpr(
        "1 as conv_id", "id as turn", "if(id % 2 = 0 or id = 9001, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    row, = conversation_repairs(turns, turns).collect()
    assert (row["cost"], row["audit"]) == (1, "K" * 9001 + "R" + "K" * 20_998)
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(30_000))
    assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_no_turns(spark):
    repair = conversations.repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report.collect() == repair.turns.collect() == []
