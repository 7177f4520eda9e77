"""The stored ledger kept right when rows of any of its tables are added, corrected or deleted.

Ledger rows of one account depend on nothing but that account's bookings and holders. The stored ledger
therefore lies in parts by account, and each part is marked with sums of hashes over the bookings and
the holder rows it was built from. A run takes these sums anew and builds only the parts whose sums differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.columns import hash_pieces
from widen.plans.bank import DEFAULT_CUTOFF, bank_ledger, ledger_holders, recent_trans
from widen.plans.parts import newest_list, part_of, read_parts, replace_parts


def part_marks(tables: Mapping[str, DataFrame], cutoff: str, n_parts: int) -> dict[int, str]:
    """What each part of the ledger is built from, as text: number and sums of hashes of the rows on both sides.

    Bookings are summed where they are read, so only sums cross the network and reach the driver, at most two a part.
    """
    holders = ledger_holders(*(tables[name] for name in ("account", "district", "disp", "client")))
    marks: dict[int, str] = {}
    sums = []
    for side, rows in (("bookings", recent_trans(tables["trans"], cutoff)), ("holders", holders)):
        pieces = [F.sum(piece).cast("string") for piece in hash_pieces(sorted(rows.columns))]
        sums.append(rows.where("account_id IS NOT NULL").groupBy(part_of(["account_id"], n_parts).alias("part"))
                    .agg(F.concat_ws(":", F.lit(side), F.count("*").cast("string"), *pieces).alias("mark")))
    for part, mark in sorted(map(tuple, sums[0].unionByName(sums[1]).collect())):
        marks[part] = f"{marks.get(part, '')} {mark}".strip()
    return marks


def refresh_ledger(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, cutoff: str = DEFAULT_CUTOFF,
                   n_parts: int = 64) -> DataFrame:
    """Bring the ledger stored under ``root`` in line with ``tables`` and return it: the rows of ``bank_ledger``.

    A run without changes writes nothing, and one that fails leaves the ledger as it was. ``n_parts`` must stay
    the same for a ledger's whole life; with more parts a small change rewrites less.
    """
    old, new = {part: mark for part, (_, mark) in newest_list(spark, root).items()}, part_marks(tables, cutoff, n_parts)
    changed = {part: new.get(part) for part in old.keys() | new.keys() if old.get(part) != new.get(part)}
    part = part_of(["account_id"], n_parts)
    touched = {name: df.where(part.isin(*changed)) if name in ("trans", "account", "disp") else df for name, df in tables.items()}
    rows = bank_ledger(touched["trans"].withColumn("part", part), *(touched[n] for n in ("account", "district", "disp", "client")),
                       cutoff, carry=("part",))
    if changed:
        replace_parts(spark, root, rows.hint("rebalance", "part"), changed)  # which splits the part of a hot account
    return read_parts(spark, root, rows.drop("part").schema)
