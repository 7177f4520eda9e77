"""Keyed rows, co-groups and first-match lookups.

A *first-match lookup* keeps every row of a preserved table and enriches it
with the fields of at most one row of a lookup table sharing its key:

* every preserved row appears once, duplicates included;
* per key the lookup row taken is the first under a stated order (then all
  other fields), ascending with NULLs last, so reruns give the same answer;
* a NULL key matches a NULL key (rows are grouped, not compared);
* on a match the lookup fields overwrite same-named fields, NULL values
  included; without a match the preserved row is unchanged.

Lookups can be chained: each step preserves a new table and looks up the result
so far. A row that missed an earlier step *lacks* that step's fields, which is
not the same as holding NULLs: a later match must not overwrite anything with a
field the found row never received. Frames in a chain therefore carry a hidden
boolean ``__has__<column>`` for every column that may be absent.

The per-key pick is ``min`` over an ordering struct: a combinable aggregate,
so each map task reduces its rows to one per key before the shuffle. A hot key
holding a third of the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widen.functions.columns import json_object, nulls_last_struct, type_description

HAS = "__has__"
_MATCHED = "__matched__"
_R = "__r__"


def value_columns(df: DataFrame) -> list[str]:
    """The data columns of a frame, without presence flags."""
    return [c for c in df.columns if not c.startswith(HAS)]


def presence(df: DataFrame, column: str) -> Column:
    """Whether ``column`` is held by each row (true unless a flag says otherwise)."""
    if column not in df.columns:
        return F.lit(False)
    flag = HAS + column
    return F.col(flag) if flag in df.columns else F.lit(True)


def key_by(df: DataFrame, key: str, key_name: str = "key", row_name: str = "row") -> DataFrame:
    """Pair every row with one of its fields: ``(key, row struct)``; NULL keys kept."""
    return df.select(F.col(key).alias(key_name), F.struct(*[F.col(c) for c in df.columns]).alias(row_name))


def cogroup_by_key(inputs: Mapping[str, tuple[DataFrame, str]], key_name: str = "key") -> DataFrame:
    """One row per key found in any input, with one list of whole rows per input.

    ``inputs`` maps an output list name to ``(frame, key column)``. NULL is one
    key. Lists are empty where an input has no row for the key; their order is
    unspecified. The rows of one key end up in one output row, so this suits
    bounded groups; lookups never go through it.
    """
    parts = []
    for name, (df, key) in inputs.items():
        parts.append(df.select(F.col(key).alias(key_name),
                               F.struct(*[F.col(c) for c in df.columns]).alias(name)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    # collect_list skips the NULL placeholders the union adds for the other inputs
    return stacked.groupBy(key_name).agg(*[F.collect_list(name).alias(name) for name in inputs])


def unnest_cogroup(grouped: DataFrame, source: str, lookup: str, order: Sequence[str] = ()) -> DataFrame:
    """Each source row of a co-group, merged with the group's first lookup row.

    The first lookup row is the least under ``order`` then all its fields,
    NULLs last; lookup fields overwrite same-named source fields on a match.
    """
    src_type = grouped.schema[source].dataType.elementType
    lk_type = grouped.schema[lookup].dataType.elementType
    src_cols = [f.name for f in src_type.fields]
    lk_cols = [f.name for f in lk_type.fields]
    ordered = list(order) + [c for c in lk_cols if c not in order]
    def sort_entry(r: Column) -> Column:
        parts = []
        for i, c in enumerate(ordered):
            parts += [F.lit(f"n{i}"), r[c].isNull(), F.lit(f"v{i}"), r[c]]
        return F.named_struct(*parts, F.lit("row"), r)

    keyed = F.transform(F.col(lookup), sort_entry)
    first = F.get(F.array_sort(keyed), 0)["row"]
    exploded = grouped.select(F.explode(F.col(source)).alias("s"), first.alias("f"))
    out = []
    for c in src_cols + [c for c in lk_cols if c not in src_cols]:
        if c in lk_cols:
            fallback = F.col(f"s.{c}") if c in src_cols else F.lit(None).cast(lk_type[c].dataType)
            out.append(F.when(F.col("f").isNotNull(), F.col(f"f.{c}")).otherwise(fallback).alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return exploded.select(*out)


_FIXED_WIDTH = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DateType, T.TimestampType,
                T.TimestampNTZType, T.DoubleType, T.FloatType, T.BooleanType)


def first_per_key(df: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """One row per key value (NULL included): the first by ``order``, then every
    other field in frame order, ascending, NULLs last. Presence flags ride along.

    When the leading order column is fixed-width, its per-key minimum is found
    first with a hash aggregate (NULL only when every value is NULL); only the
    rows holding it, normally one per key, go through the full-order ``min``.
    """
    schema = df.schema
    all_cols = schema.fieldNames()
    cols = [c for c in all_cols if not c.startswith(HAS)]
    ordered = [c for c in order if c != key] + [c for c in cols if c not in order and c != key]
    flags = [c for c in all_cols if c.startswith(HAS) and c != HAS + key]
    leading = next((c for c in order if c != key), None)
    if leading is not None and isinstance(schema[leading].dataType, _FIXED_WIDTH):
        lows = df.groupBy(F.col(key).alias("_k")).agg(F.min(leading).alias("_low"))
        df = df.join(lows, df[key].eqNullSafe(lows["_k"]) & df[leading].eqNullSafe(lows["_low"]), "left_semi")
    best = F.min(nulls_last_struct(ordered, [F.col(f) for f in flags])).alias("_first")
    picked = df.groupBy(key).agg(best)
    return picked.select(
        key,
        *[F.col(f"_first.v{i}").alias(c) for i, c in enumerate(ordered)],
        *[F.col(f"_first.{f}").alias(f) for f in flags],
    )


def lookup_step(preserved: DataFrame, found: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """Keep every ``preserved`` row; enrich it from the first ``found`` row of its key.

    ``found`` may carry presence flags; rows lacking ``key`` match nothing and
    fields a row lacks overwrite nothing. The result carries flags for the
    columns that may be absent (those only the found side can supply).
    """
    found_schema = found.schema
    found_all = found_schema.fieldNames()
    if key not in found_all:
        raise ValueError(f"lookup side has no column {key!r}")
    found_cols = [c for c in found_all if not c.startswith(HAS)]
    found_flags = {c for c in found_all if c.startswith(HAS)}
    pres_all = preserved.columns
    pres_cols = [c for c in pres_all if not c.startswith(HAS)]
    pres_flags = {c for c in pres_all if c.startswith(HAS)}
    if HAS + key in found_flags:
        found = found.where(F.col(HAS + key))
    picked = first_per_key(found, key, order)
    right = picked.select(*[F.col(c).alias(_R + c) for c in [key, *[c for c in found_all if c != key and c != HAS + key]]],
                          F.lit(True).alias(_MATCHED))
    joined = preserved.join(right, preserved[key].eqNullSafe(right[_R + key]), "left")
    matched = F.coalesce(F.col(_MATCHED), F.lit(False))

    out: list[Column] = []
    flags: list[Column] = []
    for c in pres_cols + [c for c in found_cols if c not in pres_cols]:
        in_p = c in pres_cols
        p_has = F.col(HAS + c) if HAS + c in pres_flags else F.lit(in_p)
        if c in found_cols and c != key:
            take = matched & (F.coalesce(F.col(_R + HAS + c), F.lit(False)) if HAS + c in found_flags else F.lit(True))
            fallback = F.col(c) if in_p else F.lit(None).cast(found_schema[c].dataType)
            out.append(F.when(take, F.col(_R + c)).otherwise(fallback).alias(c))
            has = (p_has | take) if in_p else take
        else:
            out.append(F.col(c).alias(c))
            has = p_has
        if not (in_p and HAS + c not in pres_flags):
            flags.append(has.alias(HAS + c))
    return joined.select(*out, *flags)


@dataclass(frozen=True)
class ChainStep:
    """One step of a lookup chain: ``table`` is preserved and looks up the
    result so far on ``key``, taking per key the first row by ``order``."""

    table: DataFrame
    key: str
    order: tuple[str, ...] = ()


def lookup_chain(seed: DataFrame, steps: Iterable[ChainStep],
                 after_step: Callable[[int, DataFrame], DataFrame] | None = None) -> list[DataFrame]:
    """Run the steps in order; returns every step's frame (with presence flags).

    ``after_step(stage_number, frame)`` may replace a stage's frame, for
    instance by a reliable checkpoint so that a side log and the next step
    share one computation.
    """
    stages = []
    current = seed
    for number, step in enumerate(steps, start=1):
        current = lookup_step(step.table, current, step.key, step.order)
        if after_step is not None:
            current = after_step(number, current)
        stages.append(current)
    return stages


def lookup_first(source: DataFrame, lookup: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """Single first-match left lookup of plain frames: every ``source`` row once,
    lookup fields overwriting clashes on a match, lookup-only fields NULL on a miss."""
    return without_flags(lookup_step(source, lookup, key, order))


def without_flags(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop presence flags; absent fields are already NULL in the data columns."""
    return df.select(*(columns if columns is not None else value_columns(df)))


def row_log(frame: DataFrame, stage: int) -> DataFrame:
    """``(stage, contents, kind)`` per row: the fields it holds as JSON text and
    a description of its type. Absent fields are left out of both."""
    cols = value_columns(frame)
    present = {c: frame[HAS + c] for c in cols if HAS + c in frame.columns}
    types = {f.name: f.dataType.simpleString() for f in frame.schema.fields if f.name in cols}
    return frame.select(
        F.lit(stage).cast("int").alias("stage"),
        json_object({c: F.col(c) for c in cols}, present).alias("contents"),
        type_description(types, present).alias("kind"),
    )
