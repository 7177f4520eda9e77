"""Column expressions: ordering keys, JSON text and rule reasons.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the number of buckets of the HyperLogLog sketches: 2**14 buckets give
# a relative standard error of about 0.8%, so estimates stay well within 5%.
SKETCH_LG_K = 14


def nulls_last_struct(columns: Iterable[str], extra: Iterable[Column] = ()) -> Column:
    """A struct whose natural ordering sorts by ``columns`` ascending, NULLs last.

    Each column contributes a pair (is NULL, value); ``false`` sorts before
    ``true``, so non-NULL values come first. ``min`` over this struct picks the
    first row of a group under that total order, as a combinable aggregate that
    Spark pre-aggregates before the shuffle. Values are in fields ``v0``, ``v1``...
    """
    fields: list[Column] = []
    for i, name in enumerate(columns):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return F.struct(*fields, *extra)


def _strip_ends(text: Column) -> Column:
    """The text without its first and last character (the brackets of JSON)."""
    return F.substr(text, F.lit(2), F.length(text) - 2)


def json_scalar(col: Column) -> Column:
    """JSON text of one value of any type (``null`` for NULL)."""
    return _strip_ends(F.to_json(F.array(col)))


def json_object(fields: Mapping[str, Column], present: Mapping[str, Column] | None = None) -> Column:
    """JSON object text holding the named fields; a field is left out where its
    ``present`` flag is false (an absent field, as opposed to a NULL value).

    Absent fields must hold NULL. Fields without a flag are always held and
    are rendered by one ``to_json`` that keeps NULLs; flagged fields by one
    that drops NULLs, followed by ``"name":null`` for flagged fields held
    with a NULL value.
    """
    present = present or {}
    always = [name for name in fields if name not in present]
    flagged = [name for name in fields if name in present]
    parts: list[Column] = []
    if always:
        whole = F.to_json(F.struct(*[fields[n].alias(n) for n in always]), {"ignoreNullFields": "false"})
        parts.append(_strip_ends(whole))
    if flagged:
        held = _strip_ends(F.to_json(F.struct(*[fields[n].alias(n) for n in flagged])))
        parts.append(F.when(held != "", held))
        parts += [F.when(present[n] & fields[n].isNull(), F.lit(f'"{n}":null')) for n in flagged]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def type_description(types: Mapping[str, str], present: Mapping[str, Column] | None = None) -> Column:
    """Text such as ``struct<a:bigint,b:string>`` naming the fields a row holds."""
    present = present or {}
    parts = [F.when(present[name], F.lit(f"{name}:{dtype}")) if name in present else F.lit(f"{name}:{dtype}")
             for name, dtype in types.items()]
    return F.concat(F.lit("struct<"), F.concat_ws(",", *parts), F.lit(">"))


def present_reasons(rules: Mapping[str, Column]) -> Column:
    """Sorted array of the names of the rules whose condition is true."""
    ordered = sorted(rules)
    flagged = [F.when(rules[name], F.lit(name)) for name in ordered]
    # split of an empty string gives [""], so an empty join needs its own case
    joined = F.concat_ws("\u0001", *flagged)
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, "\u0001"))


def normalised_text(col: Column) -> Column:
    """Trim leading and trailing white space (Unicode aware) and lower-case."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def hash_pieces(columns: Iterable[str]) -> list[Column]:
    """63 bits of a row's hash as three numbers below 2**21, whose sums stay exact over 2**42 rows.

    Two sets of rows, repeats counted, have equal sums if they are equal; if they differ, sums are equal
    with a chance of about 2**-63. NULLs are hashed as such, since Spark's hash passes over them.
    """
    columns = list(columns)
    whole = F.xxhash64(*[F.isnull(c) for c in columns], *columns)
    return [F.shiftright(whole, 21 * i).bitwiseAND(F.lit(2**21 - 1)) for i in range(3)]


def sketch_input(col: Column, dtype: T.DataType) -> Column:
    """A value the HyperLogLog sketch accepts (integer, string or binary) that is
    equal exactly when the original values are: dates as day numbers, doubles
    as text with -0.0 folded into 0.0, other types as text."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.StringType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.ShortType, T.ByteType)):
        return col.cast("int")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit(0.0)).otherwise(col).cast("string")
    return col.cast("string")


def approx_distinct(col: Column, dtype: T.DataType, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, from a mergeable HyperLogLog
    sketch that each task builds before the shuffle."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(col, dtype), lg_k))
