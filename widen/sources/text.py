"""Tables delivered as text: CSV with a header line, or one JSON object per line.

Every value is read as text first and then converted to the declared type, so a record that doesn't
fit is set aside with the names of its bad columns instead of becoming NULL or stopping the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.columns import present_reasons
from widen.plans.materialize import store_table
from widen.sources.tables import SCHEMAS

#: Quotes are doubled inside quoted text and backslashes are plain characters; an empty field is NULL and
#: "" is empty text.
CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_CSV = CSV | {"nullValue": "", "emptyValue": '""'}
#: The parser hands out `nullValue` for empty fields, so it must be a text that no field holds.
READ_CSV = CSV | {"nullValue": "\0NULL\0", "emptyValue": "", "multiLine": "true"}
CORRUPT = "_corrupt_record"


def breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a record of a CSV delivery may go on in the next line.

    If every line has an even number of quotes, each ends outside of quotes. Carriage returns count as breaks,
    since they can be part of a value or of a line's end.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | F.contains(line, F.lit("\r"))
    return bool(spark.read.option("lineSep", "\n").text(path).agg(F.max(broken)).first()[0])


def read_text(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The delivery with all columns as text, in the order in which it has them.

    Large CSV files are read by many tasks, unless values hold line breaks: then one task reads each file.
    """
    if kind == "csv":
        return spark.read.options(**READ_CSV).option("multiLine", breaks_lines(spark, path)).csv(path)
    if kind == "json":
        return spark.read.option("primitivesAsString", "true").option("columnNameOfCorruptRecord", CORRUPT).json(path)
    raise ValueError(f"unknown kind of text {kind!r}; expected 'csv' or 'json'")


def typed_records(delivery: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(records with the declared columns and types of table ``name``, records that don't fit).

    The latter keep their text and have the names of the columns that don't fit in ``reasons``. The order of
    the delivery's columns is free and further columns are ignored; a missing one is an error.
    """
    schema = SCHEMAS[name]
    missing = [c for c in schema.names if c not in delivery.columns]
    if missing:
        raise ValueError(f"the delivery of {name} lacks the columns {', '.join(missing)}")
    value = {f.name: F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})") for f in schema}
    rules = {c: F.isnotnull(c) & F.isnull(v) for c, v in value.items()}
    if CORRUPT in delivery.columns:
        rules[CORRUPT] = F.isnotnull(CORRUPT)
    checked = delivery.withColumn("reasons", present_reasons(rules))
    good = checked.where(F.size("reasons") == 0).select(*(v.alias(c) for c, v in value.items()))
    return good, checked.where(F.size("reasons") > 0).select(*schema.names, "reasons")


def import_text(spark: SparkSession, path: str, name: str, kind: str = "csv", table_name: str | None = None) -> DataFrame:
    """Load a delivery of table ``name`` into ``table_name`` (by default ``<name>_imported``); what doesn't fit
    goes to ``<table_name>_rejected``."""
    good, bad = typed_records(read_text(spark, path, kind), name)
    target = table_name or f"{name}_imported"
    store_table(bad, f"{target}_rejected")
    return store_table(good, target)
