"""Whole deliveries of the source tables, in whatever format they come."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.sources.tables import CATALOG_PREFIX, SCHEMAS, read_table


@dataclass(frozen=True)
class Delivery:
    """Tables at ``<base>/<table>.<kind>``, or ``catalog:<database>``; ``kind`` is any format that Spark reads from
    files, and ``options`` are that format's."""

    base: str
    kind: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def read_delivered(spark: SparkSession, delivery: Delivery, name: str) -> DataFrame:
    """Table ``name`` with its declared columns and types.

    A missing table or column is an error, and so is a value that doesn't fit its type. The order of the
    delivered columns is free, and further columns are ignored.
    """
    if delivery.base.startswith(CATALOG_PREFIX):
        found = read_table(spark, delivery.base, name)
    else:
        location = f"{delivery.base.rstrip('/')}/{name}.{delivery.kind}"
        found = spark.read.format(delivery.kind).options(**delivery.options).load(location)
    missing = [c for c in SCHEMAS[name].names if c not in found.columns]
    if missing:
        raise ValueError(f"the delivery of {name} lacks the columns {', '.join(missing)}")
    return found.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]))
