"""Nested records and their flattening.

``flatten`` turns struct fields into ``parent_field`` columns and explodes
arrays of structs with ``explode_outer``, so a record with an empty or NULL
list still yields one row (with NULL fields) instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten every struct and array-of-struct column until all columns are atomic."""
    while True:
        fields = df.schema.fields
        array_col = next((f.name for f in fields if isinstance(f.dataType, T.ArrayType)), None)
        if array_col is not None:
            others = [F.col(f"`{f.name}`") for f in fields if f.name != array_col]
            df = df.select(*others, F.explode_outer(F.col(f"`{array_col}`")).alias(array_col))
            continue
        struct_cols = [f for f in fields if isinstance(f.dataType, T.StructType)]
        if not struct_cols:
            return df
        out = []
        for f in fields:
            if isinstance(f.dataType, T.StructType):
                out += [F.col(f"`{f.name}`.`{sub.name}`").alias(f"{f.name}{separator}{sub.name}")
                        for sub in f.dataType.fields]
            else:
                out.append(F.col(f"`{f.name}`"))
        df = df.select(*out)


def nest_account_holders(account: DataFrame, disp: DataFrame) -> DataFrame:
    """One nested row per account row: ``account_id``, ``info`` (district_id,
    frequency) and ``holders`` (its disp rows as structs; empty if none).

    Holder lists are built per account_id with a combinable ``collect_list``
    and joined back, so duplicated account rows each get the full list.
    """
    holders = (disp.where(F.col("account_id").isNotNull())
               .groupBy("account_id")
               .agg(F.collect_list(F.struct("disp_id", "client_id", "type")).alias("holders")))
    empty = F.array().cast(holders.schema["holders"].dataType)
    return (account.join(holders, "account_id", "left")
            .select("account_id",
                    F.struct("district_id", "frequency").alias("info"),
                    F.coalesce("holders", empty).alias("holders")))
