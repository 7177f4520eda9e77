"""The twelve source tables: declared schemas and readers.

A table is addressed by a *base* location plus its name. The base is either a
folder holding ``<name>.parquet`` (a file or a folder of part files) or a
catalog database written as ``catalog:<database>``. Tables are read with their
declared schema, so no footer inference runs over thousands of files and a
changed column type fails loudly instead of flowing downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BANK_TABLES = ("trans", "account", "district", "disp", "client")
MOVIE_TABLES = ("movies", "actors", "directors", "directors_genres",
                "movies_directors", "movies_genres", "movie_roles")

_L, _I, _D, _S, _DT = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared column names and types of the bank and movie tables, in table order.
SCHEMAS: dict[str, T.StructType] = {
    "trans": _schema(("trans_id", _L), ("account_id", _L), ("date", _DT), ("type", _S),
                     ("operation", _S), ("amount", _D), ("balance", _D), ("k_symbol", _S),
                     ("bank", _S), ("account", _L)),
    "account": _schema(("account_id", _L), ("district_id", _L), ("frequency", _S), ("date", _DT)),
    "district": _schema(("district_id", _L), ("A2", _S), ("A3", _S), ("A4", _L), ("A5", _L),
                        ("A6", _L), ("A7", _L), ("A8", _L), ("A9", _L), ("A10", _D), ("A11", _L),
                        ("A12", _D), ("A13", _D), ("A14", _L), ("A15", _L), ("A16", _L)),
    "disp": _schema(("disp_id", _L), ("client_id", _L), ("account_id", _L), ("type", _S)),
    "client": _schema(("client_id", _L), ("gender", _S), ("birth_date", _DT), ("district_id", _L)),
    "movies": _schema(("movie_id", _L), ("movie_name", _S), ("movie_year", _I), ("movie_rank", _D)),
    "actors": _schema(("actor_id", _L), ("actor_first_name", _S), ("actor_last_name", _S),
                      ("actor_gender", _S)),
    "directors": _schema(("director_id", _L), ("director_first_name", _S),
                         ("director_last_name", _S)),
    "directors_genres": _schema(("director_id", _L), ("genre", _S), ("prob", _D)),
    "movies_directors": _schema(("director_id", _L), ("movie_id", _L)),
    "movies_genres": _schema(("movie_id", _L), ("genre", _S)),
    "movie_roles": _schema(("actor_id", _L), ("movie_id", _L), ("role", _S)),
}

CATALOG_PREFIX = "catalog:"


def table_location(base: str, name: str) -> str:
    """Location of table ``name`` under a folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def table_reference(base: str, name: str) -> str:
    """Table ``name`` of ``base`` as SQL text names it."""
    if base.startswith(CATALOG_PREFIX):
        database = base[len(CATALOG_PREFIX):]
        return f"`{database}`.`{name}`" if database else f"`{name}`"
    return f"parquet.`{table_location(base, name)}`"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one table whole, with its declared schema when it has one.

    A missing table raises ``AnalysisException`` here, never an empty result.
    ``columns`` selects a subset, which Spark prunes at the Parquet scan.
    """
    if base.startswith(CATALOG_PREFIX):
        database = base[len(CATALOG_PREFIX):]
        df = spark.table(f"{database}.{name}" if database else name)
    else:
        reader = spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        df = reader.parquet(table_location(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


# ``scan_table`` is the name a pipeline author looks for.
scan_table = read_table


def read_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {name: read_table(spark, base, name) for name in names}
