"""Every model of both schemas in one run, each kept as its setting says.

A model is one SELECT statement over source tables or earlier models. The same text is stored as a table,
published as a view or put into the statements that read it, so the way a model is kept can't change its rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.plans.bank import DEFAULT_CUTOFF, DISTRICT_ATTRIBUTES, LEDGER_TRANS
from widen.plans.materialize import MODES, publish_lasting_view, quoted, store_table, unregister
from widen.plans.movies import credits_view_text
from widen.sources.tables import BANK_TABLES, CATALOG_PREFIX, MOVIE_TABLES, SCHEMAS, table_reference

#: The models built from others, with those they are built from; each table has a selection besides.
RESULTS = {"bank_ledger": BANK_TABLES, "movie_credits": MOVIE_TABLES}
SELECTIONS = BANK_TABLES + MOVIE_TABLES
DELIVERED_MODES = dict.fromkeys(SELECTIONS, "ephemeral") | dict.fromkeys(RESULTS, "table")


def ledger_text(refs: Mapping[str, str]) -> str:
    """A statement that reads the ledger's rows; the bookings join last, as in ``bank.bank_ledger``."""
    used = {"account": "account_id, district_id, frequency", "disp": "account_id, client_id, type",
            "client": "client_id, gender, birth_date",
            "trans": ", ".join(["account_id", "type AS type_trans", *(c for c in LEDGER_TRANS if c != "type_trans")])}
    side = {table: f"(SELECT {columns} FROM {refs[table]})" for table, columns in used.items()} | {"district": refs["district"]}
    links = [("district", "district_id"), ("disp", "account_id"), ("client", "client_id"), ("trans", "account_id")]
    joins = " ".join(f"JOIN {side[table]} USING ({key})" for table, key in links)
    columns = [*LEDGER_TRANS, "frequency", "district_id", *DISTRICT_ATTRIBUTES, "type", "gender", "birth_date", "client_id"]
    return f"SELECT {', '.join(columns)} FROM {side['account']} {joins}"


def selection_text(base: str, table: str, cutoff: str) -> str:
    """A statement that reads one source table whole, or the recent part of the bookings."""
    recent = f" WHERE date >= DATE '{cutoff}'" if table == "trans" else ""
    return f"SELECT {', '.join(SCHEMAS[table].names)} FROM {table_reference(base, table)}{recent}"


def keep(spark: SparkSession, name: str, text: str, mode: str) -> str:
    """Keep a model by ``mode``; returns how later statements refer to it."""
    if mode == "table":
        store_table(spark.sql(text), name)
    elif mode == "view":
        publish_lasting_view(spark, name, text)
    else:
        unregister(spark, name)  # an earlier run may have kept it, and its rows would grow old unnoticed
        return f"({text})"
    return quoted(name)


def build_models(spark: SparkSession, base: str, database: str = "models", default_mode: str = "view",
                 modes: Mapping[str, str] | None = None, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build all models into ``database``; returns one row per model: how it is kept, what it is built from
    and how many rows it has.

    A model's own mode in ``modes`` wins over ``default_mode``. Views last as long as the catalog and follow
    what they are built from: the source tables, or the last run where that is a stored table. A column that
    a source table lacks is an error.
    """
    modes = dict(modes or {})
    unknown = sorted(set(modes) - set(DELIVERED_MODES)) + sorted({default_mode, *modes.values()} - set(MODES))
    if unknown:
        raise ValueError(f"no such models or modes: {', '.join(unknown)}")
    if base == f"{CATALOG_PREFIX}{database}":
        raise ValueError(f"the models would replace the source tables in {database}; choose another database")
    mode = {name: modes.get(name, default_mode) for name in DELIVERED_MODES}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    refs: dict[str, str] = {}
    for table in SELECTIONS:
        refs[table] = keep(spark, f"{database}.{table}", selection_text(base, table, cutoff), mode[table])
    for name, text in (("bank_ledger", ledger_text), ("movie_credits", credits_view_text)):
        refs[name] = keep(spark, f"{database}.{name}", text(refs), mode[name])
    counts = [spark.sql(f"SELECT count(*) AS n_rows FROM {ref}").select(
        F.lit(name).alias("model"), F.lit(mode[name]).alias("mode"),
        F.array(*map(F.lit, sorted(RESULTS.get(name, ())))).cast("array<string>").alias("built_from"), "n_rows")
        for name, ref in refs.items()]
    return reduce(DataFrame.unionByName, counts)


def build_models_job(spark: SparkSession, base: str) -> DataFrame:
    """The two wide tables stored, and the selections they are built from not kept."""
    return build_models(spark, base, modes=DELIVERED_MODES)
