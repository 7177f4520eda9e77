"""Data-quality jobs: remove resends, find conflicting ids, quarantine broken rows.

Quarantine jobs write the rejected rows (with the names of the rules they
break) to their own table and return them. The rows that pass go on
unchanged: for transactions to a second table, for the link checks as lazy
frames (``bank_rows_passing_links``, ``movie_rows_passing_links``) that
downstream jobs read in place of the raw tables. Every input row lands in
exactly one of the two sides.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from widen.operators.quality import conflicting_versions, distinct_rows, mark_orphans, split_by_reasons, with_reasons
from widen.plans.materialize import store_table
from widen.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

TRANS_RULES = ("null_account_id", "unknown_account", "null_date", "null_amount")


def check_trans(trans: DataFrame, account: DataFrame) -> DataFrame:
    """Transactions with a ``reasons`` array naming the rules each one breaks."""
    marked = mark_orphans(trans, "account_id", account, "account_id", "_orphan")
    rules = {
        "null_account_id": F.col("account_id").isNull(),
        "unknown_account": F.col("account_id").isNotNull() & F.col("_orphan"),
        "null_date": F.col("date").isNull(),
        "null_amount": F.col("amount").isNull(),
    }
    return with_reasons(marked, rules).drop("_orphan")


def validate_trans(trans: DataFrame, account: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean transactions, quarantine (trans_id, reasons))``."""
    clean, bad = split_by_reasons(check_trans(trans, account))
    return clean, bad.select("trans_id", "reasons")


def rule_counts_observation() -> tuple[Observation, list]:
    """An observation counting rows per broken rule while the quarantine is written."""
    obs = Observation("trans_rules")
    metrics = [F.sum(F.array_contains("reasons", r).cast("int")).alias(r) for r in TRANS_RULES]
    return obs, metrics


def bank_link_orphans(account: DataFrame, district: DataFrame, disp: DataFrame,
                      client: DataFrame) -> DataFrame:
    """``(source, row_id, ref_id, reason)`` for every bank row naming a missing parent."""
    checks = [
        ("disp", disp, "disp_id", "account_id", account, "account_id", "unknown_account"),
        ("disp", disp, "disp_id", "client_id", client, "client_id", "unknown_client"),
        ("account", account, "account_id", "district_id", district, "district_id", "unknown_district"),
        ("client", client, "client_id", "district_id", district, "district_id", "unknown_district"),
    ]
    parts = []
    for source, child, row_id, col, parent, pkey, reason in checks:
        marked = mark_orphans(child.select(row_id, col), col, parent, pkey, "_orphan")
        parts.append(marked.where("_orphan").select(
            F.lit(source).alias("source"), F.col(row_id).alias("row_id"),
            F.col(col).alias("ref_id"), F.lit(reason).alias("reason")))
    return reduce(DataFrame.unionAll, parts)


def rows_with_known_links(table: DataFrame, links: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """The rows of ``table`` passing every link check, unchanged: for each
    ``(column, parent, parent_key)`` the value is non-NULL and names a parent row.
    Each check is a semi-join against the parent's distinct keys."""
    for column, parent, parent_key in links:
        keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk")).distinct()
        table = table.join(keys, table[column] == keys["_pk"], "left_semi")
    return table


def bank_rows_passing_links(account: DataFrame, district: DataFrame, disp: DataFrame,
                            client: DataFrame) -> dict[str, DataFrame]:
    """The disp, account and client rows that break no bank link check."""
    return {
        "disp": rows_with_known_links(disp, [("account_id", account, "account_id"),
                                             ("client_id", client, "client_id")]),
        "account": rows_with_known_links(account, [("district_id", district, "district_id")]),
        "client": rows_with_known_links(client, [("district_id", district, "district_id")]),
    }


def movie_rows_passing_links(movies: DataFrame, directors: DataFrame, actors: DataFrame,
                             movies_directors: DataFrame, movies_genres: DataFrame,
                             movie_roles: DataFrame, directors_genres: DataFrame) -> dict[str, DataFrame]:
    """The link-table rows that break no movie link check."""
    return {
        "movies_directors": rows_with_known_links(movies_directors, [("movie_id", movies, "movie_id"),
                                                                     ("director_id", directors, "director_id")]),
        "movies_genres": rows_with_known_links(movies_genres, [("movie_id", movies, "movie_id")]),
        "movie_roles": rows_with_known_links(movie_roles, [("movie_id", movies, "movie_id"),
                                                           ("actor_id", actors, "actor_id")]),
        "directors_genres": rows_with_known_links(directors_genres, [("director_id", directors, "director_id")]),
    }


def movie_link_orphans(movies: DataFrame, directors: DataFrame, actors: DataFrame,
                       movies_directors: DataFrame, movies_genres: DataFrame,
                       movie_roles: DataFrame, directors_genres: DataFrame) -> DataFrame:
    """``(source, movie_id, ref_id, reason)`` for every link row naming a missing movie,
    director or actor."""
    parents = {"movie_id": (movies, "unknown_movie"), "director_id": (directors, "unknown_director"),
               "actor_id": (actors, "unknown_actor")}
    links = {"movies_directors": (movies_directors, "director_id"),
             "movies_genres": (movies_genres, None),
             "movie_roles": (movie_roles, "actor_id"),
             "directors_genres": (directors_genres, "director_id")}
    parts = []
    for source, (table, ref) in links.items():
        movie_col = F.col("movie_id") if "movie_id" in table.columns else F.lit(None).cast("bigint")
        ref_col = F.col(ref) if ref else F.lit(None).cast("bigint")
        for col, (parent, reason) in parents.items():
            if col not in table.columns:
                continue
            marked = mark_orphans(table, col, parent, col, "_orphan")
            parts.append(marked.where("_orphan").select(
                F.lit(source).alias("source"), movie_col.alias("movie_id"),
                ref_col.alias("ref_id"), F.lit(reason).alias("reason")))
    return reduce(DataFrame.unionAll, parts)


# ---------------------------------------------------------------------------
# Jobs over a base location.

def dedup_trans_job(spark: SparkSession, base: str, table_name: str = "trans_dedup") -> DataFrame:
    return store_table(distinct_rows(read_table(spark, base, "trans")), table_name)


def dedup_account_job(spark: SparkSession, base: str, table_name: str = "account_dedup") -> DataFrame:
    return store_table(distinct_rows(read_table(spark, base, "account")), table_name)


def dedup_movie_roles_job(spark: SparkSession, base: str, table_name: str = "movie_roles_dedup") -> DataFrame:
    return store_table(distinct_rows(read_table(spark, base, "movie_roles")), table_name)


def trans_conflicting_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return conflicting_versions(read_table(spark, base, "trans"), "trans_id")


def validate_trans_tables(spark: SparkSession, base: str, clean_table: str = "trans_clean",
                          quarantine_table: str = "trans_quarantine") -> tuple[DataFrame, DataFrame, dict]:
    """Write clean and quarantined transactions to their own tables.

    Returns both stored tables and the number of rows breaking each rule,
    counted by an observation while the quarantine is written (no extra pass).
    Each output re-reads the transactions rather than caching them: a pruned
    columnar scan is cheaper than spilling the whole table.
    """
    t = read_tables(spark, base, ("trans", "account"))
    clean, bad = split_by_reasons(check_trans(t["trans"], t["account"]))
    stored_clean = store_table(clean, clean_table)
    obs, metrics = rule_counts_observation()
    stored_bad = store_table(bad.select("trans_id", "reasons").observe(obs, *metrics), quarantine_table)
    counts = {rule: int(obs.get.get(rule) or 0) for rule in TRANS_RULES}
    log.info("transactions quarantined per rule: %s", counts)
    return stored_clean, stored_bad, counts


def validate_trans_job(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine of ``validate_trans_tables``: ``(trans_id, reasons)``."""
    return validate_trans_tables(spark, base)[1]


def store_checked_links(passing: dict[str, DataFrame], orphans: DataFrame, quarantine_table: str) -> DataFrame:
    """Store each table's passing rows as ``<table>_linked`` and the broken links; returns the latter."""
    for name, rows in passing.items():
        store_table(rows, f"{name}_linked")
    return store_table(orphans, quarantine_table)


def validate_bank_links_job(spark: SparkSession, base: str,
                            quarantine_table: str = "bank_link_quarantine") -> DataFrame:
    """Pass rows on whose links all lead somewhere; return the quarantine of the others."""
    sides = list(read_tables(spark, base, ("account", "district", "disp", "client")).values())
    return store_checked_links(bank_rows_passing_links(*sides), bank_link_orphans(*sides), quarantine_table)


def validate_movie_links_job(spark: SparkSession, base: str,
                             quarantine_table: str = "movie_link_quarantine") -> DataFrame:
    """Pass link rows on that name known movies, directors and actors; return the quarantine of the others."""
    sides = list(read_tables(spark, base, ("movies", "directors", "actors", "movies_directors",
                                           "movies_genres", "movie_roles", "directors_genres")).values())
    return store_checked_links(movie_rows_passing_links(*sides), movie_link_orphans(*sides), quarantine_table)
