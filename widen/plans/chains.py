"""Lookup chains over the bank and movie tables.

Each step preserves every row of a new table and looks up the result so far
(see ``widen.operators.lookup``). The bank chain ends with one row per client,
the movie chain with one row per directors_genres row.

With a row log requested, every stage is checkpointed to the shared checkpoint
folder once and then feeds both the next step and the log, so logging neither
recomputes the chain nor changes its result. The log is written as its own
table: ``(stage, contents, kind)`` per row of every stage.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from widen.operators.lookup import ChainStep, lookup_chain, row_log, without_flags
from widen.plans.materialize import store_table
from widen.session import checkpoint_root
from widen.sources.tables import BANK_TABLES, MOVIE_TABLES, read_tables

BANK_CHAIN_COLUMNS = [
    "client_id", "gender", "birth_date", "district_id", "disp_id", "account_id", "type",
    *[f"A{i}" for i in range(2, 17)],
    "frequency", "date", "trans_id", "operation", "amount", "balance", "k_symbol", "bank", "account",
]

MOVIE_CHAIN_COLUMNS = [
    "director_id", "genre", "prob", "director_first_name", "director_last_name", "actor_id",
    "actor_first_name", "actor_last_name", "actor_gender", "movie_id", "role", "movie_name",
    "movie_year", "movie_rank",
]


def bank_chain_steps(t: dict[str, DataFrame]) -> tuple[DataFrame, list[ChainStep]]:
    """account is looked up by trans, the result by district, then disp, then client."""
    return t["account"], [
        ChainStep(t["trans"], "account_id", ("account_id",)),
        ChainStep(t["district"], "district_id", ("trans_id",)),
        ChainStep(t["disp"], "account_id", ("district_id",)),
        ChainStep(t["client"], "client_id", ("disp_id",)),
    ]


def movie_chain_steps(t: dict[str, DataFrame]) -> tuple[DataFrame, list[ChainStep]]:
    """movies is looked up by movies_directors, the result by movies_genres,
    movie_roles, actors, directors and finally directors_genres."""
    return t["movies"], [
        ChainStep(t["movies_directors"], "movie_id", ("movie_id",)),
        ChainStep(t["movies_genres"], "movie_id", ("director_id",)),
        ChainStep(t["movie_roles"], "movie_id", ("genre",)),
        ChainStep(t["actors"], "actor_id", ("movie_id", "role")),
        ChainStep(t["directors"], "director_id", ("actor_id",)),
        ChainStep(t["directors_genres"], "director_id", ("director_id",)),
    ]


def _spread(step: ChainStep) -> ChainStep:
    """The step with its table spread over the cluster's cores when the scan has fewer partitions, as a
    stage computed without a shuffle keeps them. Asking a plain scan for its partitions runs nothing."""
    cores = step.table.sparkSession.sparkContext.defaultParallelism
    return replace(step, table=step.table.repartition(cores)) if step.table.rdd.getNumPartitions() < cores else step


def run_chain(seed: DataFrame, steps: list[ChainStep], columns: list[str],
              log_table: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Run a chain; with ``log_table`` also store the per-stage row log there.

    Returns ``(result, log)`` where ``log`` is the stored log table or None.
    """
    if log_table is None:
        stages = lookup_chain(seed, steps)
        return without_flags(stages[-1], columns), None
    checkpoint_root(seed.sparkSession)  # makes sure the checkpoint folder is known
    stages = lookup_chain(seed, map(_spread, steps), after_step=lambda _n, frame: frame.checkpoint(eager=True))
    log = reduce(DataFrame.unionAll, [row_log(frame, n) for n, frame in enumerate(stages, start=1)])
    stored = store_table(log, log_table)
    return without_flags(stages[-1], columns), stored


def bank_lookup_chain_job(spark: SparkSession, base: str,
                          log_table: str | None = "bank_chain_row_log") -> DataFrame:
    """One row per client carrying fields looked up from disp, district, trans and account."""
    seed, steps = bank_chain_steps(read_tables(spark, base, BANK_TABLES))
    result, _ = run_chain(seed, steps, BANK_CHAIN_COLUMNS, log_table)
    return result


def chain_stage_row_log_job(spark: SparkSession, base: str,
                            log_table: str = "bank_chain_row_log") -> DataFrame:
    """Run the bank chain and return the row log it writes beside its result."""
    seed, steps = bank_chain_steps(read_tables(spark, base, BANK_TABLES))
    _, log = run_chain(seed, steps, BANK_CHAIN_COLUMNS, log_table)
    return log


def movie_lookup_chain_job(spark: SparkSession, base: str, log_table: str | None = None) -> DataFrame:
    """One row per directors_genres row with carried movie, role and actor fields."""
    seed, steps = movie_chain_steps(read_tables(spark, base, MOVIE_TABLES))
    result, _ = run_chain(seed, steps, MOVIE_CHAIN_COLUMNS, log_table)
    return result


def movie_chain_stage_row_log_job(spark: SparkSession, base: str,
                                  log_table: str = "movie_chain_row_log") -> DataFrame:
    """Run the movie chain and return the row log it writes beside its result:
    one ``(stage, contents, kind)`` row per row of each of the six stages."""
    seed, steps = movie_chain_steps(read_tables(spark, base, MOVIE_TABLES))
    _, log = run_chain(seed, steps, MOVIE_CHAIN_COLUMNS, log_table)
    return log
