"""Reports over the wide tables: monthly account statements, counterparty bank
flows and credits per genre and decade.

Each is computed from pre-aggregated inputs rather than from the wide table
itself: transactions are reduced per account and month, and the credits
product is counted from per-movie factors, so no report materialises a
many-to-many product it only needs to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.sources.tables import read_table, read_tables


def account_monthly_balance(trans: DataFrame) -> DataFrame:
    """Per account and calendar month: bookings, summed amount and the closing
    balance (after the month's latest booking by date, trans_id, balance)."""
    dated = trans.where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
    return (dated.groupBy("account_id", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_trans"), F.sum("amount").alias("total_amount"),
                 F.max(F.struct("date", "trans_id", "balance")).alias("last"))
            .select("account_id", "month", "n_trans", "total_amount",
                    F.col("last.balance").alias("closing_balance")))


def counterparty_bank_flows(trans: DataFrame) -> DataFrame:
    """Per counterparty bank and month: transfers, summed amount and distinct accounts."""
    transfers = trans.where(F.col("bank").isNotNull() & F.col("date").isNotNull())
    return (transfers.groupBy("bank", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_transfers"), F.sum("amount").alias("total_amount"),
                 F.count_distinct("account_id").alias("n_accounts")))


def genre_decade_credits(movies: DataFrame, movies_directors: DataFrame, movies_genres: DataFrame,
                         movie_roles: DataFrame, directors: DataFrame, actors: DataFrame) -> DataFrame:
    """Per genre and release decade: credits rows, movies and distinct actors of
    the flat credits table, counted without building it.

    A movie's credits rows for one genre row are (matching director links) x
    (matching role rows); movies lacking either contribute nothing. Movies
    without a release year fall in a NULL decade.
    """
    dir_counts = directors.groupBy("director_id").agg(F.count(F.lit(1)).alias("k"))
    nd = (movies_directors.join(dir_counts, "director_id").groupBy("movie_id")
          .agg(F.sum("k").alias("nd")))
    actor_counts = actors.groupBy("actor_id").agg(F.count(F.lit(1)).alias("k"))
    matched_roles = movie_roles.select("movie_id", "actor_id").join(actor_counts, "actor_id")
    nr = matched_roles.groupBy("movie_id").agg(F.sum("k").alias("nr"))
    decade = (F.floor(F.col("movie_year") / 10) * 10).cast("int").alias("decade")
    per_movie = (movies.select("movie_id", decade).join(nd, "movie_id").join(nr, "movie_id"))
    genre_rows = movies_genres.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("ng"))
    counted = (per_movie.join(genre_rows, "movie_id")
               .groupBy("genre", "decade")
               .agg(F.sum(F.col("ng") * F.col("nd") * F.col("nr")).cast("bigint").alias("n_credits"),
                    F.count_distinct("movie_id").alias("n_movies")))
    actors_per = (per_movie.select("movie_id", "decade").join(genre_rows.select("movie_id", "genre"), "movie_id")
                  .join(matched_roles.select("movie_id", "actor_id").distinct(), "movie_id")
                  .groupBy("genre", "decade").agg(F.count_distinct("actor_id").alias("n_actors")))
    return counted.join(actors_per, [counted["genre"].eqNullSafe(actors_per["genre"]),
                                     counted["decade"].eqNullSafe(actors_per["decade"])]).select(
        counted["genre"], counted["decade"], "n_credits", "n_movies", "n_actors")


def account_monthly_balance_job(spark: SparkSession, base: str) -> DataFrame:
    return account_monthly_balance(read_table(spark, base, "trans"))


def counterparty_bank_flows_job(spark: SparkSession, base: str) -> DataFrame:
    return counterparty_bank_flows(read_table(spark, base, "trans"))


def genre_decade_credits_job(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ("movies", "movies_directors", "movies_genres", "movie_roles",
                                  "directors", "actors"))
    return genre_decade_credits(t["movies"], t["movies_directors"], t["movies_genres"], t["movie_roles"],
                                t["directors"], t["actors"])
