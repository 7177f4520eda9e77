"""Movie jobs: the flat credits table and the per-movie and per-person views of it.

Tables: ``movies``, ``actors``, ``directors``, the link tables
``movies_directors``, ``movies_genres`` and ``movie_roles`` (the largest, skewed
towards popular movies and one catch-all actor), and ``directors_genres``.

The credits table is a product per movie of its director links, genres and
roles. It is built as (movie x director links x genres), a small per-movie
header, joined to (roles x actors). Unless the actors are few enough to
broadcast, the big role table is shuffled by actor and then by movie; adaptive
execution splits the partitions of hot movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widen.functions.columns import approx_distinct, normalised_text
from widen.operators.lookup import cogroup_by_key
from widen.plans.materialize import publish_view, store_table
from widen.sources.tables import MOVIE_TABLES, read_table, read_tables, table_reference

CREDITS_COLUMNS = ["movie_id", "movie_name", "movie_year", "movie_rank", "genre", "role",
                   "director_id", "actor_id", "actor_first_name", "actor_last_name", "actor_gender"]



def movie_credits(movies: DataFrame, movies_directors: DataFrame, movies_genres: DataFrame,
                  movie_roles: DataFrame, directors: DataFrame, actors: DataFrame) -> DataFrame:
    """One row per movie x director link x genre x role, with movie and actor details."""
    links = movies_directors.select("movie_id", "director_id").join(
        directors.select("director_id"), "director_id")
    header = (movies.select("movie_id", "movie_name", "movie_year", "movie_rank")
              .join(links, "movie_id")
              .join(movies_genres.select("movie_id", "genre"), "movie_id"))
    cast = movie_roles.select("actor_id", "movie_id", "role").join(
        actors.select("actor_id", "actor_first_name", "actor_last_name", "actor_gender"), "actor_id")
    return header.join(cast, "movie_id").select(*CREDITS_COLUMNS)


def credits_view_text(refs: dict[str, str]) -> str:
    """A statement that reads the credits rows from the given table references."""
    links = [("actors", "actor_id"), ("movies", "movie_id"), ("movies_genres", "movie_id"),
             ("movies_directors", "movie_id"), ("directors", "director_id")]
    joins = " ".join(f"JOIN {refs[table]} USING ({key})" for table, key in links)
    return f"SELECT {', '.join(CREDITS_COLUMNS)} FROM {refs['movie_roles']} {joins}"


def publish_credits_view(spark: SparkSession, base: str, name: str = "movie_credits_view") -> DataFrame:
    """Publish the credits query as view ``name``; it stores no rows and
    re-reads the base tables every time it is queried."""
    for table in MOVIE_TABLES:  # fail now, not at first read, if a table is missing
        read_table(spark, base, table)
    return publish_view(spark, name, credits_view_text({n: table_reference(base, n) for n in MOVIE_TABLES}))


def movie_fanout_counts(movies: DataFrame, movies_directors: DataFrame, movies_genres: DataFrame,
                        movie_roles: DataFrame, directors: DataFrame, actors: DataFrame) -> DataFrame:
    """Per movie: matching director links, genres, matching roles and their product."""
    def per_movie(links: DataFrame, key: str | None, parent: DataFrame | None, name: str) -> DataFrame:
        if parent is not None:
            parent_counts = parent.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
            links = links.join(parent_counts, key)
            weight = F.col("_k")
        else:
            weight = F.lit(1)
        return links.groupBy("movie_id").agg(F.sum(weight).cast("bigint").alias(name))

    d = per_movie(movies_directors.select("movie_id", "director_id"), "director_id", directors, "n_directors")
    g = per_movie(movies_genres.select("movie_id"), None, None, "n_genres")
    r = per_movie(movie_roles.select("movie_id", "actor_id"), "actor_id", actors, "n_roles")
    out = movies.select("movie_id").join(d, "movie_id", "left").join(g, "movie_id", "left").join(r, "movie_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_directors", "n_genres", "n_roles")]
    out = out.select("movie_id", *counts)
    return out.withColumn("credit_rows", F.col("n_directors") * F.col("n_genres") * F.col("n_roles"))


def movie_nested_credits(movies: DataFrame, movies_directors: DataFrame, movies_genres: DataFrame,
                         movie_roles: DataFrame, directors: DataFrame, actors: DataFrame) -> DataFrame:
    """One row per movie with its directors, genres and cast as sorted lists."""
    d = (movies_directors.join(directors.select("director_id").distinct(), "director_id", "left_semi")
         .groupBy("movie_id").agg(F.sort_array(F.collect_set("director_id")).alias("director_ids")))
    g = (movies_genres.where(F.col("genre").isNotNull())
         .groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres")))
    r = (movie_roles.join(actors.select("actor_id").distinct(), "actor_id", "left_semi")
         .groupBy("movie_id").agg(F.sort_array(F.collect_set("actor_id")).alias("actor_ids"),
                                  F.count(F.lit(1)).alias("n_roles")))
    out = (movies.select("movie_id", "movie_name", "movie_year", "movie_rank")
           .join(d, "movie_id", "left").join(g, "movie_id", "left").join(r, "movie_id", "left"))

    def empty(col: str) -> F.Column:
        return F.coalesce(F.col(col), F.array().cast(out.schema[col].dataType)).alias(col)

    return out.select("movie_id", "movie_name", "movie_year", "movie_rank", empty("director_ids"),
                      empty("genres"), empty("actor_ids"),
                      F.coalesce("n_roles", F.lit(0)).cast("bigint").alias("n_roles"))


def credits_per_actor(actors: DataFrame, movie_roles: DataFrame, movies: DataFrame) -> DataFrame:
    """Roles, distinct existing movies and release-year span per actor."""
    roles = movie_roles.where(F.col("actor_id").isNotNull())
    n_roles = roles.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n_roles"))
    films = (roles.select("actor_id", "movie_id").distinct()
             .join(movies.select("movie_id", "movie_year"), "movie_id")
             .groupBy("actor_id")
             .agg(F.count_distinct("movie_id").alias("n_movies"),
                  F.min("movie_year").alias("first_year"), F.max("movie_year").alias("last_year")))
    out = actors.select("actor_id").join(n_roles, "actor_id", "left").join(films, "actor_id", "left")
    return out.select("actor_id",
                      F.coalesce("n_roles", F.lit(0)).cast("bigint").alias("n_roles"),
                      F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
                      "first_year", "last_year")


def director_top_genre(directors_genres: DataFrame) -> DataFrame:
    """Each director's genre with the highest share; ties to the smallest text."""
    best = F.min(F.struct((-F.col("prob")).alias("neg"), F.col("genre").alias("genre")))
    agg = (directors_genres.groupBy("director_id")
           .agg(best.alias("b"), F.count_distinct("genre").alias("n_genres")))
    return agg.select("director_id", F.col("b.genre").alias("genre"),
                      (-F.col("b.neg")).alias("prob"), "n_genres")


def derive_director_genre_shares(movies_directors: DataFrame, movies_genres: DataFrame) -> DataFrame:
    """Share of each director's genre-labelled movies that carry each genre."""
    md = (movies_directors.where(F.col("director_id").isNotNull() & F.col("movie_id").isNotNull())
          .select("director_id", "movie_id").distinct())
    mg = (movies_genres.where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull())
          .select("movie_id", "genre").distinct())
    dmg = md.join(mg, "movie_id")
    labelled = (dmg.select("director_id", "movie_id").distinct()
                .groupBy("director_id").agg(F.count(F.lit(1)).alias("n_labelled")))
    per = dmg.groupBy("director_id", "genre").agg(F.count(F.lit(1)).alias("n_movies"))
    return (per.join(labelled, "director_id")
            .select("director_id", "genre", "n_movies",
                    (F.col("n_movies") / F.col("n_labelled")).alias("prob")))


def genre_spelling_variants(movies_genres: DataFrame, directors_genres: DataFrame) -> DataFrame:
    """Genres written several ways that differ only in case or surrounding space."""
    texts = (movies_genres.select("genre").unionAll(directors_genres.select("genre"))
             .where(F.col("genre").isNotNull()))
    spellings = texts.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    grouped = (spellings.groupBy(normalised_text(F.col("genre")).alias("genre_key"))
               .agg(F.sort_array(F.collect_list("genre")).alias("spellings"),
                    F.sum("n").alias("n_rows")))
    return grouped.where(F.size("spellings") >= 2).select("genre_key", "spellings", "n_rows")


def cogroup_movie_links(movies: DataFrame, movies_directors: DataFrame, movies_genres: DataFrame,
                        movie_roles: DataFrame) -> DataFrame:
    """One row per movie_id in any of the four tables, with each table's rows as a list."""
    return cogroup_by_key({
        "movie_rows": (movies, "movie_id"),
        "director_rows": (movies_directors, "movie_id"),
        "genre_rows": (movies_genres, "movie_id"),
        "role_rows": (movie_roles, "movie_id"),
    }, key_name="movie_id")


def approx_actor_reach_by_genre(movies_genres: DataFrame, movie_roles: DataFrame) -> DataFrame:
    """Estimated distinct actors credited in movies of each genre.

    Each task merges actor ids into one HyperLogLog sketch per genre before
    the shuffle, so the exchange carries sketches, not (genre, actor) pairs. Sketches ignore repeats.
    """
    genres = movies_genres.select("genre").distinct()
    pairs = movies_genres.select("movie_id", "genre").join(
        movie_roles.where(F.col("actor_id").isNotNull()).select("movie_id", "actor_id"), "movie_id")
    reach = pairs.groupBy("genre").agg(approx_distinct(F.col("actor_id"), T.LongType()).alias("n"))
    return genres.join(reach, genres["genre"].eqNullSafe(reach["genre"]), "left").select(
        genres["genre"], F.coalesce(reach["n"], F.lit(0)).cast("double").alias("n_actors"))


def director_actor_collaborations(movies: DataFrame, movies_directors: DataFrame, movie_roles: DataFrame,
                                  directors: DataFrame, actors: DataFrame) -> DataFrame:
    """For every director and actor who share a movie: how many they share, what part of the director's
    movies that is, and over which years.

    Links are made distinct first, so pairs are counted once a movie and combined before the shuffle; an
    actor in very many movies is spread over their directors.
    """
    years = movies.groupBy("movie_id").agg(F.min("movie_year").alias("first"), F.max("movie_year").alias("last"))
    directed = (movies_directors.join(directors.select("director_id"), "director_id", "left_semi")
                .select("director_id", "movie_id").distinct().join(years, "movie_id"))
    played = (movie_roles.join(actors.select("actor_id"), "actor_id", "left_semi").select("actor_id", "movie_id").distinct())
    totals = directed.groupBy("director_id").agg(F.count("*").alias("n_directed"))
    shared = directed.join(played, "movie_id").groupBy("director_id", "actor_id").agg(
        F.count("*").alias("n_movies"), F.min("first").alias("first_year"), F.max("last").alias("last_year"))
    return shared.join(totals, "director_id").select(
        "director_id", "actor_id", "n_movies", (F.col("n_movies") / F.col("n_directed")).alias("director_share"),
        "first_year", "last_year")


# ---------------------------------------------------------------------------
# Jobs over a base location.

def _movies(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, base, MOVIE_TABLES)


def _credit_inputs(t: dict[str, DataFrame]) -> tuple[DataFrame, ...]:
    return (t["movies"], t["movies_directors"], t["movies_genres"], t["movie_roles"],
            t["directors"], t["actors"])


def movie_credits_job(spark: SparkSession, base: str, table_name: str = "movie_credits") -> DataFrame:
    """Build the credits table and store it, replacing its previous contents."""
    t = _movies(spark, base)
    return store_table(movie_credits(*_credit_inputs(t)), table_name)


def movie_credits_adhoc_job(spark: SparkSession, base: str) -> DataFrame:
    """The same rows as ``movie_credits``, not stored."""
    return movie_credits(*_credit_inputs(_movies(spark, base)))


def movie_credits_view_job(spark: SparkSession, base: str) -> DataFrame:
    return publish_credits_view(spark, base)


def movie_fanout_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return movie_fanout_counts(*_credit_inputs(_movies(spark, base)))


def movie_nested_credits_job(spark: SparkSession, base: str,
                             table_name: str = "movie_nested_credits") -> DataFrame:
    return store_table(movie_nested_credits(*_credit_inputs(_movies(spark, base))), table_name)


def credits_per_actor_job(spark: SparkSession, base: str) -> DataFrame:
    t = _movies(spark, base)
    return credits_per_actor(t["actors"], t["movie_roles"], t["movies"])


def director_top_genre_job(spark: SparkSession, base: str) -> DataFrame:
    return director_top_genre(read_table(spark, base, "directors_genres"))


def derive_director_genre_shares_job(spark: SparkSession, base: str) -> DataFrame:
    t = _movies(spark, base)
    return derive_director_genre_shares(t["movies_directors"], t["movies_genres"])


def genre_spelling_variants_job(spark: SparkSession, base: str) -> DataFrame:
    t = _movies(spark, base)
    return genre_spelling_variants(t["movies_genres"], t["directors_genres"])


def cogroup_movie_links_job(spark: SparkSession, base: str) -> DataFrame:
    t = _movies(spark, base)
    return cogroup_movie_links(t["movies"], t["movies_directors"], t["movies_genres"], t["movie_roles"])


def approx_actor_reach_by_genre_job(spark: SparkSession, base: str) -> DataFrame:
    t = _movies(spark, base)
    return approx_actor_reach_by_genre(t["movies_genres"], t["movie_roles"])


def director_actor_collaborations_job(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ("movies", "movies_directors", "movie_roles", "directors", "actors"))
    return director_actor_collaborations(t["movies"], t["movies_directors"], t["movie_roles"], t["directors"], t["actors"])
