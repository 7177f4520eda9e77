"""Connected groups in the data: households of clients sharing accounts, actors
linked through shared movies, degrees of separation between actors, and movies
entered several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.columns import normalised_text
from widen.operators.graph import connected_components, hop_distances
from widen.sources.tables import read_table, read_tables


def client_households(disp: DataFrame) -> DataFrame:
    """``(client_id, component_id, component_size)``: clients linked by holding the same account."""
    return connected_components(disp.select("client_id", "account_id"), node="client_id", group="account_id")


def actor_costar_components(movie_roles: DataFrame) -> DataFrame:
    """``(actor_id, component_id, component_size)``: actors linked by appearing in the same movie."""
    return connected_components(movie_roles.select("actor_id", "movie_id"), node="actor_id", group="movie_id")


def busiest_actor(movie_roles: DataFrame):
    """The actor with the most role rows, ties to the smallest id (a single value)."""
    top = (movie_roles.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("actor_id").asc()).limit(1).first())
    return None if top is None else top["actor_id"]


def actor_costar_distance(movie_roles: DataFrame, source=None) -> DataFrame:
    """``(actor_id, hops)``: fewest shared-movie steps from ``source`` (default the busiest actor)."""
    if source is None:
        source = busiest_actor(movie_roles)
    return hop_distances(movie_roles.select("actor_id", "movie_id"), source, node="actor_id", group="movie_id")


def duplicate_movies(movies: DataFrame, movies_directors: DataFrame, movie_roles: DataFrame) -> DataFrame:
    """``(movie_id, group_id, group_size)`` of movies entered several times under different ids.

    Two movies are the same if title (but for case and surrounding white space) and year are equal and a
    director or an actor worked on both; groups also follow chains of such pairs. Only movies that share
    title and year with another one are joined to their people, and no pairs are built.
    """
    titled = (movies.where("movie_id IS NOT NULL AND movie_year IS NOT NULL AND movie_name IS NOT NULL")
              .select("movie_id", F.struct(normalised_text(F.col("movie_name")).alias("title"), "movie_year").alias("film")))
    shared = titled.groupBy("film").agg(F.min("movie_id").alias("a"), F.max("movie_id").alias("b")).where("a != b").select("film")
    people = (movies_directors.select("movie_id", F.lit("director").alias("work"), F.col("director_id").alias("person"))
              .unionByName(movie_roles.select("movie_id", F.lit("actor").alias("work"), F.col("actor_id").alias("person"))))
    evidence = (titled.join(shared, "film").join(people.where("person IS NOT NULL"), "movie_id")
                .select("movie_id", F.struct("film", "work", "person").alias("evidence")))
    return connected_components(evidence, "movie_id", "evidence").where("component_size > 1").select(
        "movie_id", F.col("component_id").alias("group_id"), F.col("component_size").alias("group_size"))


def duplicate_movies_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_movies(*read_tables(spark, base, ("movies", "movies_directors", "movie_roles")).values())


def client_household_components_job(spark: SparkSession, base: str) -> DataFrame:
    return client_households(read_table(spark, base, "disp"))


def actor_costar_components_job(spark: SparkSession, base: str) -> DataFrame:
    return actor_costar_components(read_table(spark, base, "movie_roles"))


def actor_costar_distance_job(spark: SparkSession, base: str, source=None) -> DataFrame:
    return actor_costar_distance(read_table(spark, base, "movie_roles"), source)
