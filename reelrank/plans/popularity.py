"""Popularity of catalog movies, and lists for requests the factor model cannot serve.

A request whose user has no ratings gets 'User not found' from the factor
model.  The popularity ranking gives those requests a list anyway: the most
rated catalog movies by current ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ordering import with_position
from reelrank.plans.common import current, requests_n, table, valid

DEFAULT_RESULTS = 10


def popularity(movies: DataFrame, current_ratings: DataFrame) -> DataFrame:
    """(movie_id, title, n_ratings, mean_rating, popularity_rank) for every catalog movie.

    Ranked by number of current ratings descending, then movie_id; movies
    nobody rated rank last with a null mean.
    """
    stats = current_ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                    F.avg("rating").alias("mean_rating"))
    rows = (movies.select("movie_id", "title").join(stats, on="movie_id", how="left")
            .withColumn("n_ratings", F.coalesce("n_ratings", F.lit(0)).cast("long")))
    ranked = with_position(rows, [F.desc("n_ratings"), F.asc("movie_id")], name="popularity_rank")
    return ranked.select("movie_id", "title", "n_ratings", "mean_rating",
                         F.col("popularity_rank").cast("int"))


def item_popularity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog movie with its number and mean of current ratings and its popularity rank."""
    return popularity(table(spark, base_dir, "movies"), current(spark, base_dir))


def recommend_popular_for_unknown_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """For requests whose user has no valid rating: the n most popular catalog movies.

    Each request is paired with ranks 1..n and joined to the popularity
    ranking on the rank, so the work follows the output size.
    """
    known = valid(spark, base_dir).select("user_id").distinct()
    requests = requests_n(table(spark, base_dir, "user_queries"), DEFAULT_RESULTS)
    unknown = requests.join(known, on="user_id", how="left_anti").where(F.col("n") > 0)
    wanted = unknown.select("query_id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("rank"))
    ranking = item_popularity_report(spark, base_dir)
    return (wanted.join(ranking.withColumnRenamed("popularity_rank", "rank"), on="rank")
            .select("query_id", F.col("rank").cast("int"), "movie_id", "title", "n_ratings"))
