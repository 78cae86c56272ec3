"""Jobs on the view log: recommendations for those who rate little, and what people watch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import id_in_range
from reelrank.operators import als
from reelrank.operators.ordering import with_position
from reelrank.operators.topn import requested_lists, top_n_unseen
from reelrank.plans.common import output_dir, requests_n, store, table
from reelrank.plans.models import catalog_factors, fitted_model, with_titles
from reelrank.stored import written


def view_counts(views: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating): how often each signed-in viewer watched each catalog movie.

    Redelivered views count once.
    """
    valid = views.where(id_in_range(F.col("user_id")) & id_in_range(F.col("movie_id")))
    return (valid.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
            .groupBy("user_id", "movie_id").agg(F.count_distinct("view_id").cast("double").alias("rating")))


def recommend_from_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies that requested viewers have neither watched nor rated, by a model of all views.

    One fit serves all requests; its factors are written beside the lists.
    """
    movies, out = table(spark, base_dir, "movies"), output_dir(spark, "recommend_from_views", base_dir)
    counts = written(view_counts(table(spark, base_dir, "movie_views"), movies), "view-counts")
    requests = requests_n(table(spark, base_dir, "user_queries")).select("query_id", "user_id", "n")
    served = requests.join(counts.select("user_id").distinct(), "user_id", "left_semi")
    if served.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, movie_id long, title string, score float")
    model = fitted_model(spark, counts, als.AlsParams(confidence=1.0).for_size(counts.count()))
    store(als.factors_long(model), f"{out}/factors")
    known = counts.select("user_id", "movie_id").union(table(spark, base_dir, "movie_ratings").select("user_id", "movie_id"))
    seen = known.join(served.select("user_id").distinct(), "user_id", "left_semi").distinct()
    top = top_n_unseen(served.select("user_id", "n"), *catalog_factors(model, movies), seen)
    return store(with_titles(requested_lists(served, "query_id", top), "query_id", movies), f"{out}/recommendations")


def followers(views: DataFrame, k: int) -> DataFrame:
    """(movie_id, rank, next_movie_id, n_viewers): what most viewers watched directly after each movie.

    ``views`` has view_id, user_id, movie_id and viewed_at, each view once.  Places in the
    viewers' histories come from one order over all views, so a viewer with very many
    views is spread over tasks like any others.
    """
    placed = written(with_position(views, ["user_id", "viewed_at", "view_id"], "place", within=["user_id"])
                     .select("user_id", "place", "movie_id"), "viewing-order")
    after = placed.select("user_id", (F.col("place") - 1).alias("place"), F.col("movie_id").alias("next_movie_id"))
    steps = placed.join(after, ["user_id", "place"]).where("movie_id != next_movie_id")
    counts = steps.groupBy("movie_id", "next_movie_id").agg(F.count_distinct("user_id").alias("n_viewers"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("n_viewers"), F.asc("next_movie_id"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movie_id", "rank", "next_movie_id", "n_viewers"))


def movies_watched_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every watched movie, the ten that most viewers went on to watch directly after it."""
    movies, out = table(spark, base_dir, "movies"), output_dir(spark, "movies_watched_next", base_dir)
    views = (table(spark, base_dir, "movie_views").where("user_id is not null")
             .join(movies.select("movie_id").distinct(), "movie_id", "left_semi").dropDuplicates(["view_id"]))
    titles = movies.select(F.col("movie_id").alias("next_movie_id"), F.col("title").alias("next_title"))
    return store(followers(views, 10).join(titles, "next_movie_id").select(
        "movie_id", "rank", "next_movie_id", "next_title", "n_viewers"), f"{out}/next")
