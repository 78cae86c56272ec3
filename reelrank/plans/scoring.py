"""Jobs that score with a given factor model (two tables of id and features).

They take the model as DataFrames, so they run on factors written by
``als_train`` or on any other model of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import scoring as S
from reelrank.operators.topn import requested_lists, top_n_unseen
from reelrank.plans.common import current, output_dir, requests_n, store, table, valid
from reelrank.sources.files import write_json_lines
from reelrank.stored import written

DEFAULT_RESULTS = 10


def _catalog_items(spark: SparkSession, base_dir: str, item_factors: DataFrame) -> DataFrame:
    ids = table(spark, base_dir, "movies").select(F.col("movie_id").alias("id")).distinct()
    return item_factors.join(ids, on="id", how="left_semi")


def recommend_with_factors(spark: SparkSession, base_dir: str, user_factors: DataFrame,
                           item_factors: DataFrame) -> DataFrame:
    """Each user request's n best unrated catalog movies with titles, by predicted score."""
    reqs = requests_n(table(spark, base_dir, "user_queries"), DEFAULT_RESULTS).select("query_id", "user_id", "n")
    seen = (valid(spark, base_dir).select("user_id", "movie_id")
            .join(reqs.select("user_id").distinct(), on="user_id", how="left_semi").distinct())
    items = _catalog_items(spark, base_dir, item_factors)
    top = top_n_unseen(reqs.select("user_id", "n"), user_factors, items, seen)
    movies = table(spark, base_dir, "movies").select("movie_id", "title")
    return (requested_lists(reqs, "query_id", top).join(movies, on="movie_id")
            .select("query_id", "rank", "movie_id", "title", "score"))


def recommend_all_with_factors(spark: SparkSession, base_dir: str, user_factors: DataFrame,
                               item_factors: DataFrame, n: int = DEFAULT_RESULTS) -> DataFrame:
    """The n best unrated catalog movies of every rater with factors, written as a table."""
    seen = valid(spark, base_dir).select("user_id", "movie_id").distinct()
    wanted = seen.select("user_id").distinct().withColumn("n", F.lit(n))
    top = top_n_unseen(wanted, user_factors, _catalog_items(spark, base_dir, item_factors), seen)
    out = output_dir(spark, "recommend_all_with_factors", base_dir)
    return store(top.select("user_id", "rank", "movie_id", "score"), f"{out}/recommendations")


def predict_current(spark: SparkSession, base_dir: str, user_factors: DataFrame,
                    item_factors: DataFrame) -> DataFrame:
    """Every current rating scored; pairs lacking a factor dropped."""
    pairs = current(spark, base_dir).select("user_id", "movie_id", "rating")
    return S.predict_pairs(pairs, user_factors, item_factors).select(
        "user_id", "movie_id", "rating", "prediction")


def _test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid log rows, repeats kept, whose pair falls in the test buckets."""
    from reelrank.operators.ratings import with_split
    return with_split(valid(spark, base_dir)).where(F.col("split") == "test").select(
        "user_id", "movie_id", "rating")


def actual_vs_predicted(spark: SparkSession, base_dir: str, user_factors: DataFrame,
                        item_factors: DataFrame) -> DataFrame:
    """Each held-out row with its prediction; a repeated pair is scored once per row."""
    return S.predict_pairs(_test_rows(spark, base_dir), user_factors, item_factors).select(
        "user_id", "movie_id", "rating", "prediction")


def holdout_rmse_with_factors(spark: SparkSession, base_dir: str, user_factors: DataFrame,
                              item_factors: DataFrame) -> DataFrame:
    """RMSE of a factor model on the held-out log rows, with scored and unscored counts."""
    return S.holdout_error(_test_rows(spark, base_dir), user_factors, item_factors)


def export_user_recommendations_json(spark: SparkSession, base_dir: str, user_factors: DataFrame,
                                     item_factors: DataFrame) -> DataFrame:
    """Per request: its ranked titles as a JSON map text and as 'rank: title' labels."""
    lists = recommend_with_factors(spark, base_dir, user_factors, item_factors)
    users = table(spark, base_dir, "user_queries").select("query_id", "user_id")
    published = written(S.rank_title_json(lists, "query_id").join(users, on="query_id").select(
        "query_id", "user_id", "recommendations", "labels"), "user-recommendations")
    out = output_dir(spark, "export_user_recommendations_json", base_dir)
    write_json_lines(published, f"{out}/user_recommendations_json")
    return published
