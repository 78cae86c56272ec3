"""Jobs over the rating log: cleaning, upserting, counting, splitting, reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators import ratings as R
from reelrank.plans.common import output_dir, split_current, store, table, valid
from reelrank.plans.materialize import input_key
from reelrank.plans.rating_store import merge_new_files
from reelrank.session import job_dir
from reelrank.sources.files import read_csv, write_csv
from reelrank.sources.tables import SCHEMAS, table_path


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every log row with the first failed check (null when valid).

    One pass writes the labelled log partitioned by outcome: ``outcome=clean``
    is the clean rating table and ``outcome=quarantine`` the rejected rows with
    their reason.
    """
    labelled = R.label_ratings(table(spark, base_dir, "movie_ratings"), table(spark, base_dir, "movies"))
    out = output_dir(spark, "validate_ratings", base_dir)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    labelled.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(
        f"{out}/ratings")
    return _validated(spark, base_dir).select(*R.RATING_COLUMNS, "reason")


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled log as written; an outcome that no row had is no partition, so the schema is declared."""
    schema = StructType([*SCHEMAS["movie_ratings"].fields]).add("reason", "string").add("outcome", "string")
    out = output_dir(spark, "validate_ratings", base_dir)
    return spark.read.schema(schema).parquet(f"{out}/ratings")


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean rating table written by :func:`validate_ratings` for ``base_dir``."""
    return _validated(spark, base_dir).where("outcome = 'clean'").select(*R.RATING_COLUMNS)


def quarantined_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected rows, with their reason, written by :func:`validate_ratings`."""
    return _validated(spark, base_dir).where("outcome = 'quarantine'").select(*R.RATING_COLUMNS, "reason")


def merge_rating_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the log into the current-ratings table (latest rating per user and movie).

    Rows that arrived since the last run only cost a rewrite of their users' buckets.
    A changed catalog makes other rows valid, so it gets a table of its own.
    """
    movies = table(spark, base_dir, "movies")
    root = job_dir(spark, "rating-store", base_dir, input_key(R.catalog_ids(movies)))
    return merge_new_files(spark, table_path(base_dir, "movie_ratings"), movies, root)


def user_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per user in the rating log, every row counting."""
    return R.user_rating_counts(table(spark, base_dir, "movie_ratings"))


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users above each activity threshold (500 and 100 rows), with their counts."""
    return R.active_users(table(spark, base_dir, "movie_ratings"))


def active_user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of users above 500 and above 100 rows, one CSV folder per threshold."""
    ratings = table(spark, base_dir, "movie_ratings")
    out = output_dir(spark, "active_user_ratings", base_dir)
    schema = SCHEMAS["movie_ratings"]
    counts = R.user_rating_counts(ratings).persist()  # one small row per user, shared by both cuts
    try:
        for threshold in R.ACTIVITY_THRESHOLDS:
            write_csv(R.active_user_rows(ratings, threshold, counts), f"{out}/ratings_greater_{threshold}")
    finally:
        counts.unpersist()
    parts = []
    for threshold in R.ACTIVITY_THRESHOLDS:
        back = read_csv(spark, f"{out}/ratings_greater_{threshold}", schema)
        parts.append(back.select(F.lit(threshold).cast("int").alias("threshold"), *schema.fieldNames()))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def user_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and rows per power-of-two bucket of rows per user, to choose activity thresholds."""
    return R.activity_histogram(table(spark, base_dir, "movie_ratings"))


def late_ratings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows that arrived more than a day after the rating, with the delay in days."""
    return R.late_ratings(table(spark, base_dir, "movie_ratings"))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of every input table, in one job."""
    names = ["movies", "movie_content", "movie_ratings", "rating_files", "title_queries",
             "user_queries", "favourite_lists", "stop_words"]
    parts = []
    for name in names:
        df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three catalog rows with the smallest ids, ranked 1..3."""
    first = table(spark, base_dir, "movies").orderBy("movie_id").limit(3)
    return first.select(F.row_number().over(Window.orderBy("movie_id")).cast("int").alias("rank"),
                        "movie_id", "title", "genres")


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users, rated movies, catalog movies and catalog titles, as one row."""
    return R.distinct_keys(table(spark, base_dir, "movie_ratings"), table(spark, base_dir, "movies"))


def approx_distinct_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++, about 2% standard error)."""
    return R.approx_distinct_raters(table(spark, base_dir, "movie_ratings"))


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies rated but missing from the catalog, and catalog movies nobody rated."""
    return R.catalog_coverage(table(spark, base_dir, "movies"), table(spark, base_dir, "movie_ratings"))


def split_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings with their seeded 6/2/2 bucket and split, written for tuning."""
    out = output_dir(spark, "split_ratings", base_dir)
    cols = ["user_id", "movie_id", "rating", "bucket", "split"]
    return store(split_current(spark, base_dir).select(*cols), f"{out}/splits")


def global_mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of predicting the training mean, per split: the bar a model must beat."""
    splits = split_current(spark, base_dir)
    mean = splits.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    err = F.col("rating") - F.lit(mean)
    per_split = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.sqrt(F.avg(err * err)).alias("rmse"))
    names = spark.createDataFrame([("train",), ("validation",), ("test",)], "split string")
    return (names.join(per_split, on="split", how="left")
            .select("split", F.lit(mean).cast("double").alias("train_mean"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "rmse"))


def _requested_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "user_queries").select("query_id", "user_id")


def _requested_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows of the requested users only, so nothing later handles the rest of the log."""
    users = _requested_users(spark, base_dir).select("user_id").distinct()
    return valid(spark, base_dir).join(users, on="user_id", how="left_semi")


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct movies each requested user rated in valid rows."""
    pairs = _requested_ratings(spark, base_dir).select("user_id", "movie_id").distinct()
    return _requested_users(spark, base_dir).join(pairs, on="user_id").select("query_id", "movie_id")


def user_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """'found' when the requested user has a valid row, else 'User not found'."""
    users = _requested_ratings(spark, base_dir).select("user_id").distinct().withColumn("_known", F.lit(True))
    return (_requested_users(spark, base_dir).join(users, on="user_id", how="left")
            .select("query_id", F.when(F.col("_known"), F.lit("found"))
                    .otherwise(F.lit("User not found")).alias("status")))


def unseen_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request of a known user: movies rated and catalog movies left to score."""
    n_movies = table(spark, base_dir, "movies").select("movie_id").distinct().count()
    rated = (_requested_ratings(spark, base_dir).groupBy("user_id")
             .agg(F.count_distinct("movie_id").alias("n_rated")))
    return (_requested_users(spark, base_dir).join(rated, on="user_id")
            .select("query_id", F.col("n_rated").cast("long"),
                    (F.lit(n_movies) - F.col("n_rated")).cast("long").alias("n_candidates")))


def current_ratings_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past state of the current-ratings table, to rebuild the training data of earlier models."""
    out = output_dir(spark, "current_ratings_history", base_dir)
    return store(R.rating_periods(valid(spark, base_dir)), f"{out}/history")
