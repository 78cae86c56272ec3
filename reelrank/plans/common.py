"""Helpers shared by the jobs: reading inputs and keeping written tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.plans.materialize import materialized
from reelrank.session import job_dir
from reelrank.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def output_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Folder of one job's written tables for one input folder."""
    return job_dir(spark, job, base_dir)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet in a new folder below ``path`` and return it read back.

    Tables returned by earlier runs stay readable.
    """
    run = f"{path}/run={uuid4().hex}"
    df.write.parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid log rows, repeats kept (a filter and a semi-join, cheaper to redo than to look up)."""
    return R.valid_ratings(table(spark, base_dir, "movie_ratings"), table(spark, base_dir, "movies"))


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, movie_id, rating) of the current ratings: valid rows, latest per (user, movie).

    Built once per distinct input, without the times that only choose the latest row.
    """
    ratings, movies = table(spark, base_dir, "movie_ratings"), table(spark, base_dir, "movies")
    return materialized(spark, "current_rating_values",
                        lambda: R.current_ratings(ratings, movies).select("user_id", "movie_id", "rating"), ratings, movies)


def split_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.with_split(current(spark, base_dir))


def requests_n(requests: DataFrame, default: int = 10) -> DataFrame:
    """Requests with ``n``: the wanted list length, ``default`` when null."""
    return requests.withColumn("n", F.coalesce(F.col("n_results"), F.lit(default)).cast("int"))
