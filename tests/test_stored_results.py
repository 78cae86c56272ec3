"""Results that outlive a rerun, and tables stored in other layouts."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.plans import rating_log
from reelrank.plans.materialize import fingerprint


@pytest.fixture
def log_folder(spark, sf0001, tmp_path):
    """Tables whose rating log is a folder of parts."""
    spark.read.parquet(f"{sf0001}/movies.parquet").write.parquet(f"{tmp_path}/movies.parquet")
    spark.read.parquet(f"{sf0001}/movie_ratings.parquet").repartition(3).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    return str(tmp_path)


def test_an_empty_log_gives_no_rows(spark, log_folder):
    empty = spark.read.parquet(f"{log_folder}/movie_ratings.parquet").schema
    spark.createDataFrame([], empty).write.mode("overwrite").parquet(f"{log_folder}/movie_ratings.parquet")
    assert rating_log.validate_ratings(spark, log_folder).count() == 0
    assert rating_log.quarantined_ratings(spark, log_folder).count() == 0


def test_a_result_survives_the_next_run(spark, sf0001):
    first = rating_log.split_ratings(spark, sf0001)
    n = rating_log.split_ratings(spark, sf0001).count()
    assert first.count() == n


def test_fingerprint_tells_nulls_apart(spark):
    a, b = (spark.createDataFrame([r], "a string, b string") for r in (("x", None), (None, "x")))
    assert fingerprint(a) != fingerprint(b)
