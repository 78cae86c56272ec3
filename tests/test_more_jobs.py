"""Jobs without reference SQL: estimates, refreshed recommendations, the active subset."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.plans import rating_log
from reelrank.plans.common import table


@pytest.fixture(scope="module", params=["sf0.01"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_rater_estimates_are_within_bounds(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {r["movie_id"]: r["n"] for r in table(spark, base, "movie_ratings").groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r["movie_id"]: r["n_raters_approx"] for r in rating_log.approx_distinct_raters(spark, base).collect()}
    assert approx.keys() == exact.keys()
    errors = sorted(abs(approx[m] - exact[m]) / exact[m] for m in exact)
    assert errors[-1] <= 0.15
    assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_validation_writes_clean_and_quarantine_tables(spark, base):
    from reelrank.plans.common import valid

    labelled = rating_log.validate_ratings(spark, base)
    clean = rating_log.clean_ratings(spark, base)
    rejected = rating_log.quarantined_ratings(spark, base)
    assert clean.count() + rejected.count() == labelled.count() == table(spark, base, "movie_ratings").count()
    assert sorted(clean.collect()) == sorted(valid(spark, base).collect())
    assert rejected.where("reason IS NULL").count() == 0
