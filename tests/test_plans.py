"""Physical plans of the main jobs: no pair products, no row-at-a-time Python,
filters pushed to the Parquet scans."""

import os

import pytest

from reelrank.plans import content, rating_log

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job", [
    content.similar_movies, content.cosine_similarity_pairs, content.approx_similar_movies,
    content.content_features, content.title_lookup,
    rating_log.user_history, rating_log.unseen_candidates,
    rating_log.catalog_coverage, rating_log.active_users,
])
def test_no_pair_products_or_python_rows(spark, base, job):
    text = plan_text(job(spark, base))
    for name in FORBIDDEN + ("FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas"):
        assert name not in text, name


def test_rating_filters_reach_the_scan(spark, base):
    text = plan_text(rating_log.user_history(spark, base))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)" in text


def test_projection_is_pruned_at_the_scan(spark, base):
    text = plan_text(rating_log.user_rating_counts(spark, base))
    assert "ReadSchema: struct<user_id:bigint>" in text
