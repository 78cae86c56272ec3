"""Jobs on the view log: a model of views, and weekly rankings that survive restarts."""

import datetime as dt
import os

import numpy as np

from reelrank.operators import als
from reelrank.plans import views as V
from reelrank.plans.common import output_dir
from reelrank.sources.tables import read_table
from reelrank.streaming import trending as T


def test_views_count_once_and_lists_hold_nothing_known(spark, sf001):
    rows = V.recommend_from_views(spark, sf001).collect()
    views = read_table(spark, sf001, "movie_views").toPandas().drop_duplicates("view_id")
    movies = {r.movie_id for r in read_table(spark, sf001, "movies").collect()}
    views = views[views.user_id.between(1, 2147483647) & views.movie_id.isin(movies)]
    expected = views.groupby(["user_id", "movie_id"]).size()
    counts = V.view_counts(read_table(spark, sf001, "movie_views"), read_table(spark, sf001, "movies")).collect()
    assert {(r.user_id, r.movie_id): r.rating for r in counts} == expected.to_dict()

    ratings = read_table(spark, sf001, "movie_ratings").select("user_id", "movie_id").distinct().collect()
    known = {(r.user_id, r.movie_id) for r in ratings} | set(expected.index)
    queries = {r.query_id: r for r in read_table(spark, sf001, "user_queries").collect()}
    lists = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        lists.setdefault(r.query_id, []).append(r)
    viewers, watched_movies = set(views.user_id), set(views.movie_id)
    with_choice = {u for u in viewers if any((u, m) not in known for m in watched_movies)}
    assert set(lists) == {q for q, r in queries.items()
                          if r.user_id in with_choice and (r.n_results is None or r.n_results > 0)}
    for q, found in lists.items():
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1)) and len(found) <= (queries[q].n_results or 10)
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))
        assert not known & {(queries[q].user_id, r.movie_id) for r in found}

    # Watched pairs score higher than others, by the factors that were written.
    factors = spark.read.option("recursiveFileLookup", True).parquet(
        output_dir(spark, "recommend_from_views", sf001) + "/factors").collect()
    side = {s: {r.id: np.array(r.features) for r in factors if r.side == s} for s in ("user", "movie")}
    scores = np.stack(list(side["user"].values())) @ np.stack(list(side["movie"].values())).T
    watched = [side["user"][int(u)] @ side["movie"][int(m)] for u, m in expected.index]
    assert np.mean(watched) > 2 * scores.mean()


def test_a_model_of_counts_has_a_folder_of_its_own():
    assert als.AlsParams(confidence=1.0).key() != als.AlsParams().key()
