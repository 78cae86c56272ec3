"""Approximate neighbours against the exact catalog neighbours."""

import os

import pytest

from reelrank.plans import content


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_neighbours_recall_and_exact_scores(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {}
    for r in content.similar_movies_catalog(spark, base).collect():
        exact.setdefault(r["query_movie_id"], []).append((r["rank"], r["movie_id"], r["score"]))
    approx = {}
    for r in content.approx_similar_movies(spark, base).collect():
        approx.setdefault(r["query_movie_id"], {})[r["movie_id"]] = r["score"]
    recalls = []
    for q, items in exact.items():
        items.sort()
        scores = {m: s for _, m, s in items}
        positive = [(m, s) for _, m, s in items if s > 0]
        for m, s in approx.get(q, {}).items():
            if m in scores:
                assert s == pytest.approx(scores[m], abs=1e-6)
            assert s > 0
        if not positive:
            continue
        cut = positive[-1][1]
        got = approx.get(q, {})
        hits = sum(1 for m, _ in positive if m in got) + sum(
            1 for m, s in got.items() if s == cut and m not in dict(positive))
        recalls.append(min(1.0, hits / len(positive)))
    assert sum(recalls) / len(recalls) >= 0.8
