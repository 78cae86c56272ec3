"""Laws of the collaborative-filtering jobs on the sf0.01 tables."""

import os
import tempfile

import numpy as np
import pytest

from reelrank.operators import als


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def check_lists(rows, key):
    lists = {}
    for r in rows:
        lists.setdefault(r[key], []).append((r["rank"], r["score"], r["movie_id"]))
    for items in lists.values():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        scores = [i[1] for i in items]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
        assert len({i[2] for i in items}) == len(items)
    return lists


def test_factor_model_shuffles_little_for_large_logs(spark):
    assert als.blocks_for(60_000_000) == als.DEFAULT_BLOCKS
    # Shuffle files of finished iterations go during the fit, not after it.
    assert als.estimator(als.AlsParams()).getCheckpointInterval() < als.SERVED_ITERATIONS / 2


def test_large_logs_have_few_blocks_of_movies():
    assert als.AlsParams().for_size(5_000_000) == als.AlsParams()
    large = als.estimator(als.AlsParams().for_size(300_000_000))
    assert (large.getNumUserBlocks(), large.getNumItemBlocks()) == (10, 6)
