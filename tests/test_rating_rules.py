"""Rating validity, the latest-rating rule, upserts and the seeded split."""

import datetime as dt

from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.plans.common import current

T0 = dt.datetime(2020, 1, 1)


def ts(days):
    return T0 + dt.timedelta(days=days)


MOVIES = [(10, "A (2000)", "Drama"), (11, "B (2001)", "Comedy")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp, "
                                       "ingested_at timestamp")


def test_reasons_follow_the_check_order(spark):
    rows = [(1, 10, None, ts(0), ts(0)), (1, 10, 3.7, ts(0), ts(0)), (-1, 10, 6.0, ts(0), ts(0)),
            (0, 10, 3.0, ts(0), ts(0)), (1, 2 ** 31, 3.0, ts(0), ts(0)), (1, 99, 3.0, ts(0), ts(0)),
            (1, 10, 0.5, ts(0), ts(0)), (2 ** 31 - 1, 11, 5.0, ts(0), ts(0))]
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    got = [r["reason"] for r in R.label_ratings(frame(spark, rows), movies).orderBy(
        "rated_at", F.col("rating").asc_nulls_first()).collect()]
    assert sorted(got, key=str) == sorted(["null_rating", "bad_rating", "bad_rating", "bad_user_id",
                                           "bad_movie_id", "unknown_movie", None, None], key=str)


def test_latest_rating_wins_and_late_rows_never_replace_newer(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    rows = [(1, 10, 2.0, ts(5), ts(5)),
            (1, 10, 4.0, ts(3), ts(40)),     # late arrival of an older rating
            (1, 10, 3.0, ts(5), ts(6)),      # same rated_at, later ingestion wins
            (2, 11, 1.0, ts(1), ts(1)), (2, 11, 1.5, ts(1), ts(1))]  # full tie: higher rating
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["updated_at"])
           for r in R.current_ratings(frame(spark, rows), movies).collect()}
    assert got == {(1, 10): (3.0, ts(6)), (2, 11): (1.5, ts(1))}


def test_rows_are_sorted_by_pair_only_after_the_shuffle(spark, capsys):
    R.latest_per_pair(frame(spark, [(1, 10, 2.0, ts(5), ts(5))])).explain()
    after, before = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in after and "Sort" in after
    assert "Aggregate" not in before and "Sort" not in before


def test_merging_in_any_split_and_twice_gives_the_same_table(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    rows = [(u, m, float(r), ts(d), ts(d + lag)) for u, m, r, d, lag in
            [(1, 10, 3, 1, 0), (1, 10, 4, 2, 0), (1, 10, 5, 0, 30), (2, 10, 2, 3, 0), (2, 11, 1, 4, 1),
             (2, 11, 2, 4, 1), (3, 11, 9, 5, 0)]]
    whole = R.current_ratings(frame(spark, rows), movies)
    empty = spark.createDataFrame([], "user_id long, movie_id long, rating double, rated_at timestamp, "
                                      "updated_at timestamp")
    table = empty
    for part in (rows[4:], rows[:2], rows[2:4]):
        table = R.merge_into_current(table, frame(spark, part), movies)
    table = R.merge_into_current(table, frame(spark, rows[:2]), movies)
    assert sorted(table.collect()) == sorted(whole.collect())


def test_split_depends_only_on_the_pair(spark):
    pairs = spark.range(0, 2000).select((F.col("id") % 97 + 1).alias("user_id"),
                                        (F.col("id") + 5).alias("movie_id"))
    a = R.with_split(pairs).select("user_id", "movie_id", "bucket", "split")
    b = R.with_split(pairs.repartition(7).orderBy(F.rand(3))).select("user_id", "movie_id", "bucket", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert set(counts) == {"train", "validation", "test"}
    assert abs(counts["train"] / 2000 - 0.6) < 0.05


def test_activity_filter_uses_each_users_own_count(spark):
    rows = [(u, 10, 3.0, ts(i), ts(i)) for i, u in enumerate([7, 8, 8, 8, 9, 9])]
    got = R.active_users(frame(spark, rows), thresholds=(2,)).collect()
    assert [(r["user_id"], r["n_ratings"]) for r in got] == [(8, 3)]


def test_split_bucket_equals_md5_of_the_pair_text(spark):
    import hashlib
    import random

    rng = random.Random(11)
    pairs = [(rng.randint(1, 2 ** 31 - 1), rng.randint(1, 2 ** 31 - 1)) for _ in range(300)] + [(1, 1), (7, 31)]
    df = spark.createDataFrame(pairs, "user_id long, movie_id long")
    got = {(r["user_id"], r["movie_id"]): r["bucket"] for r in R.with_split(df).collect()}
    for u, m in pairs:
        digest = hashlib.md5(f"99:{u}:{m}".encode()).hexdigest()
        assert got[(u, m)] == int(digest[:8], 16) % 10


def test_random_split_is_disjoint_and_complete(spark):
    pairs = spark.range(0, 3000).select((F.col("id") % 101 + 1).alias("user_id"),
                                        (F.col("id") + 7).alias("movie_id"), F.lit(3.0).alias("rating"))
    parts = R.random_split(pairs)
    keys = {name: {(r["user_id"], r["movie_id"]) for r in df.collect()} for name, df in parts.items()}
    assert sum(len(v) for v in keys.values()) == 3000
    assert len(keys["train"] | keys["validation"] | keys["test"]) == 3000
    assert 0.5 < len(keys["train"]) / 3000 < 0.7


def test_rows_of_a_very_active_user_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    log = spark.range(4000).select(F.lit(7).cast("long").alias("user_id"), F.col("id").alias("movie_id"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        kept = R.active_user_rows(log, 500)
        assert kept.columns == log.columns and kept.count() == 4000
        assert max(r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()) < 2000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_stored_current_ratings_hold_no_times(spark, sf0001):
    assert current(spark, sf0001).columns == ["user_id", "movie_id", "rating"]
