from pyspark.sql import functions as F

from reelrank.operators.ordering import with_position, with_running_total


def test_positions_are_consecutive_in_order(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1009).alias("k"))
    rows = with_position(df, F.desc("k"), partitions=5).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 1001))
    assert [r["k"] for r in rows] == sorted((r["k"] for r in rows), reverse=True)


def test_every_position_occurs_once_on_a_larger_table(spark):
    df = spark.range(200_000, numPartitions=16).select("id", F.xxhash64("id").alias("k"), F.lit("x" * 20).alias("pad"))
    row = with_position(df, ["k", "id"]).agg(
        F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(row) == (200_000, 1, 200_000)


def test_running_totals_start_anew_in_each_group(spark):
    rows = [(g, i, (i * 7) % 5) for g in (None, "a", "b") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, i int, v long")
    got = {(r.g, r.i): r.t for r in with_running_total(df, ["g", "i"], "v", "t", 7, within=["g"]).collect()}
    total = {}
    for g, i, v in rows:
        total[g] = total.get(g, 0) + v
        assert got[(g, i)] == total[g]
    places = with_position(df, ["g", "i"], partitions=7, within=["g"]).collect()
    assert all(r.position == r.i + 1 for r in places)


def test_an_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "g string, v long")
    assert with_running_total(df, ["g", "v"], "v", "t", within=["g"]).count() == 0
    assert with_position(df, ["v"]).count() == 0
