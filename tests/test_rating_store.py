"""The bucketed table of current ratings, updated file by file."""

from reelrank.operators import ratings as R
from reelrank.plans.rating_store import merge_new_files


def test_an_update_reads_new_files_and_rewrites_their_buckets(spark, sf0001, tmp_path):
    movies = spark.read.parquet(f"{sf0001}/movies.parquet")
    log = spark.read.parquet(f"{sf0001}/movie_ratings.parquet")
    path, root = str(tmp_path / "log"), str(tmp_path / "store")
    few = log.where("user_id is not null").select("user_id").distinct().orderBy("user_id").limit(2)
    late = log.join(few, "user_id", "left_semi").select(log.columns)

    def merge():
        return merge_new_files(spark, path, movies, root, rows_per_bucket=200)

    def merges():
        return spark.read.parquet(f"{root}/merges").orderBy("version").collect()

    def whole_log():
        return sorted(R.current_ratings(spark.read.parquet(path), movies).collect())

    log.join(few, "user_id", "left_anti").select(log.columns).repartition(3).write.parquet(path)
    before = merge()
    assert sorted(before.collect()) == whole_log()
    late.coalesce(1).write.mode("append").parquet(path)
    assert sorted(merge().collect()) == whole_log()
    first, second = merges()
    assert first.n_buckets > 5 and 1 <= len(second.buckets) <= 2
    assert spark.read.parquet(f"{second.run}/files").count() == 1
    assert sorted(merge().collect()) == whole_log() and len(merges()) == 2
    assert before.count() > 0  # earlier results stay readable

    late.write.mode("overwrite").parquet(path)
    assert sorted(merge().collect()) == whole_log()
    assert [m.starts_anew for m in merges()] == [True, False, True]
    log.limit(0).write.mode("overwrite").parquet(path)
    assert merge().count() == 0
