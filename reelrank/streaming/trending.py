"""The most watched movies of each week, kept up to date from the stream of views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.tables import read_table
from reelrank.streaming.jobs import log_and_state, run_to_end
from reelrank.streaming.parts import (BATCH, due_for_snapshot, read_parts, snapshot_and_newer, write_part,
                                      write_snapshot)

TRENDING = 10
_DAY = 86400


def week_start(at: Column) -> Column:
    """Monday 00:00 UTC of the week of ``at``, whatever the session's time zone."""
    since_monday = F.pmod(F.unix_seconds(at) + 3 * _DAY, F.lit(7 * _DAY))  # 1970-01-01 was a Thursday
    return F.timestamp_seconds(F.unix_seconds(at) - since_monday)


def _counts(spark: SparkSession, root: str, before: int) -> DataFrame:
    """Views of each week and movie in all batches before ``before``."""
    pieces = [p.select("week_start", "movie_id", "n_views") for p in snapshot_and_newer(spark, root, before) if p is not None]
    rows = pieces[0] if len(pieces) == 1 else pieces[0].unionByName(pieces[1])
    return rows.groupBy("week_start", "movie_id").agg(F.sum("n_views").alias("n_views"))


def track_trending(views: DataFrame, movies: DataFrame, root: str, checkpoint: str, n: int = TRENDING) -> None:
    """Counts views by week and movie, and rewrites the ranking of every week a micro-batch touches.

    A view counts when its id arrives first, however late a copy follows: the ids seen are
    streaming state.  Each batch writes what it adds to the counts, so a replayed batch
    rewrites its own part and nothing counts twice.
    """
    counts_root, top_root = f"{root}/counts", f"{root}/top"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
        write_part(known.groupBy(week_start(F.col("viewed_at")).alias("week_start"), "movie_id")
                   .agg(F.count(F.lit(1)).alias("n_views")), counts_root, batch_id)
        touched = read_parts(spark, counts_root).where(F.col(BATCH) == batch_id).select("week_start").distinct()
        totals = _counts(spark, counts_root, batch_id + 1)
        order = Window.partitionBy("week_start").orderBy(F.desc("n_views"), F.asc("movie_id"))
        write_part(totals.join(touched, "week_start", "left_semi").withColumn("rank", F.row_number().over(order))
                   .where(F.col("rank") <= n), top_root, batch_id)
        if due_for_snapshot(batch_id):
            write_snapshot(totals, counts_root, batch_id)

    run_to_end(views.dropDuplicates(["view_id"]), process, checkpoint)


def trending(spark: SparkSession, root: str) -> DataFrame:
    """(week_start, rank, movie_id, n_views): each week's ranking as last written."""
    parts = read_parts(spark, f"{root}/top")
    latest = parts.groupBy("week_start").agg(F.max(BATCH).alias(BATCH))
    return parts.join(latest, ["week_start", BATCH]).select("week_start", "rank", "movie_id", "n_views")


def stream_trending_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most watched movies of every week, from the view log read as a stream."""
    views, work = log_and_state(spark, base_dir, "stream_trending_movies", TRENDING, log="movie_views")
    movies = read_table(spark, base_dir, "movies")
    track_trending(views, movies, f"{work}/state", f"{work}/checkpoint")
    return (trending(spark, f"{work}/state").join(movies.select("movie_id", "title"), "movie_id")
            .select("week_start", "rank", "movie_id", "title", "n_views"))
