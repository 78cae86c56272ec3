"""The current-ratings table kept in buckets of users, where an update rewrites only its own.

The log grows by files.  Each merge reads the files it hasn't seen, and rewrites the
buckets of their users beside the old ones; then one row in ``merges`` makes it valid.  A
merge that stops half-way leaves no trace in the table and is simply done again.  If a file
that was merged has changed or gone, the table starts anew from the whole log.  Only one
merge may run at a time.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.sources.tables import SCHEMAS

ROWS_PER_BUCKET = 5_000_000
_FILE = ["path", "length", "modificationTime"]
_MERGE = "version int, run string, n_buckets int, buckets array<int>, starts_anew boolean"
_CURRENT = "user_id long, movie_id long, rating double, rated_at timestamp, updated_at timestamp"


def _merges(spark: SparkSession, root: str) -> list[Row]:
    """The merges that make up the table, oldest first: one small row each."""
    try:
        rows = spark.read.schema(_MERGE).parquet(f"{root}/merges").orderBy("version").collect()
    except AnalysisException:
        return []
    first = max((i for i, r in enumerate(rows) if r["starts_anew"]), default=0)
    return rows[first:]


def _read(spark: SparkSession, merges: list[Row], only: set[int] | None = None) -> DataFrame:
    """The newest copy of each bucket, or of those in ``only``."""
    newest = {b: m["run"] for m in merges for b in m["buckets"]}
    paths = [f"{run}/ratings/bucket={b}" for b, run in sorted(newest.items()) if only is None or b in only]
    return spark.read.schema(_CURRENT).parquet(*paths) if paths else spark.createDataFrame([], _CURRENT)


def merge_new_files(spark: SparkSession, log_path: str, movies: DataFrame, root: str,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Merges the log's new files into the table below ``root`` and returns the whole table.

    ``movies`` must be the catalog that earlier merges used, as it decides which rows are valid.
    """
    files = spark.read.format("binaryFile").load(log_path).select(*_FILE)  # lists files without reading them
    merges = _merges(spark, root)
    last, new = max((m["version"] for m in merges), default=0), files
    if merges:
        merged = spark.read.schema(files.schema).parquet(*[f"{m['run']}/files" for m in merges])
        if merged.join(files, _FILE, "left_anti").isEmpty():
            new = files.join(merged, _FILE, "left_anti")
        else:
            merges = []
    paths = [r["path"] for r in new.select("path").collect()] if merges else [log_path]
    if not paths:
        return _read(spark, merges)

    reader = spark.read.schema(SCHEMAS["movie_ratings"])
    batch = (reader.option("basePath", log_path) if merges else reader).parquet(*paths)
    n_buckets = merges[0]["n_buckets"] if merges else max(1, -(-batch.count() // rows_per_bucket))
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int").alias("bucket")
    touched = {r["bucket"] for r in R.valid_ratings(batch, movies).select(bucket).distinct().collect()}
    run = f"{root}/runs/{uuid4().hex}"
    # Rebalancing writes few files for small buckets and several for large ones.
    (R.merge_into_current(_read(spark, merges, touched), batch, movies).select("*", bucket)
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{run}/ratings"))
    new.write.parquet(f"{run}/files")
    merge = Row(version=last + 1, run=run, n_buckets=n_buckets, buckets=sorted(touched), starts_anew=not merges)
    spark.createDataFrame([merge], _MERGE).coalesce(1).write.mode("append").parquet(f"{root}/merges")
    return _read(spark, [*merges, merge])
