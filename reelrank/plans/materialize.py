"""Reusing intermediate tables built from identical inputs.

Several jobs start from the same derived tables (valid ratings, current
ratings, content features).  Each is written once below the shared folder
under a fingerprint of its inputs - row count and an order-free hash of every
column - and read back by later jobs.  Changed inputs give a new fingerprint
and a fresh build; a build that stopped half-way is never read, because the
completion marker is written after the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import job_dir


def fingerprint(df: DataFrame) -> str:
    """Row count and the sum of per-row xxhash64 values over all columns.

    The hash skips nulls, so which columns are null is hashed too.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def input_key(*inputs: DataFrame) -> str:
    """One key for the content of several input tables."""
    return "|".join(fingerprint(df) for df in inputs)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the completion marker of ``path`` has been written."""
    try:
        spark.read.parquet(f"{path}/_complete")
        return True
    except AnalysisException:
        return False


def mark_complete(spark: SparkSession, path: str, note: str = "") -> None:
    spark.createDataFrame([(note,)], "note string").coalesce(1).write.mode("overwrite").parquet(f"{path}/_complete")


def materialized(spark: SparkSession, name: str, build: Callable[[], DataFrame],
                 *inputs: DataFrame, key: str | None = None) -> DataFrame:
    """``build()`` written once per distinct input content, then read back.

    ``key`` may be given when the caller already fingerprinted the inputs.
    """
    key = key if key is not None else input_key(*inputs)
    path = job_dir(spark, f"materialized/{name}", key)
    if not is_complete(spark, path):
        build().write.mode("overwrite").parquet(f"{path}/table")
        mark_complete(spark, path, key)
    return spark.read.parquet(f"{path}/table")
