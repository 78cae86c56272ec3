"""Tables written once below the shared folder and read back.

Writing cuts the lineage: a lost executor costs a re-read, not a recomputation,
and everything derived from the table sees the same rows.  Each call uses a
folder of its own, so frames returned earlier stay readable after a rerun.
The folder ``reelrank/runs`` may be emptied when no session uses it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import shared_dir


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the output of one run."""
    return f"{shared_dir(spark)}/reelrank/runs/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new folder and read back with the same columns."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
