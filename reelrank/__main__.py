"""Run one job from the command line and write its result as Parquet.

    python -m reelrank JOB BASE_DIR OUTPUT [--master local[*]] [--checkpoint-dir DIR]
    python -m reelrank --list

On a cluster, submit with spark-submit and let the cluster configuration name
``spark.checkpoint.dir``; ``--checkpoint-dir`` is for runs that have none.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from reelrank.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="python -m reelrank", description="Run one reelrank job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet, overwritten)")
    parser.add_argument("--master", default=None, help="Spark master when not submitted to a cluster")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder when the session names none")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            print(name)
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("job, base_dir and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from reelrank.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"reelrank-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None)
                                    or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    JOBS[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
