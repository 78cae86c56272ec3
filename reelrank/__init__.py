"""reelrank: a movie recommender built as Spark DataFrame jobs.

The library covers the whole life of a small recommender, re-expressed as
distributed batch and streaming jobs over tables:

* ``sources``   - reading and writing the tables the jobs exchange: the rating
  log, raw rating CSV deliveries, zipped catalog archives, CSV and JSON sinks.
* ``functions`` - column expressions shared by many jobs (validity rules,
  seeded split buckets, tokenisation, result labels).
* ``operators`` - DataFrame-to-DataFrame building blocks: rating cleaning and
  upserts, content features and cosine similarity, title matching, factor
  model training and blocked top-n scoring.
* ``plans``     - complete jobs.  Each takes ``(spark, base_dir)``, reads the
  tables stored under ``base_dir`` and returns its result as a DataFrame.
* ``streaming`` - Structured Streaming versions of the rating-log jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_functions_by_value() -> None:
    """Send this package's Python functions to executors by value.

    Pandas UDFs defined here then run on executors whether or not the package
    is installed there.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_functions_by_value()
