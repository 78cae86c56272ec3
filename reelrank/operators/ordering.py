"""Positions and running totals in a global order, computed in parallel.

A window ordered over a whole table runs in one task.  Instead the table is
range-partitioned on the order key and written once with each row's partition
and place.  One small row per partition (and group) then carries the counts or
sums of everything before it.  The written copy matters: range boundaries come
from a sample, so partitioning twice could number rows by one set of
boundaries and count them by another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.stored import written

# monotonically_increasing_id() holds the partition above this bit, the place below it.
_PLACE_BITS = 33


def _ordered(df: DataFrame, order, partitions: int | None) -> DataFrame:
    keys = order if isinstance(order, (list, tuple)) else [order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_row", F.monotonically_increasing_id()))
    return (written(ranged, "ordered")
            .withColumn("_part", F.shiftright("_row", _PLACE_BITS))
            .withColumn("_reached", F.col("_row").bitwiseAND((1 << _PLACE_BITS) - 1) + 1)
            .drop("_row"))


def _add_earlier(rows: DataFrame, value: Column, within: Sequence[str], name: str) -> DataFrame:
    """``name``: ``_reached`` (a running figure inside the partition) carried on over the group."""
    groups = rows.groupBy("_part", *within).agg(
        F.min(F.col("_reached") - value).alias("_first"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select(
        F.col("_part").alias("_p"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(within)],
        (F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (rows.join(offsets, same)
            .withColumn(name, F.col("_reached") + F.col("_offset"))
            .drop("_part", "_reached", "_offset", "_p", *[f"_g{i}" for i in range(len(within))]))


def with_position(df: DataFrame, order, name: str = "position", partitions: int | None = None,
                  within: Sequence[str] = ()) -> DataFrame:
    """Adds ``name``: the row's 1-based position in the global order ``order``.

    ``order`` is a column name or a list of columns / sort expressions; it must
    order rows totally (break ties with a unique key).  With ``within``, the
    leading columns of the order, positions start anew in each group.
    """
    return _add_earlier(_ordered(df, order, partitions), F.lit(1).cast("long"), within, name)


def with_running_total(df: DataFrame, order, value: str, name: str, partitions: int | None = None,
                       within: Sequence[str] = ()) -> DataFrame:
    """Adds ``name``: the sum of the whole-number column ``value`` up to and including the row.

    ``order`` and ``within`` are as for :func:`with_position`.  ``value`` must not be null.
    """
    rows = _ordered(df, order, partitions)
    so_far = Window.partitionBy("_part").orderBy("_reached").rowsBetween(Window.unboundedPreceding, 0)
    return _add_earlier(rows.withColumn("_reached", F.sum(value).over(so_far)), F.col(value), within, name)
