"""Cutting a corpus into shards of near-equal bytes without parting equal texts.

Documents are ordered by a hash of their text, so equal texts are neighbours.
The order is divided into fine cells; a cell is never cut.  The smallest
shard capacity for which a greedy pass fits all cells into the wanted number of
shards is found by binary search, and the greedy pass at that capacity gives
the cuts.  A cell above the capacity is a shard of its own, so a text with very many
copies takes one shard and leaves the others even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ordering import with_position
from reelrank.stored import written

# The hash order is divided into 2 ** CELL_BITS cells: what the search holds in memory,
# whatever the size of the corpus.  A shard is off the best size by a cell at most.
CELL_BITS = 17


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Start positions of the runs made by filling each run up to ``capacity``; a larger size stands alone."""
    starts, filled = [0], 0
    for i, size in enumerate(sizes):
        if filled and filled + size > capacity:
            starts.append(i)
            filled = 0
        filled += size
    return starts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Start positions of ``shards`` runs, or one for each size if those are fewer.

    The largest sum is as small as possible, also among the runs of several sizes.
    """
    low, high = 0, sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    starts = greedy_cuts(sizes, low)
    while len(starts) < min(shards, len(sizes)):  # equal sizes can leave runs over
        runs = zip(starts, [*starts[1:], len(sizes)])
        start, end = max((r for r in runs if r[1] - r[0] > 1), key=lambda r: sum(sizes[r[0]:r[1]]))
        starts = sorted([*starts, (start + end) // 2])
    return starts


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """Gives each row of ``docs`` a shard and a slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus ``overhead``), text_crc32,
    shard (from 0) and slot (from 0 without gaps).  A null text counts as empty.
    Equal texts share a shard, so a text whose copies outweigh an even share has a
    larger shard to itself; the others share the rest evenly.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    cell = F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS)
    rows = written(docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), cell.alias("_cell")), "shard-sizes")
    cells = rows.groupBy("_cell").agg(F.sum("size").alias("size")).orderBy("_cell").toPandas()
    starts = minimax_cuts(cells["size"].tolist(), shards)
    first_cells = F.array(*[F.lit(int(cells["_cell"][i])) for i in starts]) if len(cells) else F.array(F.lit(0))
    shard = F.size(F.filter(first_cells, lambda first: first <= F.col("_cell"))) - 1
    placed = with_position(rows.withColumn("shard", shard.cast("int")),
                           ["shard", "_cell", "text_crc32", "doc_id"], "slot", within=["shard"])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def document_shards(spark, base_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return shard_by_bytes(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
