"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as many times over as it
may be repeated.  A document's virtual finish time is the number of words its
source has sent when the document ends, divided by the source's target.  All
queues are merged by finish time and cut where the word budget is spent, so
each source is served in proportion to its target at every point of the queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.text import free_name, words
from reelrank.operators.ordering import with_running_total
from reelrank.stored import written

# Source tables up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: ``weights`` dealt out in turn to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Adds ``target``: words wanted of each source (source, source_size, weight).

    ``share`` of all words is divided by weight.  No target exceeds ``max_epochs``
    times its source; what is cut off goes to the other sources by weight, again
    until none is above.  That ends with every uncut source at one level per unit
    of weight, so the sources are cut in order of size per weight.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    every = Window.partitionBy()
    before = Window.orderBy("_fill", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # What is left per unit of weight rises while sources are cut and falls after the last cut.
    return (sources.withColumn("_cap", cap).withColumn("_fill", F.col("_cap") / F.col("weight"))
            .withColumn("_left", left / weight_left)
            .withColumn("_level", F.max("_left").over(every))
            .select(*sources.columns, F.least("_cap", F.col("_level") * F.col("weight")).alias("target")))


def _shuffled(source: Column, doc_id: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed), doc_id, source).alias("_key"), doc_id.alias("doc_id")]


def _small(table: DataFrame) -> DataFrame:
    """A broadcast hint for the table of sources, if a count shows that it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def mix(docs: DataFrame, weights: tuple[float, ...], share: float = 1.5, max_epochs: int = 2,
        seed: int = 7) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Returns doc_id, source, size (words; 0 for a null text), source_size, target,
    copies (0 to ``max_epochs``), taken (size times copies) and the shuffle key.
    The order depends on ``seed``, id and source only, so reruns agree.  A null
    source is a source of its own.  Rows that repeat an id share its place and
    are taken one after another.  An empty table gives no rows.
    """
    sizes = written(docs.select(
        "source", *_shuffled(F.col("source"), F.col("doc_id"), seed),
        F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(cycled_weights(sources, weights), share, max_epochs), "mix-targets")
    queued = with_running_total(sizes, ["source", "_key", "doc_id", "size"], "size", "_sent", within=["source"])
    t = _small(targets.select(F.col("source").alias("_source"), "source_size", "target"))
    queued = written(queued.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-queue")

    finish = [F.try_divide(F.col("_sent") + F.lit(k) * F.col("source_size"), F.col("target")) for k in range(max_epochs)]
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # Nothing that finishes much after 1 can be within the budget; a document may end just past it.
    entries = (queued.where("size > 0 and target > 0")
               .select("size", F.explode(F.array(*finish)).alias("_finish"), "doc_id"))
    served = with_running_total(entries, ["_finish", "doc_id", "size"], "size", "_served")
    last = served.where(F.col("_served") <= F.lit(budget)).agg(F.max("_finish")).first()[0]
    copies = sum((F.coalesce(f <= F.lit(last), F.lit(False)).cast("int") for f in finish), F.lit(0))
    return (queued.withColumn("copies", copies)
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "taken", "_key"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], share: float = 1.5, max_epochs: int = 2,
                    seed: int = 7) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    A source's queue is cut at one place per round, so the texts need no join
    with a row per document: each is compared with its source's cuts.
    """
    taken = mix(docs, weights, share, max_epochs, seed)
    place = F.struct("_key", "doc_id")
    cuts = taken.groupBy("source").agg(*[
        F.max(F.when(F.col("copies") > k, place)).alias(f"_cut{k}") for k in range(max_epochs)])
    cuts = _small(written(cuts.withColumnRenamed("source", "_source"), "mix-cuts"))
    own = F.struct(*_shuffled(docs["source"], docs["doc_id"], seed))
    copies = sum((F.coalesce(own <= cuts[f"_cut{k}"], F.lit(False)).cast("int") for k in range(max_epochs)), F.lit(0))
    copy = free_name(docs, "_copy")
    return (docs.join(cuts, docs["source"].eqNullSafe(cuts["_source"]))
            .select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), copies)).alias(copy))
            .drop(copy))


def mixture(spark, base_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix(docs, (5, 2, 1)).select("doc_id", "size", "source_size", "target", "taken")
