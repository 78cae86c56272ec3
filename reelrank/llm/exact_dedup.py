"""Exact deduplication that one very frequent text cannot slow down.

Only digests that occur more than once can hide copies, so only their texts are
compared.  That happens in three stages: inside each task, then in groups
salted by the task's number, then over all salts.  Each stage groups by the
whole normalised text beside its digest, so texts are only ever merged when all
their characters agree.  A text with any number of copies reaches the last
stage as one row per salt.  Its rows don't meet in one task afterwards either, when each
looks up its group: the few very large groups go to where the rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import free_name, without_space
from reelrank.stored import written

SALTS = 64
# Rows of one text beyond which they stay where they are when they look up their group.
# There is at most one such text for each million documents, so all of them can be broadcast.
LARGE_GROUP = 1_000_000


def _with_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str, large: int) -> DataFrame:
    """``rows`` joined with ``groups`` ("inner" or "left"), without gathering the rows of any large group."""
    hot = F.broadcast(groups.where(F.col(size) > large))
    others = rows.join(hot.select(*keys), keys, "left_anti").join(groups.where(F.col(size) <= large), keys, how)
    return rows.join(hot, keys).unionByName(others)


def mark_copies(docs: DataFrame, salts: int = SALTS, large: int = LARGE_GROUP) -> DataFrame:
    """Finds the row that stands for each group of equal texts: one row per row of ``docs``.

    Texts are equal when they agree after white space is deleted; a null text
    counts as empty.  The longest original stays, then the smallest id.  Returns
    doc_id, keep_id, group_size, kept, text_sha256 of the normalised text and
    text_hash of the original.  Rows that repeat an id and its text are all marked
    kept.  A null id loses to any other of the same length.  An empty table gives
    no rows.
    """
    content = without_space(F.col("text"))
    rows = written(docs.select("doc_id", content.alias("_content"), F.xxhash64("text").alias("text_hash"))
                   .select("doc_id", "text_hash", F.sha2("_content", 256).alias("text_sha256"),
                           F.xxhash64("_content").alias("_check")), "text-digests")
    frequent = written(rows.groupBy("text_sha256").count().where("count > 1"), "repeated-digests")
    candidates = (_with_groups(rows.select("doc_id", "text_sha256"), frequent, ["text_sha256"], "count", "inner", large)
                  .select(F.col("doc_id").alias("_id")).distinct())

    best = F.struct(F.length(F.coalesce("text", F.lit(""))).alias("n_code_points"), (-F.col("doc_id")).alias("minus_id"))
    salted = (docs.join(candidates, docs["doc_id"].eqNullSafe(candidates["_id"]), "left_semi")
              .select(content.alias("_content"), best.alias("_best"), (F.spark_partition_id() % salts).alias("_salt"))
              .groupBy(F.sha2("_content", 256).alias("text_sha256"), "_content", "_salt")
              .agg(F.max("_best").alias("_best"), F.count(F.lit(1)).alias("_n")))
    groups = (salted.groupBy("text_sha256", "_content").agg(F.max("_best").alias("_best"), F.sum("_n").alias("_n"))
              .where("_n > 1")
              .select("text_sha256", F.xxhash64("_content").alias("_check"),
                      (-F.col("_best.minus_id")).alias("keep_id"), F.col("_n").alias("group_size")))
    # The rows find their group by two digests: other content would have to agree in both.
    grouped = F.col("group_size").isNotNull()
    return (_with_groups(rows, written(groups, "copy-groups"), ["text_sha256", "_check"], "group_size", "left", large)
            .withColumn("keep_id", F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "text_hash"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; repeated rows stay once."""
    marked = written(mark_copies(docs), "copies")
    drop = written(marked.where("not kept").select("doc_id", "text_hash").distinct(), "dropped-copies")
    again = written(marked.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
                    .select("doc_id").distinct(), "repeated-rows")
    stays = docs.join(drop, docs["doc_id"].eqNullSafe(drop["doc_id"])
                      & (F.xxhash64(docs["text"]) == drop["text_hash"]), "left_anti")
    if again.isEmpty():
        return stays
    repeated, content = stays["doc_id"].eqNullSafe(again["doc_id"]), free_name(docs, "_content")
    once = (stays.join(again, repeated, "left_semi")
            .withColumn(content, without_space(F.col("text"))).dropDuplicates(["doc_id", content]))
    return stays.join(again, repeated, "left_anti").unionByName(once.drop(content))


def exact_copies(spark, base_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return mark_copies(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("text_hash")
