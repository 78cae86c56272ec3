"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote, and returns the documents that go
on; the last returns where every piece of every document lies.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.exact_dedup import without_copies
from reelrank.llm.mixing import mixed_documents
from reelrank.llm.near_dedup import without_near_duplicates
from reelrank.llm.packing import packed_documents
from reelrank.llm.quality import good_documents
from reelrank.stored import written

# Turns of service given to the sources, in order of their names.
SOURCE_WEIGHTS = (5, 2, 1)


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixed_documents(docs, SOURCE_WEIGHTS)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` below ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
