import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root

CLASHING = ["node", "_id", "_hash", "_content", "_copy", "_copy_", "_source", "_cut0", "label", "key", "size", "kept"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_end_in_full_windows(spark, tmp_path, folder):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    docs.withColumns({c: F.lit(c) for c in CLASHING}).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    texts = {r.doc_id: r.text for r in docs.collect()}
    used = {p.doc_id for p in pieces}
    assert used <= set(texts) and len(used) > len(texts) / 2
    assert len({texts[i] for i in used}) == len(used)


def test_stages_keep_columns_and_accept_an_empty_table(spark, tmp_path, odd_docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_docs, str(tmp_path)).columns == odd_docs.columns
    odd_docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
