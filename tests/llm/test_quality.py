import math
import os
import re
from collections import Counter

from reelrank.llm import quality
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    """The base counts, word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n_symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), len(covered), failed


def measured(docs):
    rows = quality.judge(m := quality.measure(docs), quality.language_references(m))
    return rows.select("doc_id", "text", "_quality.*").collect()


def test_counts_match_a_word_by_word_version(documents, odd_docs):
    for docs in (documents, odd_docs):
        rows = measured(docs)
        assert len(rows) == docs.count()
        for r in rows:
            assert expected_counts(r.text) == (
                r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            assert not (r.kept and r.base_failed)


def test_good_texts_stay_and_most_junk_goes(spark, documents):
    labels = spark.read.parquet(os.path.join(data_root(), "sf0.01", "labels.parquet"))
    quality_of = {r.doc_id: r.quality for r in labels.collect()}
    kept = {0: [], 1: []}
    for r in measured(documents):
        if r.doc_id in quality_of and not r.base_failed and r.n_words >= 50:
            kept[quality_of[r.doc_id]].append(r.kept)
    assert sum(kept[1]) >= 0.99 * len(kept[1])
    assert sum(kept[0]) <= 0.1 * len(kept[0])


def test_distance_is_zero_for_equal_and_one_for_disjoint_shares(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(*[quality.jensen_shannon(F.array(*map(F.lit, p)), q) for p, q in (
        ([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [0.5, 0.5]))]).first()
    m = 0.5 * (math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25))
    assert [round(x, 9) for x in row] == [0, 1, round(math.sqrt(m), 9)]


def test_filter_keeps_columns_and_takes_an_empty_table(documents, make_docs):
    kept = quality.good_documents(documents)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
    assert quality.good_documents(make_docs([])).count() == 0


def test_a_language_without_reference_only_meets_the_base_rules(spark, documents):
    from pyspark.sql import functions as F
    # A made-up text in Polish capitals, far from every reference, under three labels.
    polish = " ".join(f"SLOWO{chr(65 + i % 24)}{chr(65 + i // 24)}" for i in range(80))
    rows = spark.createDataFrame([(-1, polish, "pl"), (-2, polish, None), (-3, polish, "en"), (-4, "SLOWO", "pl")],
                                 "doc_id long, text string, lang string")
    docs = documents.select("doc_id", "text", "lang").unionByName(rows)
    kept = {r.doc_id for r in quality.good_documents(docs).where(F.col("doc_id") < 0).collect()}
    assert kept == {-1}
