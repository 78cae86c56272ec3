import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm.near_dedup import (_may_be_similar, dart_signatures, near_duplicates, shingles,
                                     without_near_duplicates)


def bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / max(a.total() + b.total() - shared, 1)


def brute_force_classes(rows):
    """Classes by comparing every pair that shares a shingle."""
    bags = [bag(r.text) for r in rows]
    having, label = {}, list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, b in enumerate(bags):
        near = Counter(j for s in b for j in having.get(s, ()))
        for j in near:
            if similarity(b, bags[j]) >= 0.8:
                label[root(i)] = root(j)
        for s in b:
            having.setdefault(s, []).append(i)
    return [root(i) for i in range(len(rows))]


def test_classes_match_comparing_all_pairs(documents):
    rows = documents.collect()
    classes = {r.doc_id: r.class_id for r in near_duplicates(documents).collect()}
    expected = {}
    for r, root in zip(rows, brute_force_classes(rows)):
        expected.setdefault(root, []).append(r.doc_id)
    assert len(classes) == len(rows) and any(len(ids) > 1 for ids in expected.values())
    wrong = [ids for ids in expected.values() if {classes[i] for i in ids} != {min(ids)}]
    assert len(wrong) <= 0.002 * len(expected)


def test_signatures_agree_as_often_as_the_weighted_sets():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 1 << 62, 60).astype(np.uint64)
    a, b = rng.integers(1, 6, 60), rng.integers(1, 6, 60)
    k = 20_000
    s = dart_signatures(np.repeat([0, 1], 60), np.tile(elements, 2), np.concatenate((a, b)), 2, k)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_shingles_count_windows():
    row, _, weight = shingles(pa.array(["a b c d e f", "x", None, "", "a a a a a a a"]))
    assert row.tolist() == [0, 0, 1, 4] and weight.tolist() == [1, 1, 1, 3]


def test_odd_rows(odd_docs, make_docs):
    classes = near_duplicates(odd_docs)
    assert classes.count() == odd_docs.count()
    assert {r.class_id for r in classes.where("doc_id in (5, 6)").collect()} == {5}
    assert without_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_duplicates(make_docs([])).count() == 0


def test_rows_sharing_an_id_are_dropped_by_their_own_text(make_docs):
    copied, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("word", "other"))
    docs = make_docs([(1, copied, None, None), (None, copied + " end", None, None), (None, other, None, None),
                      (2, copied + " stop", None, None), (2, "a text of its own with the same id", None, None),
                      (3, other + " end", None, None), (3, other + " stop", None, None)])
    left = sorted((r.doc_id or 0, r.text[:5]) for r in without_near_duplicates(docs).collect())
    assert left == [(1, "word0"), (2, "a tex"), (3, "other")]


@pytest.mark.parametrize("copies", [40, 400])
def test_copies_of_one_text_are_one_class(make_docs, copies):
    """Made-up texts: copies are similar to the original (0.84), but not to each other (0.7)."""
    rng = np.random.default_rng(copies)
    words = [f"word{i}" for i in range(300)]
    rows = [(copies, " ".join(words), None, None)]
    for i in range(copies):
        changed = list(words)
        for k in rng.permutation(29)[:5] * 10 + 7:
            changed[k] = f"new{i}x{k}"
        rows.append((i, " ".join(changed), None, None))
    found = near_duplicates(make_docs(rows)).collect()
    assert {r.class_id for r in found} == {0}


def test_candidates_hold_every_similar_pair(spark):
    """Made-up sets around one text, each with its own number of changes, in classes of their own."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(120):
        words = [f"word{k}" for k in range(rng.integers(80, 100))]
        for k in rng.integers(0, len(words), rng.integers(0, 5)):
            words[k] = f"new{rng.integers(0, 40)}"
        rows.append((bytes([i]), " ".join(words)))
    texts = spark.createDataFrame(rows, "node binary, text string")
    nodes = texts.select("node", F.col("node").alias("label"), F.lit(1).alias("class_size"))
    found = {(r.a[0], r.b[0]) for r in _may_be_similar(nodes, texts, 0.8).collect()}
    bags = [bag(text) for _, text in rows]
    similar = {(i, j) for i in range(120) for j in range(i + 1, 120) if similarity(bags[i], bags[j]) >= 0.8}
    assert similar and similar <= found
