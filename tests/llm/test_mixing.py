from collections import defaultdict

import pytest

from reelrank.llm import mixing


def water_fill(sizes, weights, share, cap):
    """Shares out and reshares until no target is above its cap."""
    targets, open_ = {}, dict(sizes)
    left = share * sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] > cap * sizes[s]]
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        for s in full:
            targets[s] = cap * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_targets_and_takes(documents, odd_docs):
    for docs in (documents, odd_docs):
        rows = mixing.mix(docs, (5, 2, 1)).collect()
        again = mixing.mix(docs, (5, 2, 1)).collect()
        assert sorted(map(str, rows)) == sorted(map(str, again))
        assert len(rows) == docs.count()
        sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
        for r in rows:
            sizes[r.source] += r.size
            taken[r.source] += r.taken
            target[r.source] = r.target
            largest[r.source] = max(largest[r.source], r.size)
            assert r.taken in (0, r.size, 2 * r.size)
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        expected = water_fill(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
        for s in names:
            assert target[s] == pytest.approx(expected[s])
            assert abs(taken[s] - target[s]) <= largest[s] + 1


def test_documents_come_as_often_as_they_are_taken(documents, make_docs):
    counts = {r.doc_id: r.copies for r in mixing.mix(documents, (5, 2, 1)).collect() if r.copies}
    mixed = mixing.mixed_documents(documents, (5, 2, 1))
    assert mixed.columns == documents.columns
    got = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert {k: v for k, v in got.items() if k in counts} == counts
    assert mixing.mixed_documents(make_docs([]), (1,)).count() == 0
