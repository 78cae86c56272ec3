from collections import defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.sharding import minimax_cuts, shard_by_bytes


@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 4))
@settings(max_examples=200, deadline=None)
def test_largest_run_is_the_smallest_possible(sizes, shards):
    def largest(starts):
        return max(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)]))

    best = min(largest([0, *cut]) for n in range(min(shards, len(sizes)))
               for cut in combinations(range(1, len(sizes)), n))
    starts = minimax_cuts(sizes, shards)
    assert len(starts) <= shards and largest(starts) == best


def test_a_size_above_an_even_share_leaves_the_other_runs_even():
    for large in (50, 500, 5_000):
        sizes = [1] * 400 + [large] + [1] * 600
        starts = minimax_cuts(sizes, 40)
        runs = sorted(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)]))
        assert len(runs) == 40 and runs[-1] == large and runs[-2] <= 27
    assert minimax_cuts([5, 5, 5, 5], 3) in ([0, 1, 2], [0, 1, 3], [0, 2, 3])


def test_shards_are_even_and_keep_equal_texts_together(documents, odd_docs, make_docs):
    rows = shard_by_bytes(documents, 8).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    size, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 16
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= 1.15 * sum(size.values()) / 8
    assert shard_by_bytes(odd_docs, 40).count() == odd_docs.count()
    assert shard_by_bytes(make_docs([]), 40).count() == 0
