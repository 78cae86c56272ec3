import re

import numpy as np
import pytest
import xxhash

from reelrank.llm.simhash import fingerprint, simhash_components, trie_classes


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(len(words) - 2, min(len(words), 1)))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes_of_all_pairs(prints):
    prints, root = np.array(prints, dtype=np.uint64), list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= 3):
            a, b = sorted((find(i), find(i + 1 + int(j))))
            root[b] = a
    return [find(i) for i in range(len(prints))]


def crowd(rng, n, spread):
    """Fingerprints around a few centres, each with up to ``spread`` bits changed."""
    centres = rng.integers(0, 1 << 63, 5, dtype=np.uint64) * np.uint64(2)
    out = centres[rng.integers(0, 5, n)]
    for _ in range(spread):
        out ^= np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64)
    return out


def test_trie_walk_matches_all_pairs():
    rng = np.random.default_rng(3)
    for spread in (1, 4, 9):
        prints = np.unique(np.append(crowd(rng, 700, spread), np.uint64([0, 1, (1 << 64) - 1])))
        assert trie_classes(prints, np.zeros(len(prints))).tolist() == classes_of_all_pairs(prints)


def test_fingerprints():
    for text in ("", " \n", "One", "one two", "A b C d\te\x0bf É\x85g \x1ch", "a a a a a a"):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("largest", [8, 2048])
def test_components_match_all_pairs(documents, odd_docs, largest):
    for docs in (documents, odd_docs):
        rows = docs.collect()
        prints = [plain_fingerprint(r.text) for r in rows]
        smallest = {}
        roots = classes_of_all_pairs(prints)
        for r, root in zip(rows, roots):
            smallest[root] = min((i for i in (smallest.get(root), r.doc_id) if i is not None), default=None)
        expected = sorted((r.doc_id or -1, f"{p:016x}", smallest[root]) for r, p, root in zip(rows, prints, roots))
        found = simhash_components(docs, largest=largest).collect()
        assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in found) == expected


def test_crowded_values_are_divided_without_losing_links(spark):
    """Fingerprints stand in for texts here."""
    from reelrank.llm import simhash

    prints = np.unique(crowd(np.random.default_rng(5), 3000, 5))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    groups = simhash._groups(frame, 3, 16)
    assert groups.groupBy("mask", "value").count().agg({"count": "max"}).first()[0] <= 16
    together = {tuple(sorted(g)) for g in groups.groupBy("mask", "value").agg({"print": "collect_list"}).toPandas().iloc[:, 2]}
    shared = {(a, b) for g in together for i, a in enumerate(g) for b in g[i + 1:]}
    signed = np.sort(prints.view(np.int64))
    for i, p in enumerate(signed):
        near = signed[i + 1:][np.bitwise_count(signed.view(np.uint64)[i + 1:] ^ np.uint64(int(p) & (1 << 64) - 1)) <= 3]
        assert all((int(p), int(q)) in shared for q in near)


def test_empty_table(make_docs):
    assert simhash_components(make_docs([])).count() == 0
