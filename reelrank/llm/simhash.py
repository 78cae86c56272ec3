"""Near-duplicate documents by SimHash, joined by walking a binary trie with itself.

A text's fingerprint has 64 bits: each is set if more than half of the hashes of its
three-word shingles have it set.  Sorted fingerprints are a binary trie, where a node
is a stretch of equal leading bits.  The walk starts with the root beside itself and
goes down in pairs of nodes, adds up the bits in which the two differ, and leaves a
pair as soon as they differ in more than allowed.

The trie is dealt to tasks by the pigeonhole principle: fingerprints that differ in at
most three bits agree in one of four blocks of bits, so each block's values make small
tries of their own.  Where many fingerprints share a value, as among near copies of one
text, the remaining bits are divided again, until no group is large.  A group of copies
with equal fingerprints is a single leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrow_text import chunks
from reelrank.llm.near_dedup import components
from reelrank.stored import written

BITS = 64
SHINGLE = 3
HASH_SEED = 42
MOST_DIFFERING = 3
LARGEST_GROUP = 1 << 11  # fingerprints that one walk compares; larger groups are divided
_ROWS_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text; 0 without words."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[SHINGLE:] or starts[-1:]
    count = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(ends), _ROWS_AT_ONCE):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b - 1], HASH_SEED)
                           for a, b in zip(starts[i:i + _ROWS_AT_ONCE], ends[i:i + _ROWS_AT_ONCE])])
        count += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(ends)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        prints = np.array([fingerprint(t or b"") for t in texts], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])


def _united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest member of each row's class, after rows ``a`` and ``b`` are linked."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]


def trie_classes(prints: np.ndarray, group: np.ndarray, most: int = MOST_DIFFERING) -> np.ndarray:
    """For each fingerprint the first row of its class, linked by at most ``most`` differing bits.

    Rows are ordered by ``group`` and fingerprint, each fingerprint once in a group;
    only rows of one group are compared.
    """
    n = len(prints)
    root = np.arange(n)
    new = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    tries = np.stack((new, np.append(new[1:], n)))
    set_before: dict[int, np.ndarray] = {}  # by depth: rows before each row that have the bit set
    # Pairs of nodes: start and end of the one, start and end of the other, bits in which they differ.
    todo = [(0, np.concatenate((tries, tries, np.zeros((1, len(new)), dtype=np.int64))))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differing = pairs
        single = (a_end - a == 1) & (b_end - b == 1)  # one leaf below each: the rest of the way is a comparison
        i, j = a[single], b[single]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= most
        root = _united(root, i[near], j[near])
        a, a_end, b, b_end, differing = pairs[:, ~single]
        if not len(a):
            continue
        if depth not in set_before:
            set_before[depth] = np.append(0, np.cumsum(prints >> np.uint64(BITS - 1 - depth) & np.uint64(1)).astype(np.int64))
        ones = set_before[depth]
        a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        below = [(a, a_cut, b, b_cut, differing), (a_cut, a_end, b_cut, b_end, differing),
                 (a, a_cut, b_cut, b_end, differing + 1)]
        other = a != b  # a node beside itself has its two branches side by side only once
        below.append(tuple(x[other] for x in (a_cut, a_end, b, b_cut, differing + 1)))
        pairs = np.concatenate([np.stack(x) for x in below], axis=1)
        a, a_end, b, b_end, differing = pairs
        on = (a < a_end) & (b < b_end) & (differing <= most) & ((a != b) | (a_end - a > 1))
        todo.append((depth + 1, pairs[:, on]))
    return root


def _linked(most: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A link from each fingerprint to the first of its class, for whole groups at a time."""
        def links(prints: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
            root = trie_classes(prints.view(np.uint64), group, most)
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays(
                [pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(np.stack([batch[c].to_numpy() for c in ("print", "mask", "value")]))
            if sum(x.shape[1] for x in waiting) < _ROWS_AT_ONCE:
                continue
            rows = np.concatenate(waiting, axis=1)
            group = _numbered(rows)
            whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
            if whole:
                yield links(rows[0, :whole], group[:whole])
            waiting = [rows[:, whole:]]
        if waiting and waiting[0].shape[1]:
            rows = np.concatenate(waiting, axis=1)
            yield links(rows[0], _numbered(rows))
    return link


def _numbered(rows: np.ndarray) -> np.ndarray:
    """The number of each row's group, a stretch of equal mask and value."""
    return np.append(0, np.cumsum((rows[1:, 1:] != rows[1:, :-1]).any(axis=0)))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def finer_masks(mask: int, most: int = MOST_DIFFERING) -> list[int]:
    """``mask`` with one of ``most`` + 1 blocks of its free bits added each time."""
    free = [1 << i for i in reversed(range(BITS)) if not mask >> i & 1]
    cuts = [len(free) * i // (most + 1) for i in range(most + 2)]
    return [mask | sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _groups(prints: DataFrame, most: int, largest: int) -> DataFrame:
    """print, mask and value: fingerprints that agree in a mask's bits, in groups of at most ``largest``.

    Any two fingerprints that differ in at most ``most`` bits share a group.
    """
    masks, done, mask = [0], None, F.lit(0).cast("bigint")
    rows = prints.select("print")
    while True:
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(_signed(m)).cast("bigint"), F.array(*[F.lit(_signed(f)).cast("bigint") for f in finer_masks(m, most)]))])
        masks = sorted({f for m in masks for f in finer_masks(m, most)})
        rows = (rows.select("print", F.explode(F.element_at(finer, mask)).alias("mask"))
                .withColumn("value", F.col("print").bitwiseAND(F.col("mask"))))
        mask = F.col("mask")
        crowded = written(rows.groupBy("mask", "value").count().where(F.col("count") > largest)
                          .select("mask", "value"), "crowded")
        if crowded.isEmpty():
            return rows if done is None else done.union(rows)
        small = rows.join(crowded, ["mask", "value"], "left_anti").select("print", "mask", "value")
        done = small if done is None else done.union(small)
        rows = written(rows.join(crowded, ["mask", "value"], "left_semi").select("print", "mask"), "divided")


def simhash_components(docs: DataFrame, most: int = MOST_DIFFERING, largest: int = LARGEST_GROUP) -> DataFrame:
    """The fingerprint and component of each row of ``docs``.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links of at most ``most`` differing bits lead to.  A text without words,
    null included, has the fingerprint 0 and is linked like any other.  Null ids count
    only where a component has no other.  An empty table gives no rows.  ``largest``
    changes how the work is divided, not the result; it is at least 2 ** ``most``.
    """
    if largest < 1 << most:
        raise ValueError(f"largest must be at least {1 << most}")
    rows = written(docs.select(F.col("doc_id").cast("bigint"), "text")
                   .mapInArrow(_fingerprints, "doc_id bigint, print bigint"), "fingerprints")
    prints = written(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    groups = _groups(prints, most, largest).repartition("mask", "value").sortWithinPartitions(
        "mask", "value", F.shiftrightunsigned("print", 1), "print")
    links = written(groups.select("print", "mask", "value").mapInArrow(_linked(most), "a bigint, b bigint"), "links")
    labels = components(links.distinct())
    named = labels.join(prints, labels["node"] == prints["print"]).select("print", "label", "first")
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    joined = written(named.join(smallest, "label").select("print", "component_id"), "linked-prints")
    ids = (prints.join(joined, "print", "left")
           .select(F.col("print").alias("_print"), F.coalesce("component_id", "first").alias("component_id")))
    return (rows.join(ids, F.col("print") == F.col("_print"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def similar_fingerprints(spark, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its component of near-duplicates."""
    return simhash_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
