"""Ranked lexical search of a stated set of items over all documents, by classes of equal bags.

A document only matters through its counts of the items' terms and its length
allowance m.  Documents that agree in both form a class: classes are found by a hash
and told apart by their whole vectors.  Each class is scored once for every item, and
its members, in order of their ids, share the score.  A text with any number of copies
costs no more than one.

With N documents that hold a term, L terms in all of them, n in one, df documents with
a term and tf occurrences in a document, all but w in whole numbers that round down:

    w     = floor(1000 ln((2 N + 2) / (2 df + 1)))
    m     = 100 - 25 + 25 n N / L
    score = sum over the item's terms of w * (10^9 tf / (1000 tf + 12 m))
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.arrow_text import chunks
from reelrank.stored import written

RESULTS = 20
ITEMS_AT_ONCE = 1000  # items searched for in one pass over the documents
_CELLS_AT_ONCE = 1 << 21
_LAST = np.iinfo(np.int64).max
# Letters and digits stay, A-Z as a-z; so does every byte of a character beyond ASCII.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | bytes | None) -> list[bytes]:
    """All terms of a text in order, repeats included."""
    text = text.encode() if isinstance(text, str) else text or b""
    return text.translate(_TERM_BYTES).split()


def _bags(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n, terms, counts = [], [], []
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                all_terms = terms_of(text)
                known = np.array([vocabulary[t] for t in all_terms if t in vocabulary], dtype=np.int32)
                found, times = np.unique(known, return_counts=True)
                n.append(len(all_terms))
                terms.append(found)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])
    return count


@dataclass
class Items:
    """Items by term: those that hold term t lie from ``start[t]`` to ``start[t + 1]``."""

    start: np.ndarray
    item: np.ndarray
    weight: np.ndarray  # w times the term's occurrences in the item
    ids: list[int | None]

    def scores(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, n_rows: int) -> np.ndarray:
        """Scores (rows x items) of rows that hold ``term`` with ``value``."""
        times = self.start[term + 1] - self.start[term]
        at = np.arange(times.sum()) + np.repeat(self.start[term] - np.cumsum(times) + times, times)
        out = np.zeros(n_rows * len(self.ids), dtype=np.int64)
        np.add.at(out, np.repeat(row * len(self.ids), times) + self.item[at], np.repeat(value, times) * self.weight[at])
        return out.reshape(n_rows, len(self.ids))


def _best(items: Items, k: int):
    """The ``k`` best classes of each item in a task, equal scores by their first members."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = len(items.ids)
        least = np.ones(n_items, dtype=np.int64)  # a lower score can't enter an item's list
        item, score, first = (np.zeros(0, dtype=np.int64) for _ in range(3))
        members = pa.array([], pa.list_(pa.int64()))
        for batch in batches:
            terms, counts = batch["terms"], batch["counts"]
            size = terms.value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), size)
            term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            value = 10 ** 9 * tf // (1000 * tf + 12 * np.repeat(batch["m"].to_numpy(), size))
            ids = pa.compute.list_element(batch["members"], 0)
            ids = ids.fill_null(_LAST).to_numpy()
            cells = n_items + np.bincount(row, items.start[term + 1] - items.start[term], batch.num_rows)
            cuts = np.flatnonzero(np.diff(np.cumsum(cells) // _CELLS_AT_ONCE)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                here = slice(*np.searchsorted(row, (a, b)))
                scores = items.scores(row[here] - a, term[here], value[here], b - a)
                if b - a > k:
                    least = np.maximum(least, np.partition(scores, b - a - k, axis=0)[b - a - k])
                r, i = np.nonzero(scores >= least)
                item, score = np.append(item, i), np.append(score, scores[r, i])
                first, members = np.append(first, ids[a + r]), pa.concat_arrays([members, batch["members"].take(pa.array(a + r))])
                order = np.lexsort((first, -score, item))
                place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
                order = order[place < k]
                item, score, first, members = item[order], score[order], first[order], members.take(pa.array(order))
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([items.ids[i] for i in item], pa.int64()), pa.array(score), members],
            ["item", "item_id", "score", "members"])
    return best


def _classes(bags: DataFrame, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """Each distinct (m, terms, counts) once, with the first ``k`` ids that have it: no list needs more."""
    m = F.expr(f"100 - 25 + ((25 * n * {n_documents}L) div {n_terms}L)")
    same = ["hash", "m", "terms", "counts"]
    order = Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last())
    return (bags.where("size(terms) > 0").withColumn("m", m).withColumn("hash", F.xxhash64("m", "terms", "counts"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .groupBy(*same).agg(F.sort_array(F.collect_list(F.struct("place", "doc_id")))["doc_id"].alias("members"))
            .select("m", "terms", "counts", "members"))


def _search(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    """The lists of a bounded number of items; None if neither they nor the documents have terms."""
    held = [Counter(terms_of(i["text"])) for i in items]
    vocabulary = {t: at for at, t in enumerate(sorted(set().union(*held)))}
    if not vocabulary:
        return None
    bags = written(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _bags(vocabulary), "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"), "bags")
    n_documents, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_documents:
        return None
    having = np.zeros(len(vocabulary), dtype=np.int64)  # at most one row for each of the items' terms
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[row["term"]] = row["count"]
    w = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in having]
    by_term = sorted((vocabulary[t], i, times * w[vocabulary[t]]) for i, c in enumerate(held) for t, times in c.items())
    term, item, weight = (np.array(x, dtype=np.int64) for x in zip(*by_term))
    index = Items(np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, weight, [i["item_id"] for i in items])
    found = (_classes(bags, n_documents, n_terms, k)
             .mapInArrow(_best(index, k), "item bigint, item_id bigint, score bigint, members array<bigint>"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.select("item", "item_id", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """item_id, rank, doc_id and score: the ``k`` highest-scoring rows of ``docs`` for each item.

    ``items`` has item_id and text; repeated rows count once.  Ranks start at 1; equal
    scores follow doc_id, null last.  Scores of 0 are left out, so an item without
    terms, null included, has no rows, and neither has an empty table.  Rows of ``docs``
    that repeat an id are ranked each for itself.  Items are searched for in blocks of
    about ``ITEMS_AT_ONCE``, each in one pass over the documents.
    """
    items = items.select(F.col("item_id").cast("bigint"), "text").distinct()
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    result = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search(docs, rows, k)
        result = result if found is None else result.union(found)
    return result


def benchmark_matches(spark, base_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to find texts that leaked from it."""
    return search(*(spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark")))


def reference_sql() -> str:
    """What :func:`benchmark_matches` returns, scored document by document in DuckDB's SQL."""
    return (resources.files("reelrank.llm") / "lexical_search.sql").read_text(encoding="utf-8")
