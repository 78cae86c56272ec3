"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set: its five-word shingles, each weighing its number
of occurrences.  Darts, drawn from hashes of a shingle alone, fall into the
region a shingle spans by its weight; each dart has an arrival time and one of
the signature's coordinates.  A coordinate keeps its earliest dart.  Two
documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity, and only about k log k darts are thrown for k coordinates.

Documents that agree in all coordinates of a band share a bucket.  Every member meets
the bucket's host, the one that shares buckets with most documents: an original rather
than one of its copies.  Candidates grow with the documents and not with their pairs.
Signatures rule out most pairs that are not similar; texts decide the rest: a link needs
an exact similarity of the threshold.  Linked documents form a class.

Documents that still share a bucket with another class are then joined exactly.  Of two
similar sets, ordered by how rare their elements are, the first elements must overlap
(prefix filtering: Bayardo, Ma and Srikant, "Scaling up all pairs similarity search",
WWW 2007; the bound by position: Xiao et al., "Efficient similarity joins for near
duplicate detection", WWW 2008).  What a copy changed is rare, so copies that differ too
much meet on nothing, however many they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.arrow_text import chunks, mix, word_hashes
from reelrank.stored import written

SHINGLE = 5
BANDS, ROWS = 25, 5  # two documents of similarity 0.8 miss each other in all bands once in 20,000 times
# Of all coordinates, documents of similarity 0.8 agree in fewer once in ten million times.
LEAST_AGREEING = 0.6
SIZE_STEP = 1.05  # sets are compared by bands of size, each so much wider than the one before
FILTER_BITS = 1 << 26  # 8 MB, the bound of what is broadcast to find candidates' texts
# Arrival times are compared in steps: processors may differ in a logarithm's last bit.
_STEPS = 2.0 ** 40


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, weight) of a text column, ordered by row and shingle.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words, first = word_hashes(column)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the text's end
    padded = np.concatenate((words, np.zeros(SHINGLE, dtype=np.uint64)))
    value = np.zeros(len(words), dtype=np.uint64)
    for k in range(SHINGLE):
        value = mix(value + np.where(left > k, padded[k:k + len(words)], np.uint64(k + 1)))
    whole = (left >= SHINGLE) | (np.arange(len(words)) == np.repeat(first[:-1], counts))
    row, value = row[whole], value[whole]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return row[at], value[at], np.diff(np.append(at, len(row)))


def _cells(row: np.ndarray, element: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell): an element of weight w as w elements of weight 1."""
    row = np.repeat(row, weight)
    copy = np.arange(len(row)) - np.repeat(np.cumsum(weight) - weight, weight)
    return row, mix(np.repeat(element, weight) + copy.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def dart_signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n_rows: int, k: int) -> np.ndarray:
    """For each row, the arrival time of the earliest dart in each of ``k`` coordinates.

    Weights are whole numbers from 1.  Rows without elements keep the value -1.
    """
    # An element's region is made of unit cells, each with a stream of darts of its own.
    row, cell = _cells(row, element, weight)
    total = np.bincount(row, minlength=n_rows)
    earliest = np.full(n_rows * k, np.inf)
    until = (k * np.log(k) + 2 * k) / np.maximum(total, 1)  # that many darts are expected in a row
    missing = total > 0
    while missing.any():
        here = missing[row]
        r, c, time, n = row[here], cell[here], np.zeros(here.sum()), 0
        while len(r):
            n += 1
            draw = mix(c + np.uint64(n * 0x9E3779B97F4A7C15 % (1 << 64)))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53)
            on = time < until[r]
            r, c, time = r[on], c[on], time[on]
            coordinate = mix(draw[on] ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(k)
            np.minimum.at(earliest, r * k + coordinate.astype(np.int64), time)
        missing &= np.isinf(earliest.reshape(n_rows, k)).any(axis=1)  # throw on where a coordinate is empty
        until[missing] *= 2
    earliest[np.isinf(earliest)] = -1 / _STEPS
    return np.round(earliest.reshape(n_rows, k) * _STEPS).astype(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        row, element, weight = shingles(batch["text"])
        signature = dart_signatures(row, element, weight, batch.num_rows, BANDS * ROWS).astype(np.uint64)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
        for i in range(ROWS):
            band = mix(band + signature[:, i::ROWS])
        has_words = np.bincount(row, minlength=batch.num_rows) > 0
        lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(has_words * BANDS)).astype(np.int32), band[has_words].ravel().view(np.int64))
        sketch = (mix(signature) & np.uint64(255)).astype(np.uint8)  # a byte for each coordinate
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * sketch.shape[1]
        sketches = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(sketch)])
        yield pa.RecordBatch.from_arrays([batch["node"], lists, sketches], ["node", "bands", "sketch"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        row, cell = _cells(*shingles(batch["text"]))
        ends = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.ListArray.from_arrays(ends, cell.view(np.int64))], ["node", "elements"])


def _agreeing(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                    for c in ("sketch", "other_sketch"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))
    return compare


def _similar(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            a, b = shingles(batch["text"]), shingles(batch["other_text"])
            row, element = np.concatenate((a[0], b[0])), np.concatenate((a[1], b[1]))
            weight = np.concatenate((a[2], b[2]))
            order = np.lexsort((element, row))
            row, element, weight = row[order], element[order], weight[order]
            twin = (row[1:] == row[:-1]) & (element[1:] == element[:-1])
            shared = np.bincount(row[1:][twin], np.minimum(weight[1:], weight[:-1])[twin], batch.num_rows)
            total = np.bincount(row, weight, batch.num_rows)
            linked = shared >= threshold * (total - shared) - 1e-9
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked))
    return compare


def _possible(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``node`` may be in ``wanted``, which has each node once: none is missed.

    A bitmap of hashed nodes travels to the rows, so most texts need no shuffle.  Its
    size is fixed: hundreds of millions of nodes fill it, and then more rows pass.
    """
    chunk = 1 << 15  # bits in one row of the bitmap
    slot = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    place = slot % chunk
    bitmap = wanted.groupBy(F.floor(slot / chunk).alias("_chunk")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmap), (F.floor(slot / chunk) == F.col("_chunk")) & (F.getbit(byte, place % 8) == 1))
            .select(*rows.columns))


def components(edges: DataFrame) -> DataFrame:
    """node and label for every node of ``edges`` (a, b): the smallest node it is connected with.

    Each round takes the smallest label around a node, then that label's own label.
    """
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = written(edges.select(F.explode(F.array(there, back)).alias("edge")).select("edge.*"), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        step = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = written(nearer.join(step, "label", "left").select(
            "node", "old", F.coalesce("further", "label").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("old != label").isEmpty():
            return labels


def _pairs(met: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of ``node`` and ``other``."""
    return (met.where("node != other")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _with_hosts(buckets: DataFrame) -> DataFrame:
    """Pairs of each member with its bucket's host; ``buckets`` has node, key and the bucket's size."""
    met = buckets.groupBy("node").agg(F.sum("size").alias("met"))
    hosts = buckets.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("other"))
    return _pairs(buckets.join(hosts, "key"))


def _unsettled(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """node, label and class_size of the documents that share a bucket with another class."""
    members = buckets.join(labels, "node", "left").select("node", "key", F.coalesce("label", "node").alias("label"))
    parted = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    nodes = written(members.join(parted.select("key"), "key").select("node", "label").distinct(), "unsettled")
    return nodes.join(nodes.groupBy("label").agg(F.count(F.lit(1)).alias("class_size")), "label")


def _may_be_similar(nodes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``nodes`` (node, label, class_size) of different labels, with all that reach the threshold.

    Sets of n and m elements are similar if they share ``share * (n + m)``.  So many must
    follow the first shared element in either set, or be it.
    """
    share = threshold / (1 + threshold)
    wanted = nodes.select("node")
    held = written(_possible(texts, wanted).join(wanted, "node").dropDuplicates(["node"])
                   .mapInArrow(_elements, "node binary, elements array<bigint>"), "elements")
    single = held.select("node", F.size("elements").alias("n"), F.explode("elements").alias("element"))
    often = single.groupBy("element").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # Elements that only one set has come first, and no pair meets on them: it is enough to count them.
    of_node = Window.partitionBy("node")
    left = (F.count(F.lit(1)).over(of_node) - F.row_number().over(of_node.orderBy("times", "element")) + 1).alias("left")
    band = F.floor(F.log("n") / math.log(SIZE_STEP) + 1e-9)
    placed = (single.join(often, "element").select("node", "n", "element", left)
              .where(F.col("left") >= threshold * F.col("n") - 1e-6).join(nodes, "node"))
    shorter = placed.where(F.col("left") >= 2 * share * F.col("n") - 1e-6).withColumns({
        "band": band, "longer": F.lit(False)})
    smallest = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("band")) - 1e-3, threshold * F.col("n"))
    lowest = F.floor(F.log(threshold * F.col("n")) / math.log(SIZE_STEP) - 1e-9)
    longer = (placed.withColumn("band", F.explode(F.sequence(lowest, band)))
              .where(F.col("left") >= share * (F.col("n") + smallest) - 1e-6).withColumn("longer", F.lit(True)))
    prefixes = written(longer.unionByName(shorter), "prefixes")

    # In each group the largest class only meets the others, never itself.
    groups = (prefixes.groupBy("band", "element")
              .agg(F.max(F.struct("class_size", "label"))["label"].alias("main"),
                   F.min("label").alias("low"), F.max("label").alias("high")).where("low != high"))
    others = (prefixes.join(groups, ["band", "element"]).where("label != main")
              .select("band", "element", *[F.col(c).alias(f"other_{c}") for c in ("node", "label", "n", "left", "longer")]))
    enough = F.least("left", "other_left") >= share * (F.col("n") + F.col("other_n")) - 1e-6
    met = prefixes.join(others, ["band", "element"]).where(
        enough & (F.col("longer") != F.col("other_longer")) & (F.col("label") != F.col("other_label")))
    return _pairs(met.select("node", F.col("other_node").alias("other")))


def _links(pairs: DataFrame, signed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar; ``texts`` has node and text of every document."""
    sketches = signed.select(F.col("node").alias("a"), "sketch")
    others = signed.select(F.col("node").alias("b"), F.col("sketch").alias("other_sketch"))
    close = written(pairs.join(sketches, "a").join(others, "b").select("a", "b", "sketch", "other_sketch")
                    .mapInArrow(_agreeing(LEAST_AGREEING), "a binary, b binary"), "pairs")
    wanted = written(close.select(F.col("a").alias("node")).union(close.select("b")).distinct(), "wanted")
    # An inner join: Spark would move a semi-join ahead of the bitmap.
    found = written(_possible(texts, wanted).join(wanted, "node").dropDuplicates(["node"]), "texts")
    compared = (close.join(found.withColumnRenamed("node", "a"), "a")
                .join(found.select(F.col("node").alias("b"), F.col("text").alias("other_text")), "b")
                .select("a", "b", "text", "other_text"))
    return written(compared.mapInArrow(_similar(threshold), "a binary, b binary"), "links")


def _node(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """The columns of ``near_duplicates`` and ``node``, the digest of the row's text."""
    node = _node(F.col("text")).alias("node")
    texts = docs.select(node, "text")
    signed = written(texts.mapInArrow(_bands, "node binary, bands array<bigint>, sketch binary")
                     .groupBy("node").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "signatures")
    members = signed.select("node", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = written(members.join(shared, "key"), "buckets")
    labels = components(_links(_with_hosts(buckets), signed, texts, threshold))
    links = _links(_may_be_similar(_unsettled(buckets, labels), texts, threshold), signed, texts, threshold)
    labels = components(links.union(labels.select("node", "label")))

    rows = docs.select("doc_id", node).join(labels, "node", "left").select(
        "doc_id", "node", F.coalesce("label", "node").alias("label"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")
    classes = rows.groupBy("label").agg(first, F.count(F.lit(1)).alias("class_size"))
    stands = rows["doc_id"].eqNullSafe(F.col("first.doc_id")) & (rows["node"] == F.col("first.node"))
    return rows.join(classes, "label").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", stands.alias("kept"), rows["node"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of each document: one row per row of ``docs``.

    Returns doc_id, class_id (the smallest doc_id of the class), class_size and
    kept (true for the row that stands for its class).  Equal texts are one class.
    Texts without words, null included, are only alike among themselves.  Rows that
    repeat an id and text are all kept or all dropped; a null id loses to any other.  An empty table gives no rows.
    ``threshold`` is 0.8 or more: the signatures are made for that.
    """
    return _classes(docs, threshold).drop("node")


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stand for their class, with all their columns."""
    drop = written(_classes(docs, threshold).where("not kept").select("doc_id", "node").distinct(), "near-copies")
    return docs.join(drop, docs["doc_id"].eqNullSafe(drop["doc_id"]) & (_node(docs["text"]) == drop["node"]), "left_anti")


def near_duplicate_classes(spark, base_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
