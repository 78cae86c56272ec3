"""Fill-in-the-middle training texts, made by rotating blocks in place.

Two cuts part a text into prefix, middle and suffix.  The text is copied into one
byte buffer, a mark goes in front of each part, and two neighbouring blocks then
change places: each is reversed, then both together.  A second rotation undoes the
first, so the original text comes back from the output and its form alone.

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle
    plain the text as it was
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrow_text import chunks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
MARKED_PERCENT = 90  # the other texts stay plain
SPM_PERCENT = 20  # of the marked ones
SEED = "1"
_SCANNED = 1 << 16  # bytes looked at in one step of a scan


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchanges the blocks ``start:middle`` and ``middle:end`` in place."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def _begins(text: bytes) -> np.ndarray:
    """For each byte, whether a code point begins there."""
    return (np.frombuffer(text, np.uint8) & 0xC0) != 0x80


def _byte_of(begins: np.ndarray, code_point: int) -> int:
    """Where a code point begins; the end of the text for the one after the last."""
    for start in range(0, len(begins), _SCANNED):
        here = begins[start:start + _SCANNED]
        n = int(np.count_nonzero(here))
        if code_point < n:
            return start + int(np.flatnonzero(here)[code_point])
        code_point -= n
    return len(begins)


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text in the order of ``form``; the middle lies between the bytes ``first`` and ``second``."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, 0 if form == SPM else middle, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`arrange` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    moved = buffer.find(SUFFIX)
    rotate(buffer, moved, buffer.find(PREFIX if form == SPM else MIDDLE), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def _draws(seed: str, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def _transform(seed: str):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
                text = text or b""
                begins = _begins(text)
                n = int(np.count_nonzero(begins))
                one, other, marked, order = _draws(seed, doc_id)
                if not text or marked % 100 >= MARKED_PERCENT or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, PLAIN, None, None, text))
                    continue
                first, second = sorted((one % (n + 1), other % (n + 1)))
                form = SPM if order % 100 < SPM_PERCENT else PSM
                output = arrange(text, _byte_of(begins, first), _byte_of(begins, second), form)
                rows.append((n, form, first, second - first, output))
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return transform


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "output"):
        texts = [restore(o or b"", f) for o, f in
                 zip(batch["output"].cast(pa.large_binary()).to_pylist(), batch["form"].to_pylist())]
        kept = [c for c in batch.schema.names if c != "restored"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.binary())], [*kept, "restored"])


def fill_in_middle(docs: DataFrame, seed: str = SEED) -> DataFrame:
    """The training text of each row of ``docs``, in any order.

    Returns doc_id, n (code points of the text), form, prefix_chars and middle_chars
    (null if plain) and output.  Cuts and form are drawn from a hash of ``seed`` and
    doc_id, so a rerun gives the same; rows without an id share their draws.  A text
    that is null or empty, or holds one of the marks, stays plain.  An empty table
    gives no rows.  A task holds a few copies of its longest text.
    """
    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(_transform(seed), "doc_id bigint, n bigint, form string, prefix_chars bigint, "
                                          "middle_chars bigint, output binary")
            .withColumn("output", F.col("output").cast("string")))


def with_restored(texts: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, to rows with ``output`` and ``form``."""
    schema = ", ".join(f"`{c}` {t}" for c, t in texts.dtypes if c != "restored")
    return (texts.mapInArrow(_restore, f"{schema}, restored binary")
            .withColumn("restored", F.col("restored").cast("string")))


def middle_filling(spark, base_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text and of the text restored from it."""
    texts = with_restored(fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
