"""Packing tokenised documents into fixed windows with minimum bin slack.

Documents are cut into pieces of at most one window.  How many pieces there are
of each length is all that packing needs.  For one window at a time, a
subset-sum search over those counts, with the reachable sums as bits of one
number, finds the lengths that fill it best.  The same choice is repeated for as
many windows as the counts allow, so the number of searches depends on the
window's size and not on the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ordering import with_position
from reelrank.stored import written

WINDOW = 4096
END_ID = 2
# A Python worker keeps the ids of this many words (about 200 bytes each) between tasks.
CACHED_WORDS = 600_000

# Words the model can take without normalising and splitting them first: Latin letters
# whose lower case is one character, then plain punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Characters that str.split() takes for white space and the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level tokenizers write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCache(dict):
    """Maps a word to the little-endian 32-bit ids of its tokens, computed when first asked for.

    For tokenizers that drop white space and never join words across it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if plain := _PLAIN.fullmatch(word):
            parts = ["".join(map(self.letters.__getitem__, p.encode())) for p in (plain[1].lower(), plain[2]) if p]
            numbers = [token.id for p in parts for token in self.tokenizer.model.tokenize(p)]
        else:
            numbers = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = self[word] = b"".join(n.to_bytes(4, "little") for n in numbers)
        return ids

    def encode(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            return b"".join(n.to_bytes(4, "little") for n in self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


_caches: dict[str, TokenCache] = {}


def _cut(path: str, window: int, end_id: int, with_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _caches:
            _caches[path] = TokenCache(path)
        cache, end = _caches[path], end_id.to_bytes(4, "little")
        for batch in batches:
            taken, rows = [], []
            for i, text in enumerate(batch["text"]):
                ids = cache.encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start:start + 4 * window]
                    taken.append(i)
                    rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 memoryview(piece).cast("I").tolist() if with_ids else None))
            columns = [batch["doc_id"].take(pa.array(taken, pa.int32()))]
            columns += [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array([r[4] for r in rows], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return pieces


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, start, length, ids_crc32, doc_tokens and, if wanted, ids.

    ``end_id`` ends every document; a null or empty text has only that.
    """
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _cut(tokenizer_path, window, end_id, with_ids), schema + (", ids array<int>" if with_ids else ""))


def fill_window(counts: dict[int, int], window: int) -> dict[int, int]:
    """Lengths, with their numbers, whose sum is as close to ``window`` as ``counts`` allows.

    The longest length is always in, so that long pieces don't remain for the end.
    """
    longest = max(counts)
    room, reach, steps = window - longest, 1, []
    fits = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = counts[length] - (length == longest), 1
        while left > 0 and take * length <= room and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << take * length & fits
            left -= take
            take *= 2
    rest, used = reach.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> rest & 1:
            used[length] = used.get(length, 0) + take
            rest -= take * length
    return used


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, each, sequence, offset).

    Pieces ``first`` to ``last`` (from 0) of that length fill sequences from ``sequence``
    on, ``each`` of them side by side from ``offset``.
    """
    left, placed, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        used, offset = fill_window(left, window), 0
        times = min(left[n] // each for n, each in used.items())
        for n, each in used.items():
            plan.append((n, placed[n], placed[n] + each * times - 1, each, sequence, offset))
            offset += n * each
            placed[n] += each * times
            left[n] -= each * times
            if not left[n]:
                del left[n]
        sequence += times
    return plan


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds sequence_id and offset (from 0, without gaps) to pieces of at most ``window`` tokens.

    An empty table gives no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(  # a few rows for each length up to the window, so it can be broadcast
        plan_windows(counts, window), "_length long, _first long, _last long, _each long, _sequence long, _offset long")
    ranked = with_position(pieces, ["length", "doc_id", "start", "ids_crc32"], "_rank", within=["length"])
    ranked = ranked.withColumn("_rank", F.col("_rank") - 1)
    own = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last"))
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(plan), own).select(
        *pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenises and packs documents.

    The tokenizer defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(written(token_pieces(docs, path), "pieces"))


def packed_sequences(spark, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packed_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
