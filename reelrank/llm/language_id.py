"""Language identification word by word with a linear-chain conditional random field.

Each word gets a score per language from its letters: pairs, triples and fours
of bytes, those at a word's edge being its affixes, and the word itself if it is
in the lexicon of frequent training words.  Learned transitions make a change of
language between neighbours cost something.  The forward-backward algorithm
turns both into the probability of each language at each word, so text that
switches between languages is labelled where it switches.  A document's
language is the one most of its words are expected to be in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrow_text import chunks, mix, span_hashes, text_bytes

BUCKETS = 1 << 16  # for hashed letter features
STRETCH = 128  # words of a chain; longer texts are several chains
# Training reads at most about this many documents of each language, and this much of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 300, 3000

# Lower-case ASCII letters and all bytes of other characters keep their value; the rest separates words.
_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class Words:
    """The words of some texts: hashes, letter features with the word of each, words before each text."""

    hashes: np.ndarray
    features: np.ndarray
    first_feature: np.ndarray
    first_word: np.ndarray


@dataclass
class Model:
    languages: list[str]
    letters: np.ndarray  # (BUCKETS, languages)
    lexicon: np.ndarray  # sorted word hashes; the last row of ``words`` is for all others
    words: np.ndarray
    transitions: np.ndarray


def read_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    data = _LETTER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inside = np.concatenate(([0], data, [0, 0])) > 0
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge))
    ends = np.flatnonzero(inside[:-2] & (~inside[1:-1] | edge))
    lengths = ends - starts
    # Positions of all letters, word by word, and their neighbours; outside the word there is 0.
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(before, lengths)
    at, left = np.repeat(starts, lengths) + place, np.repeat(lengths, lengths) - place
    padded = np.concatenate((data, [0, 0])).astype(np.uint32)
    here = padded[at]
    back = np.where(place > 0, padded[at - 1], 0)
    ahead = np.where(left > 1, padded[at + 1], 0)
    further = np.where(left > 2, padded[at + 2], 0)
    pair = here | ahead << np.uint32(8)
    triple = pair | back << np.uint32(16)
    four = triple | further << np.uint32(24)
    features = np.stack([pair, triple + np.uint32(0x51ED2701), four + np.uint32(0x2545F491)], axis=1)
    features = (features * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return Words(span_hashes(data, starts, ends), features.astype(np.int32), np.append(before, len(at)),
                 np.searchsorted(starts, offsets))


def _entries(model: Model, hashes: np.ndarray) -> np.ndarray:
    """The row of ``model.words`` for each word."""
    if not len(model.lexicon):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(model.lexicon, hashes), len(model.lexicon) - 1)
    return np.where(model.lexicon[at] == hashes, at, len(model.lexicon))


def word_scores(model: Model, words: Words) -> np.ndarray:
    """The score of each language for each word, without its neighbours."""
    if not len(words.hashes):
        return np.zeros((0, len(model.languages)), dtype=np.float32)
    letters = model.letters[words.features[:, 0]]
    for k in (1, 2):
        letters = letters + model.letters[words.features[:, k]]
    return np.add.reduceat(letters, words.first_feature[:-1], axis=0) + model.words[_entries(model, words.hashes)]


def marginals(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chain, word, language), padded beyond ``lengths``.

    Returns the probability of each language at each word, and the expected number
    of transitions between languages.
    """
    n, steps, k = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.empty_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        f = forward[:, t - 1] @ move * emit[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    backward[:, -1] = 1 / k
    for t in range(steps - 2, -1, -1):
        b = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
        b[t + 1 >= lengths] = 1  # nothing follows the last word
        backward[:, t] = b / b.sum(axis=1, keepdims=True)
    at = forward * backward
    at /= at.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * move * (backward * emit)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    pairs[np.arange(1, steps)[None] >= lengths[:, None]] = 0
    return at, pairs.sum(axis=(0, 1))


def train(texts: list[str], labels: list[str], steps: int = 400, seed: int = 1) -> Model:
    """Fits the field to text that switches between the languages of ``labels`` every few words."""
    languages = sorted(set(labels))
    k, rng, batch, length = len(languages), np.random.default_rng(seed), 64, 32
    words = read_words(pa.array(texts, pa.string()))
    counts = np.diff(words.first_word)
    label = np.repeat([languages.index(x) for x in labels], counts)
    known, times = np.unique(words.hashes, return_counts=True)
    lexicon = known[times >= 5]
    model = Model(languages, np.zeros((BUCKETS, k), np.float32), lexicon,
                  np.zeros((len(lexicon) + 1, k), np.float32), np.zeros((k, k), np.float32))
    entries = _entries(model, words.hashes)
    of_language = [np.flatnonzero((label == i)) for i in range(k)]
    of_language = [x for x in of_language if len(x)]
    if not of_language:
        return model
    for step in range(steps):
        # Chains of stretches of 4 to 24 words, each from a language drawn anew.
        chosen = np.empty((batch, length), dtype=np.int64)
        for chain in chosen:
            filled = 0
            while filled < length:
                source = of_language[rng.integers(len(of_language))]
                start, n = rng.integers(len(source)), min(rng.integers(4, 25), length - filled)
                chain[filled:filled + n] = source[(start + np.arange(n)) % len(source)]
                filled += n
        flat = chosen.ravel()
        spans = words.first_feature[flat + 1] - words.first_feature[flat]
        letters = np.repeat(words.first_feature[flat] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        features, owner = words.features[letters], np.repeat(np.arange(len(flat)), spans)
        scores = np.add.reduceat(model.letters[features].sum(axis=1), np.cumsum(spans) - spans, axis=0)
        scores = (scores + model.words[entries[flat]]).reshape(batch, length, k)
        at, pairs = marginals(scores, model.transitions, np.full(batch, length))
        truth = np.eye(k, dtype=np.float32)[label[flat]]
        rate = 0.05 * (1 - step / steps)
        error = (rate * (truth - at.reshape(-1, k))).astype(np.float32)
        for i in range(features.shape[1]):
            np.add.at(model.letters, features[:, i], error[owner])
        np.add.at(model.words, entries[flat], error)
        turns = truth.reshape(batch, length, k)
        seen = np.einsum("bti,btj->ij", turns[:, :-1], turns[:, 1:])
        model.transitions += (0.2 * rate * (seen - pairs) / batch).astype(np.float32)
    return model


def label_words(model: Model, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each language at each word, and the number of words before each text."""
    words = read_words(column)
    scores = word_scores(model, words)
    counts = np.diff(words.first_word)
    chains = -(-counts // STRETCH)
    nth = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
    starts = np.repeat(words.first_word[:-1], chains) + nth * STRETCH
    lengths = np.minimum(np.repeat(words.first_word[1:], chains) - starts, STRETCH)
    at = np.zeros_like(scores)
    if len(starts):
        inside = np.arange(STRETCH) < lengths[:, None]
        padded = np.zeros((len(starts), STRETCH, scores.shape[1]), dtype=np.float32)
        padded[inside] = scores
        at[:] = marginals(padded, model.transitions, lengths)[0][inside]
    return at, words.first_word


def _predict(model: Model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"])
        for batch in chunks(batches):
            at, first = label_words(model, batch["text"])
            total = np.concatenate((np.zeros((1, at.shape[1])), np.cumsum(at, axis=0, dtype=np.float64)))
            sums = total[first[1:]] - total[first[:-1]]
            n_words = np.diff(first)
            known = (n_words > 0) & batch["has_letters"].to_numpy(zero_copy_only=False)
            best = np.where(known, sums.argmax(axis=1), len(names) - 1)
            score = np.where(known, sums.max(axis=1) / np.maximum(n_words, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best]), pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"])
    return predict


def fit(labelled: DataFrame) -> Model | None:
    """Trains on a bounded sample of ``labelled`` (doc_id, text, lang); None without any labelled text."""
    usable = labelled.where("lang is not null and text is not null")
    share = F.lit(0.0)
    for row in usable.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row["lang"], SAMPLE_DOCUMENTS / row["count"]).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1)))
    sample = (usable.where(draw < share).select("doc_id", "lang", F.substr(
        "text", start.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text")).toPandas().sort_values(["doc_id", "text"]))
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def predict_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred and score (its share of the words, 0 to 1) for each row of ``docs``.

    A text that is null or has no letters gets "und" and 0, and so does every text
    without a model.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"))
    if model is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_predict(model), "doc_id bigint, lang_pred string, score double")


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by id, is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held_out))
    return predict_languages(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
