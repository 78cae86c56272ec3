"""Quality rules: drops text whose make-up is far from that of its language.

Two histograms describe a document: its characters by class, and its common
words one by one.  The same histograms, over all documents of a language, are
that language's reference.  A document is rejected when its
Jensen-Shannon distance to every reference is large.  Short texts are too noisy
for that, and texts labelled with a language that has no reference can't be judged by
others': both only meet the base rules, a least number of words and a largest
share of words in repeated five-word windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import words
from reelrank.stored import written

# The most common words of each language that gets a reference.
COMMON_WORDS = {
    "de": ["das", "den", "der", "die", "ein", "für", "im", "in", "ist", "mit", "nicht", "und", "von", "zu"],
    "en": ["a", "and", "are", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with"],
    "es": ["con", "de", "del", "el", "en", "es", "la", "las", "los", "para", "por", "que", "un", "una", "y"],
    "fr": ["dans", "de", "des", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une"],
}
# Character classes besides words and white space, as bodies of regular-expression classes.
# Every further character of a word, mostly a lower-case letter, is in a last class.
CHARACTER_CLASSES = ["A-Z", "0-9", r".,;:'\"()?-", r"!#$%&*+/<=>@\[\]\\^_`{|}~"]
N_CLASSES = len(CHARACTER_CLASSES) + 2
WINDOW = 5
P = "_quality_"  # begins the names of working columns


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules; distances lie between 0 and 1."""

    least_words: int = 10
    most_repeated_percent: int = 20
    least_words_for_distance: int = 50
    most_character_distance: float = 0.18
    most_word_distance: float = 0.2


def _bins(common_words: dict[str, list[str]]) -> list[str]:
    return sorted({w for ws in common_words.values() for w in ws})


def _count(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def _with_histograms(docs: DataFrame, common_words: dict[str, list[str]]) -> DataFrame:
    """Adds the words and both histograms (shares that add up to 1, or null for no content)."""
    listed = _bins(common_words)
    found, rest = F.col(P + "common"), F.col(P + "rest")
    counted = (docs.withColumn(P + "text", F.coalesce("text", F.lit("")))
               .withColumn(P + "words", words(F.col("text")))
               .withColumn(P + "word_chars", F.length(F.array_join(P + "words", "")))
               # Most of a text is lower-case letters and spaces; the classes are counted in the rest.
               .withColumn(P + "rest", F.regexp_replace(P + "text", r"[a-z \t-\r]+", ""))
               .withColumn(P + "common", F.filter(P + "words", lambda w: F.lower(w).isin(listed)))
               .withColumn(P + "common", F.transform(P + "common", F.lower))
               .withColumn(P + "classes", F.array(*[_count(rest, c) for c in CHARACTER_CLASSES])))
    # A lambda, not a column per word: the generated code of dozens of loops would be too long to compile.
    per_word = F.transform(F.array(*[F.lit(w) for w in listed]),
                           lambda w: F.size(found) - F.size(F.array_remove(found, w)))
    n_chars, n_words = F.length(P + "text"), F.size(P + "words")
    letters = F.col(P + "word_chars") - F.aggregate(P + "classes", F.lit(0), lambda a, x: a + x)
    return (counted
            .withColumn(P + "classes", F.concat(
                P + "classes", F.array(letters, n_chars - F.col(P + "word_chars"))))
            .withColumn(P + "bins", F.array_append(per_word, n_words - F.size(found)))
            .withColumn(P + "classes", F.transform(P + "classes", lambda x: F.try_divide(x.cast("float"), n_chars)))
            .withColumn(P + "bins", F.transform(P + "bins", lambda x: F.try_divide(x.cast("float"), n_words))))


def language_references(measured: DataFrame, common_words: dict[str, list[str]] = COMMON_WORDS,
                        rules: Rules = Rules()) -> dict[str, tuple[list[float], list[float]]]:
    """The typical histograms of each language in ``common_words``, over all its long enough documents.

    ``measured`` comes from :func:`measure`.  A character class has its median share,
    which a minority of junk cannot move; a common word has its mean share, as most
    texts lack most words.  The driver gets one row per listed language and bin.  A
    language without documents has no reference.
    """
    bins = (measured.where(F.col("lang").isin(*common_words)
                           & (F.col("_quality.n_words") >= rules.least_words_for_distance))
            .select("lang", F.posexplode(F.concat(P + "classes", P + "bins")).alias("bin", "share")))
    share = F.when(F.col("bin") < N_CLASSES, F.percentile_approx("share", 0.5)).otherwise(F.avg("share"))
    found: dict[str, list[float]] = {}
    for row in bins.groupBy("lang", "bin").agg(share.alias("share")).orderBy("lang", "bin").collect():
        found.setdefault(row["lang"], []).append(row["share"])
    return {lang: (_to_shares(x[:N_CLASSES]), _to_shares(x[N_CLASSES:])) for lang, x in found.items()}


def _to_shares(values: list[float]) -> list[float]:
    total = sum(values)
    return [v / total for v in values]


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) of an array of shares to a reference."""
    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*[F.lit(float(q)) for q in reference]),
                       lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _nearest(shares: Column, references: list[list[float]]) -> Column:
    distances = [jensen_shannon(shares, r) for r in references]
    return F.least(*distances) if len(distances) > 1 else (distances or [F.lit(0.0)])[0]


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Adds the number of words inside five-word windows that occur twice or more in the text.

    Sorting the window hashes of one text brings equal windows together.
    """
    w, hashes, order = F.col(P + "words"), F.col(P + "windows"), F.col(P + "sorted")
    window = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]))
    repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)

    def position(entry: Column, j: Column) -> Column:
        twin = (F.get(order, j - 1)["h"] == entry["h"]) | (F.get(order, j + 1)["h"] == entry["h"])
        return F.when(twin, entry["i"])

    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        F.col(P + "starts"), start,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return (rows
            .withColumn(P + "windows", F.slice(window, F.lit(1), F.greatest(F.size(w) - WINDOW + 1, F.lit(0))))
            .withColumn(P + "sorted", F.when(repeated, F.sort_array(F.transform(
                hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn(P + "starts", F.when(F.col(P + "sorted").isNotNull(), F.sort_array(
                F.filter(F.transform(order, position), lambda i: i.isNotNull()))))
            .withColumn(P + "repeat_words", F.coalesce(covered, F.lit(0)).cast("long")))


def measure(docs: DataFrame, common_words: dict[str, list[str]] = COMMON_WORDS,
            rules: Rules = Rules()) -> DataFrame:
    """``docs`` with both histograms and a struct ``_quality`` of the counts and base_failed."""
    rows = _with_repeats(_with_histograms(docs, common_words))
    n_words, repeated = F.size(P + "words").cast("long"), F.col(P + "repeat_words")
    lines = F.filter(F.split(P + "text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return (rows.withColumn(P + "lines", lines)
            .select(*[docs[c] for c in docs.columns], P + "classes", P + "bins", F.struct(
                n_words.alias("n_words"),
                F.col(P + "word_chars").cast("long").alias("word_chars"),
                _count(F.col(P + "rest"), "#*$%&|<>").cast("long").alias("n_symbols"),
                (F.size(P + "lines") - F.size(F.array_distinct(P + "lines"))).cast("long").alias("n_dup_lines"),
                repeated.alias("n_repeat_words"),
                ((n_words < rules.least_words) | (100 * repeated > rules.most_repeated_percent * n_words))
                .alias("base_failed")).alias("_quality")))


def judge(measured: DataFrame, references: dict[str, tuple[list[float], list[float]]],
          rules: Rules = Rules()) -> DataFrame:
    """Adds the distances to the nearest reference and ``kept`` to the struct ``_quality``.

    A null or empty text has no words and fails the base rules.  Without any
    reference only the base rules count.  Every row is returned.
    """
    near = {name: _nearest(F.col(P + column), [r[i] for r in references.values()])
            for i, (name, column) in enumerate((("character_distance", "classes"), ("word_distance", "bins")))}
    q = F.col("_quality")
    far = ((q["character_distance"] > rules.most_character_distance)
           & (q["word_distance"] > rules.most_word_distance)
           & (q["n_words"] >= rules.least_words_for_distance)
           & (F.col("lang").isNull() | F.col("lang").isin(*references)))
    return (measured
            .withColumn("_quality", F.struct("_quality.*", *[d.alias(name) for name, d in near.items()]))
            .withColumn("_quality", F.struct(
                "_quality.*", (~q["base_failed"] & ~F.coalesce(far, F.lit(False))).alias("kept")))
            .drop(P + "classes", P + "bins"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that meet the quality rules, against references from ``docs`` itself."""
    measured = written(measure(docs), "quality")
    return judge(measured, language_references(measured)).where("_quality.kept").drop("_quality")


def document_quality(spark, base_dir: str) -> DataFrame:
    """The quality measures and the verdict for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    measured = written(measure(docs).drop("text"), "quality")
    return judge(measured, language_references(measured)).select("doc_id", "_quality.*")
