"""Content jobs: features of the catalog, similar movies, title resolution, catalog I/O."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import content as C
from reelrank.operators import titles as TT
from reelrank.operators.spelling import closest_titles, plain_form
from reelrank.functions.text import combine_metadata as combine
from reelrank.plans.common import output_dir, store, table
from reelrank.plans.materialize import input_key, is_complete, mark_complete, materialized
from reelrank.session import job_dir
from reelrank.sources.archives import read_zipped_csv
from reelrank.sources.files import read_csv, write_csv, write_json_lines
from reelrank.sources.tables import SCHEMAS
from reelrank.stored import written

# Movies whose neighbours one batch of the catalog job finds.
MOVIES_PER_BATCH = 500_000
SUGGESTIONS = 5


def _terms(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    content = table(spark, base_dir, "movie_content")
    terms = C.content_terms(content, table(spark, base_dir, "stop_words"))
    return terms, C.catalog_size(content)


def combine_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each content movie's metadata text: cast names and genres joined by ',', skipping nulls."""
    content = table(spark, base_dir, "movie_content")
    return content.select("movie_id", combine(F.col("cast_names"), F.col("genres")).alias("combined"))


def content_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each non-stop-word token per movie and block ('meta', 'plot')."""
    return _terms(spark, base_dir)[0]


def content_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per block and term: document frequency, and smoothed idf for plot terms."""
    terms, n_docs = _terms(spark, base_dir)
    return C.vocabulary(terms, n_docs)


def plot_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-length smoothed TF-IDF weights of every movie's plot terms."""
    terms, n_docs = _terms(spark, base_dir)
    return C.plot_tfidf(terms, n_docs)


def fitted_features(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """The catalog's feature table, fitted once per catalog and stop-word list and
    written for every similarity job to reuse (``key``: the inputs' fingerprint,
    when the caller has it)."""
    content = table(spark, base_dir, "movie_content")
    stops = table(spark, base_dir, "stop_words")

    def build() -> DataFrame:
        terms, n_docs = _terms(spark, base_dir)
        return C.content_features(terms, n_docs)

    return materialized(spark, "content_features", build, content, stops, key=key)


def content_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feature table behind content similarity, with each movie's vector length."""
    return fitted_features(spark, base_dir)


def _similar_for_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 neighbours of every resolved title request, with neighbour metadata."""
    content = table(spark, base_dir, "movie_content")
    lookups = TT.lookup_titles(table(spark, base_dir, "title_queries"), content)
    resolved = (lookups.where(F.col("movie_id").isNotNull() & (F.col("title") != ""))
                .select("query_id", "movie_id"))
    vectors = C.packed_vectors(C.unit_features(fitted_features(spark, base_dir)))
    queries = resolved.select(F.col("movie_id").alias("query_movie_id")).distinct()
    fillers = C.lowest_ids(content, C.DEFAULT_K + 1)
    top = C.top_k_similar(vectors, queries, fillers, C.DEFAULT_K)
    meta = content.select("movie_id", F.col("original_title").alias("title"), "genres")
    return (resolved.withColumnRenamed("movie_id", "query_movie_id")
            .join(top, on="query_movie_id").join(meta, on="movie_id")
            .select("query_id", "rank", "movie_id", "title", "genres", "score"))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each requested title, the 20 most similar movies by cast, genres and plot."""
    return _similar_for_titles(spark, base_dir)


def export_similar_movies_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similar-movie results as records named Movie_Id, Name (lower-cased title) and Genres."""
    rows = written(_similar_for_titles(spark, base_dir).select(
        "query_id", "rank", F.col("movie_id").alias("Movie_Id"), F.lower("title").alias("Name"),
        F.col("genres").alias("Genres")), "similar-movies")
    out = output_dir(spark, "export_similar_movies_json", base_dir)
    write_json_lines(rows, f"{out}/similar_movies_json")
    return rows


def similar_movies_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most similar movies of every catalog movie, written batch by batch.

    A large catalog is asked for in several batches.  Each batch is marked complete after it is
    written, so a rerun over the same catalog skips finished batches.
    """
    content = table(spark, base_dir, "movie_content")
    key = input_key(content, table(spark, base_dir, "stop_words"))
    features = fitted_features(spark, base_dir, key)
    fillers = C.lowest_ids(content, C.DEFAULT_K + 1)
    batches = C.batch_count(C.catalog_size(content), MOVIES_PER_BATCH)
    out = job_dir(spark, "similar_movies_catalog", key, batches, C.DEFAULT_K)
    ids = content.select(F.col("movie_id").alias("query_movie_id"))
    vectors = None
    for b in range(batches):
        part = f"{out}/neighbours/batch={b}"
        if is_complete(spark, f"{out}/done/batch_{b}"):
            continue
        queries = ids.where(F.pmod(F.xxhash64("query_movie_id"), F.lit(batches)) == b)
        if vectors is None:
            vectors = C.packed_vectors(C.unit_features(features))
        C.top_k_similar(vectors, queries, fillers, whole_catalog=batches == 1).write.mode("overwrite").parquet(part)
        mark_complete(spark, f"{out}/done/batch_{b}")
    return spark.read.parquet(f"{out}/neighbours").drop("batch")


def cosine_similarity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ordered pairs of movies scoring at least 0.5, written as a pairs table."""
    units = C.unit_features(fitted_features(spark, base_dir))
    out = output_dir(spark, "cosine_similarity_pairs", base_dir)
    return store(C.similar_pairs_above(units, 0.5), f"{out}/pairs")


def title_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each title request resolved to the lowest content id with an equal lower-cased title."""
    return TT.lookup_titles(table(spark, base_dir, "title_queries"), table(spark, base_dir, "movie_content"))


def title_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """'found' or 'Movie not in Database' for every title request."""
    return TT.title_status(title_lookup(spark, base_dir))


def suggest_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Did you mean': the five catalog titles spelled most like each requested title that the catalog lacks."""
    requests = title_lookup(spark, base_dir)
    asked = (requests.where(TT.title_missing()).select("query_id", plain_form(F.col("title")).alias("form"))
             .where("form != ''"))
    asked = written(asked, "missing-titles")
    catalog = table(spark, base_dir, "movie_content").select("movie_id", F.col("original_title").alias("title"))
    closest = closest_titles(asked.select("form").distinct(), catalog, SUGGESTIONS)
    return asked.join(closest, "form").select("query_id", "rank", "movie_id", "title", "edits")


def duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles shared by several content ids, which make lookups ambiguous, and the id a lookup picks."""
    return TT.duplicate_titles(table(spark, base_dir, "movie_content"))


def catalog_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The content catalog written as CSV with a header and read back with its schema."""
    out = output_dir(spark, "catalog_csv_roundtrip", base_dir)
    write_csv(table(spark, base_dir, "movie_content"), f"{out}/movie_content_csv")
    return read_csv(spark, f"{out}/movie_content_csv", SCHEMAS["movie_content"])


def read_content_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The content catalog from a folder of zipped CSV archives."""
    return read_zipped_csv(spark, folder, SCHEMAS["movie_content"])


def approx_similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 20 nearest neighbours of every catalog movie; an error would be allowed here, but none is made."""
    units = C.unit_features(fitted_features(spark, base_dir))
    out = output_dir(spark, "approx_similar_movies", base_dir)
    return store(C.nearest_by_content(units, C.DEFAULT_K), f"{out}/neighbours")
