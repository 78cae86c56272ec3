"""Cleaning, deduplicating, counting and splitting the rating log.

All operators are declarative DataFrame plans: aggregations combine partially
on the map side before their shuffle, so a single account holding a large
share of all rows costs no more than its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import (rejection_reason, row_checks_pass, split_bucket,
                                        split_name)

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
ACTIVITY_THRESHOLDS = (500, 100)
USER_SHARES = 64


def catalog_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id").distinct()


def label_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row, unchanged, with ``reason``: the first failed check or null.

    The catalog check is a left join against the distinct catalog ids; adaptive
    execution broadcasts that side when it is measured to be small.
    """
    known = catalog_ids(movies).withColumn("_in_catalog", F.lit(True))
    joined = ratings.join(known, on="movie_id", how="left")
    reason = rejection_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"),
                              F.coalesce(F.col("_in_catalog"), F.lit(False)))
    return joined.select(*RATING_COLUMNS, reason.alias("reason"))


def valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows passing every check: rating on the half-star scale, 32-bit positive ids,
    movie in the catalog.  Repeats and re-ratings are kept."""
    checked = ratings.where(row_checks_pass(F.col("user_id"), F.col("movie_id"), F.col("rating")))
    return checked.join(catalog_ids(movies), on="movie_id", how="left_semi").select(*ratings.columns)


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (user, movie): latest rated_at, then latest ingested_at, then highest rating.

    The rule is idempotent and order-free, so merging batches in any split gives the
    same table.  Output: user_id, movie_id, rating, rated_at, updated_at.
    """
    best = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_best")
    # Few pairs repeat.  Combining rows before the shuffle would sort, and spill, nearly all of them twice.
    return (rows.repartition("user_id", "movie_id").groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", F.col("_best.rating").alias("rating"),
                    F.col("_best.rated_at").alias("rated_at"),
                    F.col("_best.ingested_at").alias("updated_at")))


def current_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The current-ratings table: valid rows, latest rating per (user, movie)."""
    return latest_per_pair(valid_ratings(ratings, movies))


def rating_periods(rows: DataFrame) -> DataFrame:
    """Every period in which one valid rating was a pair's current one.

    A period starts when a row arrives that comes after all earlier ones by the rule of
    :func:`latest_per_pair`, and ends (``valid_to``, null for the last) when the next
    starts.  At any time the open periods are the current-ratings table of that time.
    """
    arrived = (rows.groupBy("user_id", "movie_id", "ingested_at")
               .agg(F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_row")))
    by_arrival = Window.partitionBy("user_id", "movie_id").orderBy("ingested_at")
    best = F.max("_row").over(by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (arrived.withColumn("_best", best).where("_row = _best")
            .select("user_id", "movie_id", "_row.rating", "_row.rated_at", F.col("ingested_at").alias("valid_from"),
                    F.lead("ingested_at").over(by_arrival).alias("valid_to")))


def merge_into_current(current: DataFrame, batch: DataFrame, movies: DataFrame) -> DataFrame:
    """Upsert a batch of rating-log rows into a current-ratings table.

    ``current`` has the columns of :func:`current_ratings`; its ``updated_at``
    plays the part of ingested_at.  Merging the same batch twice changes
    nothing, and merging batches in any split gives the same table.
    """
    incoming = valid_ratings(batch, movies).select(*RATING_COLUMNS)
    existing = current.select("user_id", "movie_id", "rating", "rated_at",
                              F.col("updated_at").alias("ingested_at"))
    return latest_per_pair(existing.unionByName(incoming))


def with_split(current: DataFrame) -> DataFrame:
    """Adds ``bucket`` (0..9) and ``split`` (train / validation / test) to rating pairs."""
    bucket = split_bucket(F.col("user_id"), F.col("movie_id"))
    return current.withColumn("bucket", bucket).withColumn("split", split_name(F.col("bucket")))


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows per user, every row counting (repeats, bad ratings, unknown movies)."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def active_users(ratings: DataFrame, thresholds=ACTIVITY_THRESHOLDS) -> DataFrame:
    """Users with strictly more rows than each threshold, tagged with the threshold."""
    counts = user_rating_counts(ratings)
    tagged = counts.withColumn("threshold", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])))
    return (tagged.where(F.col("n_ratings") > F.col("threshold"))
            .select(F.col("threshold").cast("int"), "user_id", "n_ratings"))


def active_user_rows(ratings: DataFrame, threshold: int, counts: DataFrame | None = None) -> DataFrame:
    """Every row, unchanged, of users with strictly more than ``threshold`` rows.

    ``counts`` (from :func:`user_rating_counts`) may be passed to reuse one
    count over several thresholds.
    """
    counts = counts if counts is not None else user_rating_counts(ratings)
    heavy = counts.where(F.col("n_ratings") > threshold).select("user_id")
    # One account may hold a tenth of the log, so each user's rows are spread over several tasks.
    share = F.pmod(F.xxhash64(*ratings.columns), F.lit(USER_SHARES)).cast("int")
    shares = heavy.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(USER_SHARES - 1))))
    return ratings.withColumn("_share", share).join(shares, ["user_id", "_share"], "left_semi").select(*ratings.columns)


def late_ratings(ratings: DataFrame, min_delay_seconds: int = 86400) -> DataFrame:
    """Rows that reached the table more than ``min_delay_seconds`` after the rating."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    return (ratings.where(delay > F.lit(int(min_delay_seconds) * 1000000))
            .select(*RATING_COLUMNS, (delay / F.lit(86400.0 * 1e6)).alias("delay_days")))


def catalog_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie id seen in the catalog or the log: in_catalog and its number of log rows."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rating_rows"))
    catalog = catalog_ids(movies).withColumn("in_catalog", F.lit(True))
    return (catalog.join(counts, on="movie_id", how="full_outer")
            .select("movie_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.coalesce("n_rating_rows", F.lit(0)).cast("long").alias("n_rating_rows")))


def distinct_keys(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct users, rated movies, catalog movies and catalog titles, as one row.

    The two single-row aggregates are stacked and folded with ``max`` instead
    of being cross joined.
    """
    r = ratings.agg(F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("movie_id").alias("n_rated_movies"))
    m = movies.agg(F.count_distinct("movie_id").alias("n_catalog_movies"),
                   F.count_distinct("title").alias("n_titles"))
    stacked = r.unionByName(m, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).cast("long").alias(c) for c in
                         ["n_users", "n_rated_movies", "n_catalog_movies", "n_titles"]])


def approx_distinct_raters(ratings: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per movie, in one pass with small state.

    At 2% relative standard deviation each movie's sketch holds 4,096 registers
    (about 3 KB); small counts are nearly exact.
    """
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("long").alias("n_raters_approx"))


def random_split(current: DataFrame, weights=(6.0, 2.0, 2.0), seed: int = 99) -> dict[str, DataFrame]:
    """Train / validation / test by ``DataFrame.randomSplit``.

    Proportions match the weights, but membership depends on how the input is
    partitioned and ordered, so the same ratings can split differently on
    another cluster.  :func:`with_split` (a seeded hash of the pair) is the
    default for that reason; this variant is kept for comparison runs.
    """
    ordered = current.sortWithinPartitions("user_id", "movie_id")
    train, validation, test = ordered.randomSplit(list(weights), seed)
    return {"train": train, "validation": validation, "test": test}


def activity_histogram(ratings: DataFrame) -> DataFrame:
    """Users and log rows per power-of-two bucket of rows per user.

    Bucket k holds users with 2^k to 2^(k+1) - 1 rows (every row counting);
    ``min_rows`` and ``max_rows`` bound it.  Used to pick activity thresholds
    from the data.
    """
    counts = user_rating_counts(ratings)
    bucket = F.floor(F.log2(F.col("n_ratings"))).cast("int")
    return (counts.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("n_ratings").cast("long").alias("n_rows"))
            .select("bucket", F.pow(F.lit(2), F.col("bucket")).cast("long").alias("min_rows"),
                    (F.pow(F.lit(2), F.col("bucket") + 1).cast("long") - 1).alias("max_rows"),
                    "n_users", "n_rows"))
