"""Rules for rating rows: validity, rejection reasons and the seeded split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest id the factor model accepts: ids are 32-bit signed integers.
MAX_ID = 2147483647
MIN_RATING = 0.5
MAX_RATING = 5.0

# Seed of the rating split and its bucket ranges: buckets 0-5 train,
# 6-7 validation and 8-9 test (a 6/2/2 split).
SPLIT_SEED = 99
SPLIT_BUCKETS = 10
TRAIN_BUCKETS = (0, 5)
VALIDATION_BUCKETS = (6, 7)
TEST_BUCKETS = (8, 9)


def rating_on_scale(rating: Column) -> Column:
    """True when a rating lies on the half-star scale 0.5 .. 5.0."""
    return (rating >= MIN_RATING) & (rating <= MAX_RATING) & ((rating * 2) == F.floor(rating * 2))


def id_in_range(id_col: Column) -> Column:
    return (id_col >= 1) & (id_col <= MAX_ID)


def row_checks_pass(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Checks that need no other table (the catalog check is a semi-join)."""
    return rating.isNotNull() & rating_on_scale(rating) & id_in_range(user_id) & id_in_range(movie_id)


def rejection_reason(user_id: Column, movie_id: Column, rating: Column, in_catalog: Column) -> Column:
    """The first failed check of a rating row, or null when the row is valid."""
    return (F.when(rating.isNull(), F.lit("null_rating"))
            .when(~rating_on_scale(rating), F.lit("bad_rating"))
            .when(~id_in_range(user_id), F.lit("bad_user_id"))
            .when(~id_in_range(movie_id), F.lit("bad_movie_id"))
            .when(~in_catalog, F.lit("unknown_movie")))


def split_bucket(user_id: Column, movie_id: Column, seed: int = SPLIT_SEED) -> Column:
    """Bucket 0..9 of a (user, movie) pair from the md5 digest of 'seed:user:movie'.

    The first eight hex digits of the digest, read as an unsigned number,
    modulo 10.  The bucket depends on the pair alone, so the split is the same
    under any partitioning or row order.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), movie_id.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % SPLIT_BUCKETS).cast("int")


def split_name(bucket: Column) -> Column:
    return (F.when(bucket <= TRAIN_BUCKETS[1], F.lit("train"))
            .when(bucket <= VALIDATION_BUCKETS[1], F.lit("validation"))
            .otherwise(F.lit("test")))
