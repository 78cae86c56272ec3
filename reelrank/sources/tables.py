"""Input tables of the recommender and their schemas.

Every table is one Parquet dataset named ``<name>.parquet`` below a base folder.
Reads use the declared schema, so no job pays for schema inference and a
changed file layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("genres", T.StringType(), True),
])

MOVIE_CONTENT = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("original_title", T.StringType(), True),
    T.StructField("cast_names", T.StringType(), True),
    T.StructField("genres", T.StringType(), True),
    T.StructField("plot", T.StringType(), True),
])

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
])

RATING_FILES = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

TITLE_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("asked_at", T.TimestampType(), True),
])

USER_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("n_results", T.IntegerType(), True),
    T.StructField("asked_at", T.TimestampType(), True),
])

FAVOURITE_LISTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("fragments", T.ArrayType(T.StringType(), True), True),
    T.StructField("n_results", T.IntegerType(), True),
    T.StructField("asked_at", T.TimestampType(), True),
])

MOVIE_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("viewed_at", T.TimestampType(), True),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "movie_content": MOVIE_CONTENT,
    "movie_ratings": MOVIE_RATINGS,
    "rating_files": RATING_FILES,
    "title_queries": TITLE_QUERIES,
    "user_queries": USER_QUERIES,
    "favourite_lists": FAVOURITE_LISTS,
    "movie_views": MOVIE_VIEWS,
    "stop_words": STOP_WORDS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
