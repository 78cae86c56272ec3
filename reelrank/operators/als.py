"""Matrix factorisation with Spark ML's alternating least squares.

The model minimises
    sum (r(u,i) - x(u).y(i))^2 + lambda * (sum_u n(u)|x(u)|^2 + sum_i n(i)|y(i)|^2)
with no bias terms and no non-negativity constraint; predictions x(u).y(i) are
not clipped.  With a ``confidence`` it fits counts of events instead of ratings: the
first sum is then over all pairs, of (1 + confidence r)(p - x(u).y(i))^2, where p is 1 for
pairs with events and 0 for the others.  Block counts are pinned because they
change the factors; the random seed is fixed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import MAX_ID

# Settings of the served model: rank, regularisation, iterations and seed.
SERVED_RANK = 14
SERVED_REG = 0.05
SERVED_ITERATIONS = 10
SEED = 99
# The tuning grid: ranks 8 to 20 in steps of 2 (outer loop) times five
# regularisation strengths (inner loop).
GRID_RANKS = (8, 10, 12, 14, 16, 18, 20)
GRID_REGS = (0.001, 0.01, 0.05, 0.1, 0.2)
DEFAULT_BLOCKS = 10
# Block counts grow with the data (not with the cluster), so a given input always
# gives the same factors.  Each iteration sends a user's factors to every block with
# movies they rated, and a movie's to every block with its raters, so many blocks
# multiply what is shuffled.  Users outnumber movies: sets of ratings above
# FEW_RATINGS have fewer blocks of movies than of users.
RATINGS_PER_BLOCK = 30_000_000
FEW_RATINGS = 10_000_000
LARGE_SET_MOVIE_BLOCKS = 6
RATINGS_PER_MOVIE_BLOCK = 50_000_000
MAX_BLOCKS = 4000
# Iterations between checkpoints, after which the shuffle files of earlier ones are deleted.
CHECKPOINT_INTERVAL = 3


def blocks_for(n_ratings: int) -> int:
    """Blocks of users for a training set: ten, or one per thirty million ratings when more."""
    return int(min(MAX_BLOCKS, max(DEFAULT_BLOCKS, -(-int(n_ratings) // RATINGS_PER_BLOCK))))


def movie_blocks_for(n_ratings: int) -> int:
    """Blocks of movies: ten up to ten million ratings, then six, or one per fifty million when more."""
    if n_ratings <= FEW_RATINGS:
        return DEFAULT_BLOCKS
    return int(min(MAX_BLOCKS, max(LARGE_SET_MOVIE_BLOCKS, -(-int(n_ratings) // RATINGS_PER_MOVIE_BLOCK))))


@dataclass(frozen=True)
class AlsParams:
    rank: int = SERVED_RANK
    reg_param: float = SERVED_REG
    max_iter: int = SERVED_ITERATIONS
    seed: int = SEED
    blocks: int = DEFAULT_BLOCKS
    movie_blocks: int = DEFAULT_BLOCKS
    # For feedback without stars: "rating" counts events, and each adds this much confidence.
    confidence: float | None = None

    def key(self) -> str:
        implicit = "" if self.confidence is None else f"implicit={self.confidence},"
        return (f"{implicit}rank={self.rank},reg={self.reg_param},iter={self.max_iter},seed={self.seed},"
                f"blocks={self.blocks}x{self.movie_blocks}")

    def for_size(self, n_ratings: int) -> AlsParams:
        """The same settings with the block counts of a training set of ``n_ratings``."""
        return replace(self, blocks=blocks_for(n_ratings), movie_blocks=movie_blocks_for(n_ratings))


def check_ids_fit(rows: DataFrame, *cols: str) -> None:
    """Raise before fitting when an id is null or outside 1 .. 2^31 - 1."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"nulls_{c}")]
    stats = rows.agg(*aggs).first()
    for c in cols:
        lo, hi, nulls = stats[f"min_{c}"], stats[f"max_{c}"], stats[f"nulls_{c}"]
        if nulls or (lo is not None and lo < 1) or (hi is not None and hi > MAX_ID):
            raise ValueError(f"{c} must be non-null 32-bit positive ids; found {lo}..{hi}, {nulls} nulls")


def estimator(params: AlsParams) -> ALS:
    return ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg_param, seed=params.seed,
               userCol="user_id", itemCol="movie_id", ratingCol="rating",
               implicitPrefs=params.confidence is not None, alpha=params.confidence or 1.0, nonnegative=False, coldStartStrategy="drop",
               numUserBlocks=params.blocks, numItemBlocks=params.movie_blocks, checkpointInterval=CHECKPOINT_INTERVAL)


def training_frame(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"),
                       F.col("rating").cast("float"))


def fit(rows: DataFrame, params: AlsParams = AlsParams(), check_ids: bool = True) -> ALSModel:
    """Fit on (user_id, movie_id, rating) rows, after checking the ids fit 32 bits."""
    if check_ids:
        check_ids_fit(rows, "user_id", "movie_id")
    return estimator(params).fit(training_frame(rows))


def fingerprint(rows: DataFrame, *cols: str) -> str:
    """Content fingerprint of a table: row count and an order-free hash sum."""
    h = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols]).cast("decimal(38,0)")
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return f"{r['n']}:{r['h']}"


def checked_fingerprint(rows: DataFrame) -> str:
    """Fingerprint of (user_id, movie_id, rating) rows, checking in the same pass
    that every id is a non-null 32-bit positive integer."""
    h = F.xxhash64("user_id", "movie_id", "rating", F.col("rating").isNull()).cast("decimal(38,0)")
    bad = ~((F.col("user_id") >= 1) & (F.col("user_id") <= MAX_ID)
            & (F.col("movie_id") >= 1) & (F.col("movie_id") <= MAX_ID))
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h"),
                 F.count_if(F.coalesce(bad, F.lit(True))).alias("bad")).first()
    if r["bad"]:
        raise ValueError(f"{r['bad']} rows have ids that are null or do not fit 32 bits")
    return f"{r['n']}:{r['h']}"


def fit_or_load(rows: DataFrame, params: AlsParams, model_dir: str) -> ALSModel:
    """Reuse a model saved for the same input and settings, else fit and save it.

    ``model_dir`` must be derived from the input's fingerprint and the
    settings, so a saved model is only ever reused for identical work.
    """
    try:
        rows.sparkSession.read.parquet(f"{model_dir}/itemFactors").schema
    except AnalysisException:  # not saved yet, or only in part: the item factors are written last
        model = fit(rows, params, check_ids=False)
        model.write().overwrite().save(model_dir)
        return model
    return ALSModel.load(model_dir)


def factor_tables(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """(user factors, movie factors), each (id BIGINT, features ARRAY<FLOAT>)."""
    u = model.userFactors.select(F.col("id").cast("long").alias("id"), "features")
    i = model.itemFactors.select(F.col("id").cast("long").alias("id"), "features")
    return u, i


def factors_long(model: ALSModel) -> DataFrame:
    """(side, id, features) with side 'user' or 'movie'."""
    u, i = factor_tables(model)
    return (u.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(i.select(F.lit("movie").alias("side"), "id", "features")))


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (FLOAT) added; rows whose user or movie has no factors are dropped.

    Id columns keep BIGINT (the model works on 32-bit ids internally).
    """
    scored = model.transform(rows)
    return scored.withColumn("user_id", F.col("user_id").cast("long")).withColumn(
        "movie_id", F.col("movie_id").cast("long"))


def rmse_of(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse (null when nothing was scored) and n_scored."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored"))
