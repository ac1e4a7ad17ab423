"""Rating leaderboards and the alternating-least-squares factor model.

The factor model is MLlib's ALS with explicit feedback: every user and movie
gets a vector of length ``rank`` and a prediction is their dot product. Pairs
whose user or movie was not seen in training are dropped when scoring.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.ranking import top_n, top_n_per_group
from plinth.operators.splits import uniform
from plinth.session import free_unused, latest_attempt, saved, work_dir, write_attempt

# The tuning grid: ranks, iteration counts and regularisation strengths.
GRID_RANKS = (5, 10, 15)
GRID_ITERS = (5, 10, 15)
GRID_REGS = (0.01, 0.1, 0.5, 2.0)


def rating_totals(ratings: DataFrame, by: str) -> DataFrame:
    """``(by, total)``: the sum (not count or mean) of the ratings per key."""
    return ratings.groupBy(by).agg(F.sum("rating").cast("bigint").alias("total"))


def top_by_total(ratings: DataFrame, by: str, n: int) -> DataFrame:
    """``(rank, by, total)``: the ``n`` largest rating sums, ties by key."""
    return top_n(rating_totals(ratings, by), [F.col("total").desc(), F.col(by).asc()], n)


def join_predictions(actual: DataFrame, predicted: DataFrame,
                     keys: Sequence[str] = ("user_id", "movie_id")) -> DataFrame:
    """Inner equi-join of actual and predicted ratings on the keys; a key
    present m times on both sides gives m * m rows."""
    return actual.join(predicted, list(keys), "inner")


def regression_metrics(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row ``(mse, rmse, mae)`` over the rows of ``df``."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return (df.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
            .select("mse", F.sqrt("mse").alias("rmse"), "mae"))


#: Users of one movie that one task pairs with their other movies; more are shared by several tasks.
PAIRED = 200_000
#: Pairs of movies that one task counts, repeats included.
PAIRS_PER_TASK = 10_000_000


def similar_movies(ratings: DataFrame, n: int = 10, min_common: int = 5) -> DataFrame:
    """``(movie_id, rank, similar_id, similarity, common_users)``: the ``n`` movies rated most alike.

    The similarity is the cosine of the two movies' ratings over all users; pairs with fewer than
    ``min_common`` common users are left out. Of a user's ratings of one movie the latest counts.

    Movies with fewer than ``min_common`` users are dropped before ratings are paired.
    Movies are dealt to blocks. A block gets the lists of the users who rated one of its movies and
    pairs and counts them in place, so that lists are shuffled and not their many more pairs.
    """
    latest = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating"))["rating"].cast("long").alias("rating"))
    latest = saved(latest, "latest_ratings")
    movies = (latest.groupBy("movie_id").agg(F.count(F.lit(1)).alias("users"), F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
              .where((F.col("users") >= min_common) & (F.col("norm") > 0)))
    movies = saved(movies.withColumn("parts", F.ceil(F.col("users") / PAIRED)).drop("users"), "rated_movies")
    rated = saved(latest.join(movies, "movie_id").repartition("user_id"), "paired_ratings")
    pairs = rated.groupBy("user_id").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    blocks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))

    part = F.pmod(F.xxhash64("user_id"), F.col("parts"))
    by_user = rated.withColumn("block", F.pmod(F.xxhash64("movie_id", part), F.lit(blocks)).cast("int")).repartition("user_id")
    own = by_user.groupBy("user_id", "block").agg(
        F.min("movie_id").alias("first"),
        F.collect_list(F.struct(F.col("movie_id").alias("a"), F.col("rating").alias("rating_a"), F.col("norm").alias("norm_a"),
                                (F.col("parts") > 1).alias("shared"))).alias("own"))
    lists = by_user.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("all"))
    start = F.array_position("all.movie_id", F.col("first")).cast("int")
    rest = [F.slice(f"all.{c}", start, F.size("all")).alias(c) for c in ("movie_id", "rating")]
    met = own.join(lists, "user_id").select("block", "own", *rest).repartition(blocks, "block")
    each = (met.select("block", F.inline("own"), "movie_id", "rating")
            .select("block", "a", "rating_a", "norm_a", "shared", "rating", F.posexplode("movie_id").alias("at", "b")).where("a < b"))
    counted = each.groupBy("block", "a", "b").agg(
        F.sum(F.col("rating_a") * F.get("rating", F.col("at"))).alias("product"), F.count(F.lit(1)).alias("common_users"),
        F.first("norm_a").alias("norm_a"), F.first("shared").alias("shared"))
    pairs = (counted.where(F.col("shared") | (F.col("common_users") >= min_common)).groupBy("a", "b")
             .agg(F.sum("product").alias("product"), F.sum("common_users").alias("common_users"), F.first("norm_a").alias("norm_a"))
             .where(F.col("common_users") >= min_common)
             .join(movies.select(F.col("movie_id").alias("b"), F.col("norm").alias("norm_b")), "b")
             .withColumn("similarity", F.round(F.col("product") / (F.col("norm_a") * F.col("norm_b")), 6)))
    both = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_id")),
                             F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_id")))).alias("pair")
    sides = pairs.select(both, "similarity", "common_users").select("pair.*", "similarity", "common_users")
    return top_n_per_group(sides, ["movie_id"], [F.col("similarity").desc(), F.col("similar_id").asc()], n)


#: Parts into which users and movies are dealt for fitting.
BLOCKS = 10
#: The same while a grid is tuned, where several fits keep the cluster busy: every iteration sends a
#: movie's or user's factors once to each part that needs them, so fewer parts write less. Parts are
#: added once one would hold more ratings than this.
TUNING_BLOCKS = 2
RATINGS_PER_BLOCK = 20_000_000
#: Iterations after which a fit saves the movies' factors. Spark then deletes the shuffle files that the
#: fit wrote since it last did so; without it they stay until the fit is over.
SAVE_EVERY = 1


def als(rank: int = 4, max_iter: int = 10, reg: float = 0.1, seed: int = 12, nonnegative: bool = False,
        blocks: int | None = None) -> ALS:
    """An explicit-feedback ALS estimator on ``(user_id, movie_id, rating)``.

    ``blocks`` sets the number of user and item blocks (Spark's default is 10);
    each ALS half-iteration is one shuffle across these blocks."""
    est = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, nonnegative=nonnegative,
              implicitPrefs=False, coldStartStrategy="drop", userCol="user_id", itemCol="movie_id",
              ratingCol="rating", checkpointInterval=SAVE_EVERY)
    if blocks:
        est = est.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return est


def fit(ratings: DataFrame, rank: int = 4, max_iter: int = 10, reg: float = 0.1, seed: int = 12,
        nonnegative: bool = False, blocks: int = BLOCKS) -> ALSModel:
    """Fit the factor model on valid ratings. A seed gives the same factors for
    the same number of blocks only, so raise it on purpose for very large inputs."""
    work_dir(ratings.sparkSession)
    data = ratings.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    return als(rank, max_iter, reg, seed, nonnegative, blocks).fit(data)


def factors(model: ALSModel) -> DataFrame:
    """``(side, id, features)`` for every user and movie of the model."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(movies)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (FLOAT); pairs with an unseen user or movie are dropped."""
    return model.transform(pairs)


def split_column(ratings: DataFrame, train_fraction: float, seed: int, tag: str | None = None) -> F.Column:
    """``'train'``/``'test'`` from a hash of the seed and the row's values."""
    cols = list(ratings.columns)
    u = uniform(seed, cols) if tag is None else F.pmod(
        F.xxhash64(F.lit(int(seed)), F.lit(tag), *[F.col(c) for c in cols]), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return F.when(u < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test"))


def split_ratings(ratings: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 12) -> DataFrame:
    """Every row once with ``split``; see :func:`plinth.operators.splits.random_split`."""
    train_fraction = weights[0] / float(sum(weights))
    return ratings.withColumn("split", split_column(ratings, train_fraction, seed))


def baseline_metrics(train: DataFrame, test: DataFrame) -> DataFrame:
    """Metrics of predicting the mean training rating for every test row."""
    mean = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    return regression_metrics(test.withColumn("prediction", F.lit(mean)))


def grid(ranks: Iterable[int] = GRID_RANKS, iters: Iterable[int] = GRID_ITERS,
         regs: Iterable[float] = GRID_REGS) -> list[tuple[int, int, float]]:
    """Every (rank, max_iter, reg) combination, in that nesting order."""
    return [(r, i, float(g)) for r, i, g in itertools.product(ranks, iters, regs)]


def tune(train: DataFrame, candidates: Sequence[tuple[int, int, float]], state_dir: str, seed: int = 12,
         fit_fraction: float = 0.75, parallelism: int = 8, nonnegative: bool = True,
         blocks: int | None = None) -> DataFrame:
    """Validation MAE of each candidate: fit on ``fit_fraction`` of ``train``,
    score the rest (pairs seen in the fit part only).

    Each finished candidate is saved under ``state_dir``; a rerun skips them,
    so a stopped search resumes. Candidates are fitted ``parallelism`` at a
    time as concurrent Spark jobs, the longest first. ``blocks`` follows the
    number of ratings unless given.
    """
    spark = train.sparkSession
    side = split_column(train.select("user_id", "movie_id", "rating", "rated_at"), fit_fraction, seed, "validation")
    staged = train.withColumn("_side", side).persist(StorageLevel.MEMORY_AND_DISK)
    fit_part = staged.where(F.col("_side") == "train").drop("_side")
    val_part = staged.where(F.col("_side") == "test").drop("_side")

    def path(c: tuple[int, int, float]) -> str:
        return os.path.join(state_dir, f"rank={c[0]}_iter={c[1]}_reg={c[2]}")

    def run(c: tuple[int, int, float]) -> None:
        if latest_attempt(spark, path(c)) is not None:
            return
        model = fit(fit_part, c[0], c[1], c[2], seed, nonnegative, blocks)
        mae = regression_metrics(predict(model, val_part)).first()["mae"]
        del model
        free_unused(spark)
        row = spark.createDataFrame([(c[0], c[1], c[2], mae)],
                                    "rank int, max_iter int, reg double, validation_mae double")
        write_attempt(spark, path(c), lambda p: row.coalesce(1).write.mode("error").parquet(p))

    try:
        blocks = blocks or max(TUNING_BLOCKS, math.ceil(fit_part.count() / RATINGS_PER_BLOCK))
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(run, sorted(candidates, key=lambda c: -c[0] * c[1])))
    finally:
        staged.unpersist()
    return spark.read.parquet(*[latest_attempt(spark, path(c)) for c in candidates])


def best_candidate(results: DataFrame) -> tuple[int, int, float]:
    """Lowest validation MAE; ties to smaller rank, then max_iter, then reg."""
    row = results.orderBy("validation_mae", "rank", "max_iter", "reg").first()
    return int(row["rank"]), int(row["max_iter"]), float(row["reg"])


def _ranked(recs: DataFrame, n: int) -> DataFrame:
    """The first ``n`` movies of each list, by score and then movie id; lists are sorted in place."""
    last_first = F.transform("recommendations", lambda r: F.struct(r["rating"].alias("score"), F.bitwise_not(r["movie_id"]).alias("not_id")))
    return (recs.select("user_id", F.posexplode(F.slice(F.sort_array(last_first, asc=False), 1, n)).alias("at", "movie"))
            .select("user_id", (F.col("at") + 1).alias("rank"), F.bitwise_not("movie.not_id").alias("movie_id"), "movie.score"))


def _with_all_ties(model: ALSModel, recs: DataFrame, n: int, asked: int) -> DataFrame:
    """Recommendations that hold every movie tied with a user's ``n``-th one.

    ``recs`` has the best ``asked`` movies of each user. Where the last of them still
    ties with the ``n``-th, that user is asked for twice as many, until none is left."""
    recs = saved(recs, "recommended_movies")
    score = [F.try_element_at("recommendations", F.lit(i))["rating"] for i in (n, asked)]
    tied = F.coalesce(score[0] == score[1], F.lit(False))
    users = recs.where(tied).select("user_id")
    if users.isEmpty():
        return recs
    more = model.recommendForUserSubset(users, 2 * asked)
    return recs.where(~tied).unionByName(_with_all_ties(model, more, n, 2 * asked))


def recommend_all(model: ALSModel, n: int = 15, slack: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: top ``n`` movies per user by
    predicted score, ties by movie id. ``slack`` extra candidates per user are
    scored at first, and more for users with longer ties at the cut."""
    return _ranked(_with_all_ties(model, model.recommendForAllUsers(n + slack), n, n + slack), n)


def recommend_for(model: ALSModel, users: DataFrame, n: int = 15, slack: int = 10) -> DataFrame:
    """Same as :func:`recommend_all` for the users in ``users`` (column user_id)."""
    return _ranked(_with_all_ties(model, model.recommendForUserSubset(users, n + slack), n, n + slack), n)


def save_model(model: ALSModel, path: str) -> None:
    """Save a fitted model into a new folder (an existing one is an error)."""
    model.write().save(path)


def load_model(spark: SparkSession, path: str) -> ALSModel:
    return ALSModel.load(path)
