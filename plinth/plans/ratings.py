"""Jobs over movie ratings (table ``ratings``): leaderboards, splits and the
factor model with tuning and recommendations.

Model jobs share saved state under the work directory, keyed by the input:
the tuning results (one folder per grid point, so a stopped search resumes)
and the refitted best model that the recommendation jobs load.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators import recommend
from plinth.session import free_unused, input_signature, job_dir, latest_attempt, run_dir, saved, write_attempt
from plinth.sources.ratings import quarantined_ratings, valid_ratings
from plinth.sources.tables import read_table, table_path

TABLE = "ratings"
SEED = 12


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_ratings(read_table(spark, folder, TABLE))


def _key(spark: SparkSession, folder: str) -> tuple:
    return (os.path.abspath(folder), input_signature(spark, table_path(folder, TABLE)))


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at)`` of complete rows; the others
    are quarantined with a reason."""
    raw = read_table(spark, folder, TABLE)
    quarantined_ratings(raw).write.mode("error").parquet(os.path.join(run_dir(spark, "parse_ratings"), "quarantine"))
    return valid_ratings(raw)


def similar_movies(spark: SparkSession, folder: str, n: int = 10, min_common: int = 5) -> DataFrame:
    """For every movie the ``n`` movies that the same users rated most alike; written as a table."""
    return saved(recommend.similar_movies(_valid(spark, folder), n, min_common), "similar_movies")


def rating_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, the ratings older than one already seen, and how far behind.

    The latest rating time seen so far is found in two steps, so that no task
    gets the whole feed: over the minutes before a row's own, of which only the
    maxima are put in order, and over the earlier rows of that minute.
    """
    feed = (read_table(spark, folder, "rating_feed").select("arrival_id", "arrived_at", "rated_at")
            .withColumn("minute", F.date_trunc("minute", "arrived_at")))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (feed.groupBy("minute").agg(F.max("rated_at").alias("latest"))
               .select("minute", F.max("latest").over(before).alias("earlier")))
    within = (Window.partitionBy("minute").orderBy("arrived_at", "arrival_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = feed.withColumn("own", F.max("rated_at").over(within)).join(minutes, "minute")
    latest = F.greatest("own", "earlier")
    behind = F.when(F.col("rated_at") < latest, F.unix_micros(latest) - F.unix_micros("rated_at"))
    return (seen.groupBy(F.to_date("arrived_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.count(behind).alias("late_ratings"),
                 F.floor(F.max(behind) / 1_000_000).alias("max_behind_seconds")))


def rating_totals_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.rating_totals(_valid(spark, folder), "movie_id")


def rating_totals_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.rating_totals(_valid(spark, folder), "user_id")


def top_movies(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return recommend.top_by_total(_valid(spark, folder), "movie_id", n)


def top_users(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return recommend.top_by_total(_valid(spark, folder), "user_id", n)


def ratings_random_split(spark: SparkSession, folder: str, weights: Sequence[float] = (0.8, 0.2),
                         seed: int = SEED) -> DataFrame:
    """Every valid rating with ``split`` drawn from a hash of seed and row."""
    return recommend.split_ratings(_valid(spark, folder), weights, seed)


def _train_test(spark: SparkSession, folder: str, train_fraction: float = 0.8):
    split = recommend.split_ratings(_valid(spark, folder), (train_fraction, 1 - train_fraction), SEED)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def als_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-4 factors of every user and movie (10 iterations, reg 0.1, seed 12)."""
    return recommend.factors(recommend.fit(_valid(spark, folder), 4, 10, 0.1, SEED))


def als_fit_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-10 non-negative factors of every user and movie."""
    return recommend.factors(recommend.fit(_valid(spark, folder), 10, 10, 0.1, SEED, nonnegative=True))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings scored by the rank-4 model fitted on the 80% split."""
    train, test = _train_test(spark, folder, 0.8)
    model = recommend.fit(train, 4, 10, 0.1, SEED)
    return recommend.predict(model, test).select("user_id", "movie_id", "rating", "prediction")


def als_compare_splits(spark: SparkSession, folder: str, fractions: Sequence[float] = (0.8, 0.6)) -> DataFrame:
    """Test error of the rank-4 model under each training fraction."""
    out = None
    for f in fractions:
        train, test = _train_test(spark, folder, f)
        model = recommend.fit(train, 4, 10, 0.1, SEED)
        m = recommend.regression_metrics(recommend.predict(model, test)).first()
        row = spark.createDataFrame([(float(f), m["mse"], m["rmse"], m["mae"])],
                                    "train_fraction double, mse double, rmse double, mae double")
        out = row if out is None else out.unionByName(row)
    return out


def _tune_dir(spark: SparkSession, folder: str) -> str:
    return job_dir(spark, "als_tune", *_key(spark, folder), SEED)


def als_tune(spark: SparkSession, folder: str, candidates=None, parallelism: int = 8) -> DataFrame:
    """Validation MAE of each grid point (non-negative factors); resumable."""
    train, _ = _train_test(spark, folder, 0.8)
    cands = candidates or recommend.grid()
    return recommend.tune(train, cands, os.path.join(_tune_dir(spark, folder), "candidates"), SEED,
                          parallelism=parallelism)


def _refit_best(spark: SparkSession, folder: str, folder_best: str) -> str:
    """Refit the best grid point on the training split; the folder it was saved in."""
    best = recommend.best_candidate(als_tune(spark, folder))
    train, _ = _train_test(spark, folder, 0.8)
    model = recommend.fit(train, best[0], best[1], best[2], SEED, nonnegative=True)

    def save(p: str) -> None:
        recommend.save_model(model, os.path.join(p, "model"))
        spark.createDataFrame([best], "rank int, max_iter int, reg double").coalesce(1) \
            .write.mode("error").parquet(os.path.join(p, "params"))

    return write_attempt(spark, folder_best, save)


def _best_model(spark: SparkSession, folder: str):
    """The refitted best grid point and its parameters, saved once per input."""
    folder_best = os.path.join(_tune_dir(spark, folder), "best")
    path = latest_attempt(spark, folder_best)
    if path is None:
        path = _refit_best(spark, folder, folder_best)
        free_unused(spark)  # the saved model is read instead
    p = spark.read.parquet(os.path.join(path, "params")).first()
    return (recommend.load_model(spark, os.path.join(path, "model")),
            (int(p["rank"]), int(p["max_iter"]), float(p["reg"])))


def als_tune_report(spark: SparkSession, folder: str) -> DataFrame:
    """Best grid point refitted on the training split, with its test MAE."""
    model, best = _best_model(spark, folder)
    _, test = _train_test(spark, folder, 0.8)
    mae = recommend.regression_metrics(recommend.predict(model, test)).first()["mae"]
    return spark.createDataFrame([(best[0], best[1], best[2], mae)],
                                 "rank int, max_iter int, reg double, test_mae double")


def recommend_all_users(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """Top fifteen movies for every user of the tuned model, written as a table."""
    model, _ = _best_model(spark, folder)
    out = os.path.join(run_dir(spark, "recommend_all_users"), "recommendations")
    recommend.recommend_all(model, n).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def recommend_for_users(spark: SparkSession, folder: str, users: Sequence[int] = (10, 14), n: int = 15) -> DataFrame:
    """Top fifteen movies for the chosen users of the tuned model."""
    model, _ = _best_model(spark, folder)
    chosen = spark.createDataFrame([(int(u),) for u in users], "user_id int")
    return recommend.recommend_for(model, chosen, n)


# DuckDB statements over a view ``ratings`` that state what the jobs return.
VALID_CTE = """
WITH v AS (SELECT user_id, movie_id, rating, rated_at FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND user_id IS NOT NULL)
"""

PARSE_RATINGS_SQL = VALID_CTE + "SELECT user_id, movie_id, rating, rated_at FROM v"

RATING_TOTALS_BY_MOVIE_SQL = VALID_CTE + "SELECT movie_id, CAST(SUM(rating) AS BIGINT) AS total FROM v GROUP BY movie_id"

RATING_TOTALS_BY_USER_SQL = VALID_CTE + "SELECT user_id, CAST(SUM(rating) AS BIGINT) AS total FROM v GROUP BY user_id"

TOP_MOVIES_SQL = VALID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, movie_id) AS INTEGER) AS rank, movie_id, total
FROM (SELECT movie_id, CAST(SUM(rating) AS BIGINT) AS total FROM v GROUP BY movie_id)
ORDER BY total DESC, movie_id LIMIT 20
"""

TOP_USERS_SQL = VALID_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, user_id) AS INTEGER) AS rank, user_id, total
FROM (SELECT user_id, CAST(SUM(rating) AS BIGINT) AS total FROM v GROUP BY user_id)
ORDER BY total DESC, user_id LIMIT 15
"""

RATING_LATE_ARRIVALS_SQL = """
SELECT CAST(arrived_at AS DATE) AS arrival_day, COUNT(*) AS ratings, COUNT(behind) AS late_ratings,
       CAST(MAX(behind) // 1000000 AS BIGINT) AS max_behind_seconds
FROM (SELECT *, CASE WHEN rated_at < seen THEN epoch_us(seen) - epoch_us(rated_at) END AS behind
      FROM (SELECT *, MAX(rated_at) OVER (ORDER BY arrived_at, arrival_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM rating_feed))
GROUP BY 1
"""

SIMILAR_MOVIES_SQL = """
WITH r AS (
  SELECT user_id, movie_id, CAST(rating AS BIGINT) AS rating FROM ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
), m AS (
  SELECT movie_id, sqrt(SUM(rating * rating)) AS norm FROM r GROUP BY movie_id
), p AS (
  SELECT a.movie_id, b.movie_id AS similar_id, SUM(a.rating * b.rating) AS product, COUNT(*) AS common_users
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING COUNT(*) >= 5
), s AS (
  SELECT p.movie_id, similar_id, round(product / (least(m.norm, o.norm) * greatest(m.norm, o.norm)), 6) AS similarity, common_users
  FROM p JOIN m ON m.movie_id = p.movie_id JOIN m o ON o.movie_id = similar_id WHERE m.norm > 0 AND o.norm > 0
)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, similarity, common_users FROM s
WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) QUALIFY row_number() OVER w <= 10
"""
