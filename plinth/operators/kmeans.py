"""Lloyd's k-means on 2-D points with an explicit, ordered centre list.

Semantics, kept on purpose:

* a point goes to the centre at the smallest Euclidean distance; equal
  distances go to the lowest position;
* a pass replaces the list by the means of the non-empty clusters in position
  order, so a centre that attracts no point disappears and later ones move
  down (k can shrink);
* the cluster ids reported are the positions in the list the last pass used.

Each pass is one scan of the cached points: the centres are inlined into the
projection as literals (no join, no shuffle of points) and the means are a
two-phase aggregate, so only ``k`` partial rows per task cross the shuffle and
only ``k`` rows reach the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import latest_attempt, list_dir, write_attempt

Centre = tuple[float, float]

# Default centres of the single-step k-means reports: the three centres found
# by an earlier k=3 run, as (x, y).
DEFAULT_CENTRES: tuple[Centre, ...] = ((35.01, 1.78), (9.96, 15.10), (50.00, 30.10))


def _distance(x: Column, y: Column, c: Centre) -> Column:
    return F.sqrt((x - F.lit(float(c[0]))) ** 2 + (y - F.lit(float(c[1]))) ** 2)


def nearest_centre(centres: Sequence[Centre], x: str = "x", y: str = "y") -> Column:
    """INT position of the nearest centre; ties go to the lowest position.

    Written as ``least`` of the distances followed by the first position that
    reaches it, which allocates nothing per row."""
    if not centres:
        raise ValueError("at least one centre is needed")
    xc, yc = F.col(x), F.col(y)
    dists = [_distance(xc, yc, c) for c in centres]
    if len(dists) == 1:
        return F.lit(0)
    best = F.least(*dists)
    expr = F.when(dists[0] == best, F.lit(0))
    for i, d in enumerate(dists[1:], start=1):
        expr = expr.when(d == best, F.lit(i))
    return expr.cast("int")


def nearest_squared_distance(centres: Sequence[Centre], x: str = "x", y: str = "y") -> Column:
    """Squared Euclidean distance to the nearest centre."""
    xc, yc = F.col(x), F.col(y)
    sq = [(xc - F.lit(float(c[0]))) ** 2 + (yc - F.lit(float(c[1]))) ** 2 for c in centres]
    return F.least(*sq) if len(sq) > 1 else sq[0]


def assign_clusters(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add ``cluster``, the position of each point's nearest centre."""
    return points.withColumn("cluster", nearest_centre(centres))


def update_centroids(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """One step: ``(cluster, x, y)`` means of the points nearest to each centre.

    A centre with no point gives no row.
    """
    return (assign_clusters(points.select("x", "y"), centres)
            .groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y")))


def cluster_sizes(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """``(cluster, points)`` for every centre, empty ones included."""
    spark = points.sparkSession
    counts = (assign_clusters(points.select("x", "y"), centres)
              .groupBy("cluster").agg(F.count(F.lit(1)).alias("points")))
    every = spark.range(len(centres)).select(F.col("id").cast("int").alias("cluster"))
    return (every.join(counts, "cluster", "left")
            .select("cluster", F.coalesce("points", F.lit(0)).cast("bigint").alias("points")))


def kmeans_cost(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """``(cost, points)``: summed squared distance to the nearest centre."""
    return points.agg(F.sum(nearest_squared_distance(centres)).alias("cost"),
                      F.count(F.lit(1)).alias("points"))


def _pass(points: DataFrame, centres: Sequence[Centre]) -> list[tuple[int, float, float]]:
    rows = update_centroids(points, centres).collect()
    return sorted((int(r["cluster"]), float(r["x"]), float(r["y"])) for r in rows)


def refine(points: DataFrame, start: Sequence[Centre], passes: int = 20,
           on_pass: Callable[[int, list[tuple[int, float, float]]], None] | None = None,
           first_pass: int = 1) -> list[tuple[int, float, float]]:
    """Run Lloyd passes ``first_pass..passes`` from ``start``.

    Returns ``(cluster, x, y)`` of the last pass, where ``cluster`` is the
    position in the list that pass used. ``on_pass(n, rows)`` is called after
    each pass (used to save progress). Stops early once a pass leaves the list
    unchanged, which cannot change the result.
    """
    centres = [(float(x), float(y)) for x, y in start]
    if not centres:
        raise ValueError("at least one start centre is needed")
    cached = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [(i, x, y) for i, (x, y) in enumerate(centres)]
        for n in range(first_pass, passes + 1):
            rows = _pass(cached, centres)
            if on_pass is not None:
                on_pass(n, rows)
            if not rows:
                break
            new = [(x, y) for _, x, y in rows]
            if new == centres:
                break
            centres = new
        return rows
    finally:
        cached.unpersist()


def centres_frame(spark: SparkSession, rows: Sequence[tuple[int, float, float]]) -> DataFrame:
    """A small DataFrame ``(cluster, x, y)`` from centre rows."""
    return spark.createDataFrame([(int(c), float(x), float(y)) for c, x, y in rows],
                                 "cluster int, x double, y double")


def seeded_start(k: int, seed: int, low: int = -50, high: int = 50) -> list[Centre]:
    """``k`` start centres with integer coordinates in ``[low, high)``.

    All x values are distinct and all y values are distinct; the data is not
    looked at.
    """
    if k < 1 or k > high - low:
        raise ValueError(f"k must be between 1 and {high - low}")
    rng = np.random.default_rng(seed)
    xs = rng.choice(high - low, size=k, replace=False) + low
    ys = rng.choice(high - low, size=k, replace=False) + low
    return [(float(x), float(y)) for x, y in zip(xs, ys)]


def format_centres(centres: DataFrame) -> DataFrame:
    """``(cluster, point)`` with the point written as ``x,y``."""
    return centres.select("cluster", F.concat_ws(",", F.col("x").cast("string"),
                                                 F.col("y").cast("string")).alias("point"))


def save_centres(spark: SparkSession, rows: Sequence[tuple[int, float, float]], path: str) -> None:
    """Write an ordered centre list as Parquet ``(cluster, x, y)`` into a new folder."""
    centres_frame(spark, rows).coalesce(1).write.mode("error").parquet(path)


def load_centres(spark: SparkSession, path: str) -> list[tuple[int, float, float]]:
    """Read a centre list written by :func:`save_centres`, in cluster order."""
    rows = spark.read.parquet(path).collect()
    return sorted((int(r["cluster"]), float(r["x"]), float(r["y"])) for r in rows)


def _pass_folder(state_dir: str, n: int) -> str:
    return os.path.join(state_dir, f"pass={n:05d}")


def load_pass(spark: SparkSession, state_dir: str, n: int) -> list[tuple[int, float, float]]:
    """The centre list saved after pass ``n``."""
    path = latest_attempt(spark, _pass_folder(state_dir, n))
    if path is None:
        raise FileNotFoundError(f"no complete save of pass {n} under {state_dir}")
    return load_centres(spark, path)


def last_saved_pass(spark: SparkSession, state_dir: str) -> int:
    """Number of the last pass whose save completed (0 when none)."""
    done = 0
    for name in list_dir(spark, state_dir):
        if name.startswith("pass=") and latest_attempt(spark, os.path.join(state_dir, name)):
            done = max(done, int(name.split("=", 1)[1]))
    return done


def refine_resumable(points: DataFrame, start: Sequence[Centre], state_dir: str,
                     passes: int = 20) -> list[tuple[int, float, float]]:
    """:func:`refine` that saves centres after each pass and resumes after a stop.

    Pass ``n`` is saved under ``state_dir/pass=n`` in a folder that is marked
    complete once written; a restart continues after the last complete save
    and gives the same result as an uninterrupted run.
    """
    spark = points.sparkSession
    done = last_saved_pass(spark, state_dir)
    if done:
        rows = load_pass(spark, state_dir, done)
        centres = [(x, y) for _, x, y in rows]
        previous = load_pass(spark, state_dir, done - 1) if done > 1 else None
        before = [(x, y) for _, x, y in previous] if previous else [(float(a), float(b)) for a, b in start]
        if done >= passes or centres == before:
            return rows
    else:
        centres = [(float(x), float(y)) for x, y in start]

    def save(n: int, rows: list[tuple[int, float, float]]) -> None:
        write_attempt(spark, _pass_folder(state_dir, n), lambda p: save_centres(spark, rows, p))

    return refine(points, centres, passes, on_pass=save, first_pass=done + 1)
