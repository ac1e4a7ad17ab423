"""Jobs over one-record-per-line inputs: the integer file (``number_lines``),
``KEY AMOUNT`` lines (``salary_lines``) and ``x,y`` points (``point_lines``).

Rejected lines are written with their id, text and reason to a quarantine
folder of the run, next to the result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.numeric import parity
from plinth.operators import kmeans
from plinth.session import input_signature, job_dir, run_dir, write_attempt
from plinth.sources.records import parse_integers, parse_key_amounts, parse_points, rejected, valid
from plinth.sources.tables import read_table, table_path
from plinth.sources.text import write_key_values


def _quarantine(parsed: DataFrame, id_col: str, job: str, spark: SparkSession) -> str:
    path = os.path.join(run_dir(spark, job), "quarantine")
    rejected(parsed, [id_col, "value"]).write.mode("error").parquet(path)
    return path


def parity_count(spark: SparkSession, folder: str) -> DataFrame:
    """Valid integers counted by parity; invalid lines are quarantined."""
    parsed = parse_integers(read_table(spark, folder, "number_lines"))
    _quarantine(parsed, "line_id", "parity_count", spark)
    return (valid(parsed, ["n"]).groupBy(parity("n").alias("parity"))
            .agg(F.count(F.lit(1)).alias("count")))


def salary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of amounts per key of valid ``KEY AMOUNT`` lines."""
    parsed = parse_key_amounts(read_table(spark, folder, "salary_lines"))
    _quarantine(parsed, "line_id", "salary_totals", spark)
    return valid(parsed, ["key", "amount"]).groupBy("key").agg(F.sum("amount").alias("total"))


def valid_points(spark: SparkSession, folder: str) -> DataFrame:
    """``(point_id, x, y)`` of the valid point lines."""
    return valid(parse_points(read_table(spark, folder, "point_lines")), ["point_id", "x", "y"])


def parse_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed points; bad lines go to the quarantine of the run."""
    parsed = parse_points(read_table(spark, folder, "point_lines"))
    _quarantine(parsed, "point_id", "parse_points", spark)
    return valid(parsed, ["point_id", "x", "y"])


def assign_clusters(spark: SparkSession, folder: str,
                    centres: Sequence[kmeans.Centre] = kmeans.DEFAULT_CENTRES) -> DataFrame:
    """Position of the nearest given centre for every valid point."""
    return kmeans.assign_clusters(valid_points(spark, folder), centres).select("point_id", "cluster")


def update_centroids(spark: SparkSession, folder: str,
                     centres: Sequence[kmeans.Centre] = kmeans.DEFAULT_CENTRES) -> DataFrame:
    """Means of the points nearest to each given centre (one k-means step)."""
    return kmeans.update_centroids(valid_points(spark, folder), centres)


def cluster_sizes(spark: SparkSession, folder: str,
                  centres: Sequence[kmeans.Centre] = kmeans.DEFAULT_CENTRES) -> DataFrame:
    """Number of valid points nearest to each given centre, empty ones included."""
    return kmeans.cluster_sizes(valid_points(spark, folder), centres)


def kmeans_cost(spark: SparkSession, folder: str,
                centres: Sequence[kmeans.Centre] = kmeans.DEFAULT_CENTRES) -> DataFrame:
    """Summed squared distance of the valid points to their nearest centre."""
    return kmeans.kmeans_cost(valid_points(spark, folder), centres)


def kmeans_refine(spark: SparkSession, folder: str,
                  start: Sequence[kmeans.Centre] = kmeans.DEFAULT_CENTRES, passes: int = 20) -> DataFrame:
    """Twenty Lloyd passes from the given start centres."""
    rows = kmeans.refine(valid_points(spark, folder), start, passes)
    return kmeans.centres_frame(spark, rows)


def kmeans_resume(spark: SparkSession, folder: str,
                  start: Sequence[kmeans.Centre] = kmeans.DEFAULT_CENTRES, passes: int = 20,
                  state_dir: str | None = None) -> DataFrame:
    """k-means that saves the centres after each pass and resumes after a stop.

    Without ``state_dir`` the progress folder is derived from the input as it is
    now and the parameters: running the job again resumes where it stopped, and
    starts anew once other points have landed.
    """
    state = state_dir or job_dir(spark, "kmeans_resume", folder, tuple(start), passes,
                                 input_signature(spark, table_path(folder, "point_lines")))
    rows = kmeans.refine_resumable(valid_points(spark, folder), start, state, passes)
    return kmeans.centres_frame(spark, rows)


def kmeans_job(spark: SparkSession, folder: str, k: int, seed: int = 1628, passes: int = 20,
               output: str | None = None) -> DataFrame:
    """The whole clustering job: quarantine bad lines, draw a seeded start,
    refine, and publish the centres as ``cluster<TAB>x,y`` lines.

    The start centres are saved in the run folder. The centres are published
    as a new complete attempt under ``output``, which supersedes earlier runs
    (see :func:`plinth.session.latest_attempt`).
    """
    parsed = parse_points(read_table(spark, folder, "point_lines"))
    base = run_dir(spark, f"kmeans_k{k}")
    rejected(parsed, ["point_id", "value"]).write.mode("error").parquet(os.path.join(base, "quarantine"))
    start = kmeans.seeded_start(k, seed)
    kmeans.save_centres(spark, list((i, x, y) for i, (x, y) in enumerate(start)), os.path.join(base, "start"))
    rows = kmeans.refine(valid(parsed, ["x", "y"]), start, passes)
    result = kmeans.centres_frame(spark, rows)
    out = output or os.path.join(job_dir(spark, f"kmeans_k{k}", folder, seed, passes), "centres")
    # Each run publishes a newer attempt under ``out``; readers take the latest.
    write_attempt(spark, out, lambda p: write_key_values(kmeans.format_centres(result), p, "cluster", "point"))
    return result


def kmeans_compare(spark: SparkSession, folder: str, ks: Sequence[int] = (3, 6), seed: int = 1628,
                   passes: int = 20) -> DataFrame:
    """Within-cluster cost of the seeded k-means result for each k, side by
    side, to choose k from the data: ``(k, clusters, cost, points)``, where
    ``clusters`` is the number of non-empty clusters left after the passes."""
    points = valid_points(spark, folder).select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = []
        for k in ks:
            final = kmeans.refine(points, kmeans.seeded_start(k, seed), passes)
            centres = [(x, y) for _, x, y in final]
            cost = kmeans.kmeans_cost(points, centres).first()
            rows.append((int(k), len(centres), float(cost["cost"]), int(cost["points"])))
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "k int, clusters int, cost double, points bigint")


def kmeans_k3(spark: SparkSession, folder: str) -> DataFrame:
    """k-means with k=3 from a seeded start."""
    return kmeans_job(spark, folder, 3)


def kmeans_k6(spark: SparkSession, folder: str) -> DataFrame:
    """k-means with k=6 from a seeded start."""
    return kmeans_job(spark, folder, 6)


# DuckDB statements over views of the raw tables that state what the jobs return.
PARITY_COUNT_SQL = r"""
WITH t AS (SELECT regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS v FROM number_lines),
n AS (SELECT TRY_CAST(v AS BIGINT) AS n FROM t WHERE regexp_full_match(v, '[+-]?[0-9]+'))
SELECT CASE WHEN abs(n % 2) = 0 THEN 'even' ELSE 'odd' END AS parity, COUNT(*) AS count
FROM n WHERE n IS NOT NULL GROUP BY 1
"""

SALARY_TOTALS_SQL = r"""
WITH f AS (SELECT string_split(value, ' ') AS f FROM salary_lines),
p AS (SELECT f[1] AS key, regexp_replace(f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a FROM f WHERE len(f) >= 2)
SELECT key, SUM(TRY_CAST(a AS BIGINT))::BIGINT AS total FROM p
WHERE regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
GROUP BY key
"""

POINTS_CTE = r"""
WITH f AS (SELECT point_id, string_split(value, ',') AS f FROM point_lines),
t AS (SELECT point_id, trim(f[1], ' ') AS xs, trim(f[2], ' ') AS ys FROM f WHERE len(f) >= 2),
points AS (
  SELECT point_id, TRY_CAST(xs AS DOUBLE) AS x, TRY_CAST(ys AS DOUBLE) AS y FROM t
  WHERE regexp_full_match(xs, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND regexp_full_match(ys, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(xs AS DOUBLE)) AND isfinite(TRY_CAST(ys AS DOUBLE))
),
c AS (SELECT * FROM (VALUES (0, 35.01::DOUBLE, 1.78::DOUBLE), (1, 9.96, 15.10), (2, 50.00, 30.10)) v(cluster, cx, cy)),
assigned AS (
  SELECT point_id, x, y, arg_min(cluster, (sqrt((x - cx) ^ 2 + (y - cy) ^ 2), cluster)) AS cluster,
         min((x - cx) ^ 2 + (y - cy) ^ 2) AS d2
  FROM points, c GROUP BY point_id, x, y
)
"""

PARSE_POINTS_SQL = POINTS_CTE + "SELECT point_id, x, y FROM points"
ASSIGN_CLUSTERS_SQL = POINTS_CTE + "SELECT point_id, CAST(cluster AS INTEGER) AS cluster FROM assigned"
UPDATE_CENTROIDS_SQL = POINTS_CTE + """
SELECT CAST(cluster AS INTEGER) AS cluster, avg(x) AS x, avg(y) AS y FROM assigned GROUP BY cluster
"""
CLUSTER_SIZES_SQL = POINTS_CTE + """
SELECT CAST(c.cluster AS INTEGER) AS cluster, COUNT(a.point_id) AS points
FROM c LEFT JOIN assigned a ON a.cluster = c.cluster GROUP BY c.cluster
"""
KMEANS_COST_SQL = POINTS_CTE + "SELECT sum(d2) AS cost, COUNT(*) AS points FROM assigned"


def _refine_sql(start, passes: int) -> str:
    """Lloyd passes unrolled as one CTE per pass: assign (ties to the lowest
    position), average the non-empty clusters and renumber them by position."""
    values = ", ".join(f"({i}, {float(x)!r}::DOUBLE, {float(y)!r}::DOUBLE)" for i, (x, y) in enumerate(start))
    parts = [POINTS_CTE.rstrip().rstrip(","), f", c0 AS (SELECT * FROM (VALUES {values}) v(cluster, cx, cy))"]
    for p in range(1, passes + 1):
        parts.append(f""", a{p} AS (
  SELECT x, y, arg_min(c.cluster, (sqrt((x - cx) ^ 2 + (y - cy) ^ 2), c.cluster)) AS cluster
  FROM points, c{p - 1} c GROUP BY point_id, x, y
), m{p} AS (SELECT cluster, avg(x) AS x, avg(y) AS y FROM a{p} GROUP BY cluster
), c{p} AS (SELECT CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster, x AS cx, y AS cy FROM m{p})""")
    parts.append(f"\nSELECT CAST(cluster AS INTEGER) AS cluster, x, y FROM m{passes}")
    return "".join(parts)


KMEANS_REFINE_SQL = _refine_sql(kmeans.DEFAULT_CENTRES, 20)
