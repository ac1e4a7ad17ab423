"""Exact k-nearest-neighbour join and classifier by Euclidean distance.

Ordering is by ``(distance, neighbour id)``, so ties are broken by the lower id
and the result is exact and repeatable. The join avoids comparing every query
with every training row:

1. **Duplicates collapse.** Of several training rows with the same feature
   vector only the ``k`` lowest ids can ever be chosen, so each vector keeps
   at most ``k`` ids (a ``row_number`` filter that Spark applies before the
   shuffle, so a vector repeated a billion times costs ``k`` rows per task).
   Identical query vectors have identical neighbours, so queries are reduced
   to their distinct vectors and joined back at the end.
2. **Cells.** Training vectors are cut into cells by a k-d tree: a cell with over
   ``cell_size`` different vectors is cut by quantiles of the feature that spreads most
   in it, again and again. Different vectors always differ somewhere, so every cell
   gets small enough, whatever values are tied. The tree is kept as one table of cuts for each level.
3. **Radius.** Each query vector is compared with the training rows of its own
   cell; the ``k``-th smallest distance there bounds the true one from above. In a
   cell with too few rows, ``k`` rows of the cell that it was cut from give the bound.
4. **Exact pass.** Any row within that radius differs by at most the radius
   along each feature, so a query goes down the tree only into cells that its
   radius reaches. Each (cell, queries, training rows) group is solved with
   NumPy in ``cogroup().applyInPandas`` and keeps a local top-k per query; a
   final ``row_number`` keeps the global top-k.

Work per query is proportional to the training rows near it, not to the whole
training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.session import saved

_Q = "_q"  # prefix of the query feature columns inside the operator


def _qcols(features: Sequence[str]) -> list[str]:
    return [f"{_Q}{i}" for i in range(len(features))]


def _solvers():
    """The per-cell NumPy routines, defined inside a function so that they are
    shipped to the workers by value and the workers need only NumPy and pandas."""
    import numpy as np

    def distances(q, t):
        # Coordinates are subtracted directly and squares summed in feature
        # order, so equal pairs always give bit-identical distances.
        acc = np.zeros((q.shape[0], t.shape[0]), dtype=np.float64)
        for j in range(q.shape[1]):
            diff = q[:, j][:, None] - t[:, j][None, :]
            acc += diff * diff
        return np.sqrt(acc)

    def chunks(n_q, n_t, budget=4_000_000):
        step = max(1, budget // max(1, n_t))
        for lo in range(0, n_q, step):
            yield lo, min(n_q, lo + step)

    return distances, chunks


def _radius_fn(k: int, nf: int):
    qnames = [f"{_Q}{i}" for i in range(nf)]
    tnames = [f"f{i}" for i in range(nf)]

    def solve(queries, train):
        import numpy as np
        import pandas as pd

        distances, chunks = _helpers
        if queries.empty or train.empty:
            return pd.DataFrame({**{c: pd.Series(dtype="float64") for c in qnames},
                                 "d": pd.Series(dtype="float64")})
        q = queries[qnames].to_numpy(dtype=np.float64)
        t = train[tnames].to_numpy(dtype=np.float64)
        out_q, out_d = [], []
        for lo, hi in chunks(len(q), len(t)):
            d = distances(q[lo:hi], t)
            kk = min(k, d.shape[1])
            part = np.partition(d, kk - 1, axis=1)[:, :kk]
            out_q.append(np.repeat(q[lo:hi], kk, axis=0))
            out_d.append(part.reshape(-1))
        res = pd.DataFrame(np.concatenate(out_q), columns=qnames)
        res["d"] = np.concatenate(out_d)
        return res

    _helpers = _solvers()
    return solve


def _neighbours_fn(k: int, nf: int, with_label: bool):
    qnames = [f"{_Q}{i}" for i in range(nf)]
    tnames = [f"f{i}" for i in range(nf)]

    def solve(queries, train):
        import numpy as np
        import pandas as pd

        distances, chunks = _helpers
        if queries.empty or train.empty:
            cols = {c: pd.Series(dtype="float64") for c in qnames}
            cols["neighbor_id"] = pd.Series(dtype="int64")
            cols["distance"] = pd.Series(dtype="float64")
            if with_label:
                cols["label"] = pd.Series(dtype="int64")
            return pd.DataFrame(cols)
        q = queries[qnames].to_numpy(dtype=np.float64)
        t = train[tnames].to_numpy(dtype=np.float64)
        ids = train["id"].to_numpy(dtype=np.int64)
        labels = train["label"].to_numpy(dtype=np.int64) if with_label else None
        found = []
        for lo, hi in chunks(len(q), len(t)):
            d = distances(q[lo:hi], t)
            kk = min(k, d.shape[1])
            kth = np.partition(d, kk - 1, axis=1)[:, kk - 1]
            # Candidates of all queries of the chunk, by query, distance and id; the first kk of each stay.
            row, near = np.nonzero(d <= kth[:, None])
            order = np.lexsort((ids[near], d[row, near], row))
            row, near = row[order], near[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < kk
            row, near = row[keep], near[keep]
            found.append((lo + row, near, d[row, near]))
        row, near, distance = (np.concatenate(part) for part in zip(*found))
        res = pd.DataFrame(q[row], columns=qnames)
        res["neighbor_id"] = ids[near]
        res["distance"] = distance
        if with_label:
            res["label"] = labels[near]
        return res

    _helpers = _solvers()
    return solve


#: Cells into which one cell is cut at most.
FAN = 16


def _cuts(points: DataFrame, fcols: Sequence[str], cell_size: int) -> DataFrame:
    """``(cell, axis, cuts)`` for the cells with too many different vectors.

    A vector belongs to the part numbered by the cuts below its value. All cuts lie below
    the largest value, so at least two parts get vectors.
    """
    quantiles = [i / FAN for i in range(1, FAN)]

    def spread(i: int, f: str) -> list[Column]:
        return [F.stddev_pop(f).alias(f"spread{i}"), F.max(f).alias(f"top{i}"), F.min(f).alias(f"low{i}"), F.avg(f).alias(f"mean{i}"),
                F.percentile_approx(f, quantiles, 1000).alias(f"at{i}")]

    stats = (points.where("single").groupBy("cell")
             .agg(F.count(F.lit(1)).alias("n"), *[c for i, f in enumerate(fcols) for c in spread(i, f)])
             .where(F.col("n") > cell_size))
    sides = []
    for i in range(len(fcols)):
        cuts = F.array_distinct(F.filter(f"at{i}", lambda c: c < F.col(f"top{i}")))
        other = F.array(F.when(F.col(f"mean{i}") < F.col(f"top{i}"), F.col(f"mean{i}")).otherwise(F.col(f"low{i}")))
        sides.append(F.struct((F.col(f"top{i}") > F.col(f"low{i}")).alias("varies"), F.col(f"spread{i}").alias("spread"),
                              F.lit(i).alias("axis"), F.when(F.size(cuts) > 0, cuts).otherwise(other).alias("cuts")))
    return stats.select("cell", F.array_max(F.array(*sides)).alias("side")).select("cell", "side.axis", "side.cuts")


def _down(rows: DataFrame, cuts: DataFrame, values: Sequence[str], reach: Column | None = None) -> DataFrame:
    """``rows`` moved from the cells of ``cuts`` to their parts: to one part by value, or to
    every part within ``reach`` of it. ``parent`` is the cell that a row's cell was cut from."""
    value = F.get(F.array(*values), F.col("axis"))
    part = lambda x: F.size(F.filter("cuts", lambda c: c < x))
    first = F.col("cell") * FAN + 1
    if reach is None:
        new = first + part(value)
    else:
        # The margin covers the rounding of sums and differences.
        far = reach + (reach + F.abs(value)) * 1e-12
        new = F.explode(F.when(F.col("axis").isNull(), F.array("cell")).otherwise(
            F.transform(F.sequence(part(value - far), part(value + far)), lambda i: first + i)))
    keep = [c for c in rows.columns if c not in ("cell", "parent")]
    joined = rows.join(cuts, "cell", "left")
    cut = F.col("axis").isNotNull()
    return joined.select(*keep, F.when(cut, F.col("cell")).otherwise(F.col("parent")).alias("parent"),
                         (F.when(cut, new).otherwise(F.col("cell")) if reach is None else new).alias("cell"))


def nearest_vectors(queries: DataFrame, train: DataFrame, features: Sequence[str], k: int = 5,
                    train_id: str = "record_id", label: str | None = None, cell_size: int = 1024) -> DataFrame:
    """Top-k training rows for each **distinct** query feature vector.

    Returns the query vector as ``_q0.._qN``, then ``rank``, ``neighbor_id``,
    ``distance`` (and ``label`` when given).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    nf, spark = len(features), queries.sparkSession
    fcols = [f"f{i}" for i in range(nf)]
    qcols = _qcols(features)
    labels = ["label"] if label is not None else []

    trows = train.select(F.col(train_id).cast("long").alias("id"), *[F.col(c).cast("double").alias(f) for c, f in zip(features, fcols)],
                         *[F.col(label).cast("long").alias("label") for _ in labels])
    per_vector = Window.partitionBy(*fcols).orderBy("id")
    at_root = [F.lit(0).cast("long").alias("cell"), F.lit(None).cast("long").alias("parent")]
    points = (trows.withColumn("_rn", F.row_number().over(per_vector)).where(F.col("_rn") <= k)
              .select("*", (F.col("_rn") == 1).alias("single"), *at_root).drop("_rn"))
    points = saved(points, "knn_points")
    qvecs = saved(queries.select(*[F.col(c).cast("double").alias(q) for c, q in zip(features, qcols)]).distinct(), "knn_queries")

    tree, some = [], None
    while True:
        cuts = saved(_cuts(points, fcols, cell_size), "knn_cuts")
        if cuts.isEmpty():
            break
        # A few rows of every cell that is cut, for queries whose own cell has too few.
        first = F.row_number().over(Window.partitionBy("cell").orderBy("id"))
        few = (points.join(cuts.select("cell"), "cell", "left_semi").withColumn("_rn", first).where(F.col("_rn") <= k)
               .select(F.col("cell").alias("parent"), *fcols))
        some = few if some is None else some.union(few)
        points = saved(_down(points, cuts, fcols), "knn_points")
        tree.append(cuts)

    # The per-cell solves are CPU-bound but small in bytes: fix the number of
    # tasks explicitly so adaptive execution does not merge them into one.
    n_cells = points.select("cell").distinct().count()
    parts = max(1, min(n_cells, 4 * spark.sparkContext.defaultParallelism))
    cells = points.drop("parent", "single").repartition(parts, "cell")

    homes = qvecs.select("*", *at_root)
    for cuts in tree:
        homes = _down(homes, cuts, qcols)
    homes = saved(homes, "knn_homes")
    radius_schema = T.StructType([T.StructField(q, T.DoubleType()) for q in qcols] + [T.StructField("d", T.DoubleType())])
    near = (homes.select(*qcols, "cell").repartition(parts, "cell").groupBy("cell").cogroup(cells.groupBy("cell"))
            .applyInPandas(_radius_fn(k, nf), radius_schema))
    if some is not None:
        small = points.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < k)
        square = lambda q, f: (F.col(q) - F.col(f)) * (F.col(q) - F.col(f))
        near_parent = (homes.join(small, "cell", "left_semi").join(some, "parent")
                       .select(*qcols, F.sqrt(reduce(Column.__add__, map(square, qcols, fcols))).alias("d")))
        # Bounds must not count a row twice, so the queries of such cells use the parent's rows alone.
        near = near.join(near_parent.select(*qcols).distinct(), qcols, "left_anti").union(near_parent)
    # The k-th smallest distance; without k training rows in all there is one cell, and no radius is needed.
    radius = near.groupBy(*qcols).agg(F.try_element_at(F.array_sort(F.collect_list("d")), F.lit(k)).alias("_r"))

    visits = saved(qvecs.join(radius, qcols, "left"), "knn_radius").select("*", *at_root)
    for cuts in tree:
        visits = _down(visits, cuts, qcols, F.col("_r"))
    out_fields = ([T.StructField(q, T.DoubleType()) for q in qcols]
                  + [T.StructField("neighbor_id", T.LongType()), T.StructField("distance", T.DoubleType())]
                  + [T.StructField(c, T.LongType()) for c in labels])
    cand = (visits.select(*qcols, "cell").repartition(parts, "cell").groupBy("cell").cogroup(cells.groupBy("cell"))
            .applyInPandas(_neighbours_fn(k, nf, bool(labels)), T.StructType(out_fields)))
    best = Window.partitionBy(*qcols).orderBy("distance", "neighbor_id")
    ranked = cand.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(*qcols, "rank", "neighbor_id", "distance", *labels)


#: Tasks over which the queries that share one vector are dealt in the last join.
VECTOR_SALTS = 8


def _join_on_vector(queries: DataFrame, results: DataFrame, qcols: list[str]) -> DataFrame:
    """Give every query the results of its vector. A vector that very many
    queries repeat is joined by several tasks, each with a copy of its results."""
    dealt = queries.withColumn("_salt", F.pmod(F.xxhash64("query_id"), F.lit(VECTOR_SALTS)).cast("int"))
    copies = results.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(VECTOR_SALTS - 1))))
    return dealt.join(copies, [*qcols, "_salt"], "inner")


def knn_join(queries: DataFrame, train: DataFrame, features: Sequence[str], k: int = 5,
             query_id: str = "record_id", train_id: str = "record_id", **opts) -> DataFrame:
    """``(query_id, rank, neighbor_id, distance)``: the k nearest training rows
    of every query row, ordered by distance then training id."""
    qcols = _qcols(features)
    near = nearest_vectors(queries, train, features, k, train_id, None, **opts)
    q = queries.select(F.col(query_id).alias("query_id"),
                       *[F.col(c).cast("double").alias(qc) for c, qc in zip(features, qcols)])
    return _join_on_vector(q, near, qcols).select("query_id", "rank", "neighbor_id", "distance")


def knn_classify(queries: DataFrame, train: DataFrame, features: Sequence[str], label: str, k: int = 5,
                 query_id: str = "record_id", train_id: str = "record_id", **opts) -> DataFrame:
    """``(query_id, prediction)``: unweighted majority label of the k nearest
    training rows; a tied vote goes to the lower label."""
    qcols = _qcols(features)
    near = nearest_vectors(queries, train, features, k, train_id, label, **opts)
    votes = near.groupBy(*qcols, "label").agg(F.count(F.lit(1)).alias("_v"))
    pick = Window.partitionBy(*qcols).orderBy(F.col("_v").desc(), F.col("label").asc())
    winner = (votes.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)
              .select(*qcols, F.col("label").alias("prediction")))
    q = queries.select(F.col(query_id).alias("query_id"),
                       *[F.col(c).cast("double").alias(qc) for c, qc in zip(features, qcols)])
    return _join_on_vector(q, winner, qcols).select("query_id", F.col("prediction").cast("int").alias("prediction"))
