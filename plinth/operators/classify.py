"""Linear support vector classification and accuracy.

The classifier is Spark's ``LinearSVC`` (hinge loss, L2 penalty) on unscaled
features. A penalty written as ``C`` (weight of the summed hinge loss against
``||w||^2 / 2``) is the same objective as Spark's mean hinge loss with
``regParam = 1 / (C * n)``. Scoring uses the fitted coefficients as a plain
Column expression, so it runs in generated code, works on streams, and gives
NULL when a feature is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_svc(train: DataFrame, features: Sequence[str], label: str, C: float = 1.0,
                   max_iter: int = 100, tol: float = 1e-6, rows_per_partition: int = 200_000) -> LinearSVCModel:
    """Fit a linear SVM with intercept on unscaled features.

    Identical (features, label) rows are merged into one row weighted by their
    count, which leaves the objective unchanged (the hinge loss is a weighted
    mean) but shrinks inputs with many repeated records. Spark's quasi-Newton
    solver can end on a worse point than one it visited on this non-smooth
    loss, so when the last objective is not the lowest the model is refitted
    to the iteration with the lowest objective, which may be the start without any
    weights (the solver is deterministic on the same cached input).
    """
    cols = [F.col(c).cast("double").alias(c) for c in features]
    grouped = (train.select(*cols, F.col(label).cast("double").alias("_label"))
               .groupBy(*features, "_label").agg(F.count(F.lit(1)).cast("double").alias("_weight")))
    stats = grouped.agg(F.count(F.lit(1)).alias("rows"), F.sum("_weight").alias("n")).first()
    n = stats["n"]
    if not n:
        raise ValueError("no training rows")
    # The solver runs several small jobs per iteration: size the partitions by
    # the merged row count, not by the shuffle default.
    parts = max(1, min(train.sparkSession.sparkContext.defaultParallelism * 4,
                       -(-int(stats["rows"]) // rows_per_partition)))
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(grouped) \
        .select("_features", "_label", "_weight").repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        svc = LinearSVC(featuresCol="_features", labelCol="_label", weightCol="_weight", regParam=1.0 / (C * n),
                        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
        model = svc.fit(assembled)
        history = list(model.summary().objectiveHistory)
        best = min(range(len(history)), key=lambda i: history[i])
        if best < len(history) - 1:
            model = svc.copy({svc.maxIter: best}).fit(assembled)
        return model
    finally:
        assembled.unpersist()


def margin(model: LinearSVCModel, features: Sequence[str]) -> Column:
    """``w . x + b`` as a Column expression."""
    w = model.coefficients.toArray()
    expr = F.lit(float(model.intercept))
    for c, wi in zip(features, w):
        expr = expr + F.col(c).cast("double") * F.lit(float(wi))
    return expr


def predict(model: LinearSVCModel, features: Sequence[str]) -> Column:
    """INT prediction: 1 when the margin is positive, 0 otherwise, NULL when a
    feature is NULL (same rule as ``LinearSVCModel.predict`` at threshold 0)."""
    m = margin(model, features)
    return F.when(m.isNull(), F.lit(None)).when(m > F.lit(float(model.getThreshold())), F.lit(1)) \
        .otherwise(F.lit(0)).cast("int")


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def majority_share(df: DataFrame, label: str) -> float:
    """Share of the most frequent label (the accuracy of always guessing it)."""
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts) if counts else 0.0
