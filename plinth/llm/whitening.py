"""Whitening of embeddings by spectral divide and conquer.

The covariance of all vectors is summed up by Spark; its size depends on their
dimension alone. Its principal components are found by splitting: the orthogonal polar
factor of the covariance, shifted by its mean eigenvalue, is +1 on the components above
the shift and -1 on those below. The projectors onto both give two smaller problems,
which are split again until single components remain. The polar factor comes from
dynamically weighted Halley steps on QR factorisations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Vectors multiplied at a time.
BATCH = 8192
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # Singular values below this bound are rounding noise.
    low = _EPS / np.sqrt(n)
    for _ in range(50):
        s = low * low
        d = np.cbrt(4 * (1 - s) / (s * s))
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - s) / (s * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))[0]
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * (q[:n] @ q[n:].T)
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(1.0, low * (wa + wb * s) / (1 + wc * s))
        if moved < 1e-12 * n:
            break
    return x


def _parted(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components of ``a`` above and below a shift near its mean eigenvalue."""
    n, draw = len(a), np.random.default_rng(len(a))
    mean, one = np.trace(a) / n, np.eye(n)
    spread = np.linalg.norm(a - mean * one) / np.sqrt(n)
    # A component on the shift has no sign; the next shift is a little aside.
    for aside in (0, 0.11, -0.13, 0.23, -0.29):
        sign = polar_factor(a - (mean + aside * spread) * one)
        k = round((n + np.trace(sign)) / 2)
        if 0 < k < n and np.linalg.norm(sign @ sign - one) < 1e-9 * n:
            above, below = (one + sign) / 2, (one - sign) / 2
            basis = draw.normal(size=(n, n))
            for _ in range(2):
                basis = np.linalg.qr(np.hstack([above @ basis[:, :k], below @ basis[:, k:]]))[0]
            return basis[:, :k], basis[:, k:]
    return None


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its eigenvectors as columns."""
    noise = 4 * _EPS * len(a) * np.linalg.norm(a)
    values, vectors, open_parts = [], [], [np.eye(len(a))] if len(a) else []
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        even = np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) <= noise
        split = None if len(part) == 1 or even else _parted(part)
        if split:
            open_parts += [basis @ side for side in split]
        else:
            values.append(np.diag(part))
            vectors.append(basis)
    if not values:
        return np.zeros(0), np.zeros((0, 0))
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _complete(column: str, size: int | None = None):
    """Whether a vector is there and has only finite entries (and the given size)."""
    good = F.col(column).isNotNull() & F.forall(column, lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False)))
    return good if size is None else good & (F.size(column) == size)


def _arrays(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            rows = batch.slice(at, BATCH)
            yield rows, rows[column].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows.num_rows, -1)


@dataclass
class Covariance:
    """Number, sums and covariance (divisor ``n``) of the complete vectors of a table."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean vector, and what rounding cut off it."""
        exact = [Fraction(s) / max(1, self.n) for s in self.sums.tolist()]
        mean = [float(m) for m in exact]
        return np.array(mean), np.array([float(m - Fraction(r)) for m, r in zip(exact, mean)])


def covariance(vectors: DataFrame, column: str = "embedding") -> Covariance:
    """Covariance of the vectors in ``column``.

    Two passes: the first sums the vectors up, exactly if they hold whole numbers and
    the sums stay below 2**53; the second multiplies them after taking off the mean.
    Each task returns one small matrix, and the matrices are added row by row.
    """
    size = vectors.agg(F.max(F.size(column))).first()[0]
    if not size or size < 0:
        return Covariance(0, np.zeros(0), np.zeros((0, 0)))
    good = vectors.filter(_complete(column, size)).select(F.col(column).alias("v"))

    def added(products) -> np.ndarray:
        """Sums over all tasks of the matrices that ``products`` makes of a block of vectors."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((products(v) for _, v in _arrays(batches, "v")), 0)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["i", "row"])

        def add(rows: pa.Table) -> pa.Table:
            total = np.sum([np.frombuffer(r) for r in rows["row"].to_pylist()], axis=0)
            return pa.table({"i": rows["i"][:1].combine_chunks(), "row": pa.array([total.tobytes()], pa.binary())})

        rows = good.mapInArrow(partial, "i int, row binary").groupBy("i").applyInArrow(add, "i int, row binary").collect()
        return np.array([np.frombuffer(r["row"]) for r in sorted(rows)])

    first = added(lambda v: np.append(v.sum(0), len(v))[None, :])
    if not len(first):
        return Covariance(0, np.zeros(size), np.zeros((size, size)))
    found = Covariance(int(first[0, -1]), first[0, :-1], np.zeros((size, size)))
    mean, rest = found.centre()

    def outer(v: np.ndarray) -> np.ndarray:
        v = v - mean - rest
        return v.T @ v

    found.matrix = added(outer) / found.n
    return found


@dataclass
class Whitening:
    """Principal components of a table of vectors; its size depends on their dimension alone."""

    data: Covariance
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance that each component explains."""
        return self.variances / np.trace(self.data.matrix)


def fit(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening:
    """The first ``components`` principal components of all complete vectors.

    Vectors that are NULL, hold a NULL or non-finite entry, or are shorter than the longest are
    left out. Components without variance are left out too, so there may be fewer.
    """
    data = covariance(vectors, column)
    values, found = principal_components(data.matrix)
    kept = int(np.sum(values[:components] > len(values) * _EPS * values[:1].sum()))
    return Whitening(data, values[:kept], found[:, :kept])


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``: coordinates on the components, each with variance 1 over the fitted vectors.

    Rows whose vector is incomplete or of another size than the fitted ones are left out.
    """
    fitted = vectors.sparkSession.sparkContext.broadcast(
        (*model.data.centre(), model.components / np.sqrt(model.variances)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, rest, scaled = fitted.value
        for rows, v in _arrays(batches, column):
            out = (v - mean - rest) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "whitened"])

    rows = vectors.drop("whitened")
    return rows.filter(_complete(column, len(model.data.sums))).mapInArrow(
        project, StructType([*rows.schema, StructField("whitened", ArrayType(DoubleType()))]))
