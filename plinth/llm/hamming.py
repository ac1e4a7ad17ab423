"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits, and every segment has a table from its
value to the codes that have it. If two codes differ in at most ``m (r + 1) - 1``
bits, one of their ``m`` segments differs in at most ``r``. A search therefore looks
up segment values at distance 0, 1, 2, ... from the query's and stops as soon as the
k-th best verified distance is within what these radii cover.

Queries meet all rows in blocks of bounded size; the best of each block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries in a block at most, on average.
INDEX_BLOCK, QUERY_BLOCK = 1 << 18, 1 << 12
SEGMENT = 16


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``(vec_id, code)``: one bit per component of ``embedding``, set if it is positive.

    Shorter vectors are filled up with 0 bits, as are NULL and NaN components. Rows
    without an id or a vector are left out.
    """
    present = vectors.select("vec_id", "embedding").dropna()
    widest = present.agg(F.max(F.size("embedding"))).first()[0] or 0
    n_bytes = max(1, -(-widest // SEGMENT)) * SEGMENT // 8

    @F.pandas_udf("binary")
    def signs(column: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.asarray(v, float) > 0).tobytes().ljust(n_bytes, b"\0") for v in column],
                         dtype=object)

    return present.select("vec_id", signs("embedding").alias("code"))


class MultiIndex:
    """Tables from segment values to the rows of a block of codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.tables = []
        for segment in codes.view(np.uint16).T:
            order = np.argsort(segment, kind="stable")
            values, start = np.unique(segment[order], return_index=True)
            self.tables.append((values, start, np.append(start[1:], len(order)), order))

    def nearest(self, own_id: int, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` rows nearest to ``code``, other than ``own_id``.

        Equal distances are ordered by id.
        """
        apart = [np.bitwise_count(values ^ s) for (values, *_), s in zip(self.tables, code.view(np.uint16))]
        found, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT + 1):
            new = [order[s:e] for (_, start, end, order), far in zip(self.tables, apart)
                   for at in [np.flatnonzero(far == radius)] for s, e in zip(start[at].tolist(), end[at].tolist())]
            if new:
                rows = np.setdiff1d(np.concatenate(new), found)
                rows = rows[self.ids[rows] != own_id]
                found = np.concatenate([found, rows])
                distance = np.concatenate([distance, np.bitwise_count(self.codes[rows] ^ code).sum(1, np.int64)])
            covered = len(self.tables) * (radius + 1) - 1
            if np.count_nonzero(distance <= covered) >= k:
                break
        best = np.lexsort([self.ids[found], distance])[:k]
        return self.ids[found[best]], distance[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, distance)``: the ``k`` nearest codes of each query.

    Both tables have ``vec_id`` (a whole number) and ``code`` (equally long byte
    strings). A query never finds rows with its own id. Equal distances are ranked
    by id. With fewer than ``k`` other rows, all of them are returned.
    """
    blocks = 1 + codes.count() // INDEX_BLOCK
    slices = 1 + queries.count() // QUERY_BLOCK

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "code", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(rows) and len(asked):
            as_array = lambda c: np.frombuffer(b"".join(c), np.uint8).reshape(len(c), -1)
            index = MultiIndex(rows["vec_id"].to_numpy(), as_array(rows["code"]))
            for own_id, code in zip(asked["vec_id"], as_array(asked["code"])):
                ids, distance = index.nearest(own_id, code, k)
                parts.append(pd.DataFrame({"query_id": own_id, "vec_id": ids, "distance": distance}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "distance": []}, dtype="int64")

    pair = ["block", "slice"]
    found = (dealt(codes, "block", blocks, "slice", slices).groupBy(*pair)
             .cogroup(dealt(queries, "slice", slices, "block", blocks).groupBy(*pair))
             .applyInPandas(search, "query_id long, vec_id long, distance long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))
