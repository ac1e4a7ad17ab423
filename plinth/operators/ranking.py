"""Top-k helpers that never sort or gather more than they must.

``top_n`` keeps the first ``n`` rows of a total order: Spark plans it as
``TakeOrderedAndProject`` (a per-partition top-n, then a merge of n rows per
partition), so the full input is never sorted. ``top_n_per_group`` uses a
``row_number`` filter, which Spark turns into ``WindowGroupLimit`` on both
sides of the shuffle, so a hot group ships at most n rows per input partition.
``numbered`` gives every row its place in a total order without gathering them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import run_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based ``rank`` column first.

    ``order`` must be a total order (end it with a key) for the result to be
    repeatable.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    head = df.orderBy(*order).limit(n)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
    rest = [c for c in df.columns if c not in group]
    return ranked.select(*group, rank_col, *rest)


def numbered(df: DataFrame, order: Sequence[Column | str], name: str = "rank", start: int = 1) -> DataFrame:
    """Add ``name``: each row's place under ``order``, counted from ``start`` without gaps.

    The rows are dealt out by ranges of ``order`` and each task numbers its own; the
    tasks' row counts, one number for each, give the place at which a range begins.
    The sorted rows are written to the work folder, which fixes their ranges.
    Rows that tie on all of ``order`` are numbered in any order.
    """
    path = run_dir(df.sparkSession, "numbered")
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path)
    # monotonically_increasing_id: the task's number in the upper 31 bits, the row's in the lower 33.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + start
    return placed.join(F.broadcast(ranges), "_range").select(*[F.col(f"`{c}`") for c in df.columns], place.alias(name))


def numbered_in_groups(df: DataFrame, group: str, order: Sequence[Column | str], name: str = "rank",
                       start: int = 1) -> DataFrame:
    """Add ``name``: each row's place within its ``group`` under ``order``, counted from ``start``.

    All rows are numbered together, so one large group is shared by many tasks; a row's
    place in its group is then its distance from the group's first row.
    """
    placed = numbered(df, [group, *order], "_at")
    first = placed.groupBy(group).agg(F.min("_at").alias("_first"))
    return placed.join(first, group).select(*[F.col(f"`{c}`") for c in df.columns],
                                            (F.col("_at") - F.col("_first") + start).alias(name))
