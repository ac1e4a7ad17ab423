"""Ranking a long linked list, and running sums along it, with many tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.common import saved

#: One of so many elements, chosen by a hash, stays in the shortened list.
STEP = 16
#: A shortened list with up to so many elements is walked by one task.
SHORT = 1 << 16
#: Places that one window sums up.
BLOCK_BITS = 16


def _walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Steps to the end for all elements of a short list."""
    if not (parts := list(parts)):
        return
    rows = pd.concat(parts, ignore_index=True)
    to, at = dict(zip(rows["id"], rows["to"])), set(rows["id"]) - set(rows["to"].dropna())
    steps, chain = dict(zip(rows["id"], rows["steps"])), []
    at = at.pop() if at else None
    while at in to:
        chain.append(int(at))
        at = to[at]
    yield pd.DataFrame({"id": chain, "far": np.cumsum([steps[i] for i in reversed(chain)], dtype=np.int64)[::-1]})


def _to_end(links: DataFrame, level: int = 0) -> DataFrame:
    """``(id, far)``: sum of ``steps`` from each element ``(id, to, steps)`` to the end of its list.

    Every element jumps along the list, twice as far each time, until it points to one
    of the elements chosen to stay. Those form a shorter list, which is ranked the
    same way; the others add their way to it. Elements that have arrived drop out, so the
    work of all jumps together is a few times the length of the list.
    """
    stays = lambda c: F.pmod(F.xxhash64(F.lit(level), c), F.lit(STEP)) == 0
    arrived = F.col("to").isNull() | stays(F.col("to"))
    settled, moving = [], saved(links, "tour")
    while True:
        known = reduce(DataFrame.union, [*settled, moving]).filter(~stays(F.col("id"))).select(
            F.col("id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        settled.append(moving.filter(arrived))
        going = moving.filter(~arrived)
        if going.isEmpty():
            break
        moving = saved(going.join(known, "to").select("id", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps")), "tour")
    done = reduce(DataFrame.union, settled)
    kept = saved(done.filter(stays(F.col("id"))), "tour")
    far = (kept.repartition(1).mapInPandas(_walk, "id long, far long") if kept.count() <= SHORT
           else _to_end(kept, level + 1))
    far = saved(far, "tour").select(F.col("id").alias("to"), "far")
    return done.join(far, "to", "left").select("id", (F.col("steps") + F.coalesce("far", F.lit(0))).alias("far"))


def places(links: DataFrame) -> DataFrame:
    """``(id, place)`` of the elements ``(id, next)`` of one linked list, from 0.

    ``id`` and ``next`` are whole numbers; ``next`` is NULL for the last element.
    """
    last = F.col("next").isNull()
    far = saved(_to_end(links.select("id", F.col("next").alias("to"), F.when(last, 0).otherwise(1).cast("long").alias("steps"))), "tour")
    return far.select("id", (F.lit(far.count() - 1) - F.col("far")).alias("place"))


def running_sums(rows: DataFrame, place: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with every column of ``values`` summed up from place 0 to the row's own.

    ``place`` numbers the rows without gaps. Only one row for each block of places
    passes through a single task.
    """
    blocks = rows.withColumn("_block", F.shiftright(place, BLOCK_BITS))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.groupBy("_block").agg(*[F.sum(v).alias(v) for v in values])
              .select("_block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values]))
    within: Column = Window.partitionBy("_block").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (blocks.withColumns({v: F.sum(v).over(within) for v in values}).join(before, "_block")
            .withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*rows.columns))
