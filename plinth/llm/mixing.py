"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words from its weight. A document of a
source is then expected ``target / source size`` times in the mix. Walking
through a source's documents, these expectations are summed up from one random
offset, and a document is taken once for every whole number its sum crosses.
The copies of one source therefore never stray from the expected number by one.

The walk is distributed: documents are ordered by size class, then by a hash
part within the class. Only counts per (source, class, part) are summed up in
order, so a source holding most of the corpus is still numbered by many tasks.
Ordering by size keeps the words taken, not just the documents, near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.common import null_safe, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Size classes per factor e of the word count, and hash parts of one class.
CLASSES, PARTS = 16, 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``(source, source_size)``, one row per source.

    Sources in code point order (NULL last) take the weights in turn and share
    the sum of all sizes. No target exceeds ``max_repeats`` times its source's
    size; the excess is shared again by weight. In order of cap per weight, the
    capped sources come first, so running sums find the common level at which
    the others are filled. Only the table of sources passes through one task.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("_weight", F.get(turn, number % len(weights)))
              .withColumn("_cap", F.col("source_size") * float(max_repeats)))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    filled = (ranked.withColumn("_level", level)
              .withColumn("_open", F.col("_level") * F.col("_weight") <= F.col("_cap")))
    common = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    return (filled.withColumn("target", F.when(F.col("_open"), common * F.col("_weight"))
                              .otherwise(F.col("_cap")))
            .drop("_weight", "_cap", "_level", "_open"))


def _offset(source_key: Column, seed: int) -> Column:
    """Random number in [0, 1), fixed by seed and source."""
    return F.pmod(F.xxhash64(F.lit(seed), source_key), F.lit(1 << 30)) / float(1 << 30)


def mix(docs: DataFrame, keep: Sequence[str] = ("doc_id",), weights: Sequence[float] = WEIGHTS,
        max_repeats: float = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Number of copies of each document in the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``row`` (a struct
    of the ``keep`` columns), ``size`` (words), ``source_size``, ``target`` and
    ``copies``, one row per input row. Reruns with the same seed agree.

    NULL or blank texts have size 0. Documents without a source form a source of
    their own. Repeated rows are taken independently. An empty table gives an
    empty result.
    """
    size = word_count(F.col("text"))
    sized = docs.select(
        F.struct(*keep).alias("row"), "source", null_safe(F.col("source")).alias("source_key"),
        size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
    ).withColumns({
        "size_class": F.floor(F.log1p(F.col("size").cast("double")) * CLASSES).cast("int"),
        "part": F.pmod(F.col("place"), F.lit(PARTS)).cast("int"),
    })
    stratum = ["source_key", "size_class", "part"]
    strata = sized.groupBy(*stratum).agg(
        F.min("source").alias("source"), F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(
        strata.groupBy("source_key").agg(F.min("source").alias("source"),
                                         F.sum("words").alias("source_size")),
        weights, max_repeats).drop("source")
    earlier = (Window.partitionBy("source_key").orderBy("size_class", "part")
               .rowsBetween(Window.unboundedPreceding, -1))
    strata = (strata.select(*stratum, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
              .join(targets, "source_key"))

    rank = F.row_number().over(Window.partitionBy(*stratum).orderBy("place"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("earlier") + F.col("rank")
    start = _offset(F.col("source_key"), seed)
    copies = F.floor(place * rate + start) - F.floor((place - 1) * rate + start)
    return (sized.drop("source").withColumn("rank", rank).join(strata, stratum)
            .select("row", "size", "source_size", "target", copies.cast("long").alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every column of ``docs``, each row as often as it is taken."""
    taken = mix(docs, keep=docs.columns, **options).filter("copies > 0")
    return (taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("row.*"))
