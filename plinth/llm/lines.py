"""Removing boilerplate lines: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.common import null_safe, saved

#: A line is boilerplate on more than this share of its site's pages, ...
RATIO = 0.05
#: ... if at least this many pages have it. Small sites have no reliable shares.
MIN_PAGES = 5


def _stripped(line: Column) -> Column:
    """Lines are compared without the white space around them."""
    return F.trim(line, F.lit(" \t\x0b\f\r"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_stripped(line))


def _frequent(counted: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Lines on more than ``ratio`` of a site's pages: ``(site_key, frequent)``, the rarest first.

    ``counted`` has a row ``(site_key, page, line)`` for each distinct line of a page, and one
    with a NULL line for each page. Counts are summed before the shuffle, so a site with a
    third of all pages, or a line on every page, costs one partial row per task.
    """
    counts = counted.groupBy("site_key", "line").agg(F.count("*").alias("n"))
    totals = counts.filter("line is null").select("site_key", F.col("n").alias("pages"))
    return (counts.filter(F.col("line").isNotNull() & (F.col("n") >= min_pages)).join(totals, "site_key")
            .filter(F.col("n") > ratio * F.col("pages")).groupBy("site_key")
            .agg(F.sort_array(F.collect_list(F.struct("n", "line")))["line"].alias("frequent")))


def boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the keys of its boilerplate lines: ``(site_key, boilerplate)``.

    A page counts once for each of its distinct lines. Copies of a text must not turn its
    own lines into boilerplate, so copies count as one page: pages of a site with the same
    lines throughout, and pages that consist mostly of frequent lines and have the
    same rarest one of these. A site's list is bounded by the lines of an average page
    divided by ``ratio``.
    """
    blank = F.xxhash64(F.lit(""))
    found = F.transform(F.split("text", "\n"), lambda x: F.struct(
        _line_key(x).alias("line"), F.length(_stripped(x)).alias("size")))
    pages = saved(docs.select(null_safe(F.col("source")).alias("site_key"), F.array_distinct(
        F.filter(found, lambda x: x["line"] != blank)).alias("lines")).dropna().distinct(), "pages")
    pages = pages.withColumn("page", F.xxhash64("lines"))

    def lines_of(pages: DataFrame) -> DataFrame:
        each = F.explode(F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("lines.line")))
        return pages.select("site_key", "page", each.alias("line"))

    frequent = saved(_frequent(lines_of(pages), ratio, min_pages), "frequent-lines")
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])
    shared = F.array_intersect("frequent", "lines.line")
    grouped = pages.join(frequent, "site_key").select("site_key", "page", "lines", shared.alias("shared"))
    mostly = 2 * size(F.filter("lines", lambda x: F.array_contains("shared", x["line"]))) > size(F.col("lines"))
    grouped = grouped.withColumn("page", F.when(mostly, F.get("shared", F.lit(0))).otherwise(F.col("page")))
    return _frequent(lines_of(grouped).distinct(), ratio, min_pages).withColumnRenamed("frequent", "boilerplate")


def drop_boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Remove boilerplate lines from ``text``; ``source`` names the site of a page.

    Returns ``row`` (a struct of all columns of ``docs``), ``text`` (what is left),
    ``n_lines`` and ``n_removed``, one row per input row. Blank lines always stay.
    A NULL text stays NULL with no lines; pages without a source form one site.
    Copies and near copies of a page are all returned but count as one page. An empty table
    gives an empty result.
    """
    lists = saved(boilerplate(docs, ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.withColumn("site_key", null_safe(F.col("row.source")))
    text = F.col("row.text")
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(F.col("boilerplate"), _line_key(x)))
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n")))
    return (rows.join(lists, "site_key", "left")
            .select("row", n_lines.cast("long").alias("n_lines"),
                    F.when(F.col("boilerplate").isNull(), F.split(text, "\n")).otherwise(kept).alias("kept"))
            .select("row", F.array_join("kept", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.when(F.col("kept").isNull(), 0).otherwise(F.size("kept")))
                    .cast("long").alias("n_removed")))
