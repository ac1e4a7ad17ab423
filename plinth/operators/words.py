"""Line and word counting operators over a DataFrame of text lines.

Every operator takes the lines as a DataFrame and the name of the text column,
so it works on a table, a folder of files read with :func:`read_lines` or a
stream. Counting is a two-phase aggregate: each task pre-counts its own words
before the shuffle, so a very frequent word costs one row per task, not one row
per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.tokens import tokens, whitespace_tokens
from plinth.operators.ranking import top_n, top_n_per_group

# Default keywords of the keyword report, in the order they are listed.
DEFAULT_KEYWORDS = ("Shakespeare", "why", "Lord", "Library", "GUTENBERG", "WILLIAM", "COLLEGE", "WORLD")


def line_count(lines: DataFrame, key: str = "linecount") -> DataFrame:
    """One row ``(key, count)`` with the number of lines; no row for empty input."""
    return (lines.groupBy(F.lit(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("count")))


def tokenize(lines: DataFrame, text_col: str = "line", mode: str = "whitespace",
             keep: Iterable[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(tokens(text_col, mode)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "line", mode: str = "whitespace") -> DataFrame:
    """``(word, count)`` for every distinct token under the tokenizer ``mode``."""
    return tokenize(lines, text_col, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def clean_word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Word counts after deleting ASCII punctuation (the ``clean`` tokenizer)."""
    return word_count(lines, text_col, "clean")


def keyword_count(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                  text_col: str = "line") -> DataFrame:
    """Occurrences of each keyword among space tokens; absent keywords give no row.

    The membership test runs before the aggregate, so only matching tokens are
    shuffled.
    """
    wanted = sorted(set(keywords))
    return (tokenize(lines, text_col, "space").where(F.col("word").isin(wanted))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_words(lines: DataFrame, n: int = 10, text_col: str = "line", mode: str = "clean") -> DataFrame:
    """The ``n`` most frequent words, ties by word: ``(rank, word, count)``."""
    counts = word_count(lines, text_col, mode)
    return top_n(counts, [F.col("count").desc(), F.col("word").asc()], n)


def rarest_words(lines: DataFrame, n: int = 10, text_col: str = "line", mode: str = "clean") -> DataFrame:
    """The ``n`` least frequent words, ties by word: ``(rank, word, count)``."""
    counts = word_count(lines, text_col, mode)
    return top_n(counts, [F.col("count").asc(), F.col("word").asc()], n)


def top_words_by_group(lines: DataFrame, group: str = "book_id", n: int = 5, text_col: str = "line",
                       mode: str = "clean") -> DataFrame:
    """The ``n`` most frequent words of each group: ``(group, rank, word, count)``."""
    counts = (tokenize(lines, text_col, mode, keep=[group])
              .groupBy(group, "word").agg(F.count(F.lit(1)).alias("count")))
    return top_n_per_group(counts, [group], [F.col("count").desc(), F.col("word").asc()], n)


def approx_distinct_words(lines: DataFrame, text_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct whitespace tokens.

    The sketch is merged across tasks, so the estimate does not depend on row
    order or partitioning; ``rsd`` is the relative standard deviation.
    """
    words = lines.select(F.explode(whitespace_tokens(text_col)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd=rsd).cast("double").alias("distinct_words"))


def approx_top_words(lines: DataFrame, n: int = 10, text_col: str = "line",
                     max_items_tracked: int = 16384) -> DataFrame:
    """Heavy hitters in one pass with a mergeable frequent-items sketch.

    Each task keeps a sketch of at most ``max_items_tracked`` counters and the
    sketches are merged, so only sketches cross the shuffle. The estimate of a
    word is within about ``3.5 / max_items_tracked`` times the token total of its
    exact count.
    """
    words = lines.select(F.explode(whitespace_tokens(text_col)).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(n)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"),
                                              F.col("count").cast("double").alias("count"))
