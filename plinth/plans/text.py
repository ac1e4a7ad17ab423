"""Jobs over the landed book text (table ``text_lines``).

Each job is a function of ``(spark, folder)`` that reads ``text_lines`` from
``folder`` and returns a DataFrame. Counting jobs also publish their result as
``key<TAB>count`` text in a fresh run folder under the work directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators import words
from plinth.session import path_exists, run_dir
from plinth.sources.tables import read_table, table_path
from plinth.sources.text import drop_header, read_key_values, read_lines, write_key_values

TABLE = "text_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines of ``folder``: its ``text_lines`` table, or else the lines
    of the text files in it."""
    if path_exists(spark, table_path(folder, TABLE)):
        return read_table(spark, folder, TABLE)
    return read_lines(spark, folder).withColumnRenamed("value", "line")


def line_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count every line (blank and repeated ones too) under the key ``linecount``.

    The count is published in ``output``, which must not exist yet, or else in a
    new run folder.
    """
    result = words.line_count(_lines(spark, folder))
    out = output or os.path.join(run_dir(spark, "line_count"), "counts")
    write_key_values(result, out, "key", "count", mode="error")
    return read_key_values(spark, out, "key", "count")


def word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Frequency of every whitespace token, published as ``word<TAB>count`` lines
    in ``output``, which must not exist yet, or else in a new run folder."""
    result = words.word_count(_lines(spark, folder), "line", "whitespace")
    out = output or os.path.join(run_dir(spark, "word_count"), "counts")
    write_key_values(result, out, "word", "count", mode="error")
    return read_key_values(spark, out, "word", "count")


def keyword_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of the default keywords among space-separated tokens."""
    return words.keyword_count(_lines(spark, folder))


def clean_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies after deleting ASCII punctuation."""
    return words.clean_word_count(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent clean words."""
    return words.top_words(_lines(spark, folder), n=10)


def rarest_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten least frequent clean words."""
    return words.rarest_words(_lines(spark, folder), n=10)


def tokenize_lines(spark: SparkSession, folder: str, mode: str = "whitespace") -> DataFrame:
    """One row per token occurrence with the line_id of its line."""
    return words.tokenize(_lines(spark, folder), "line", mode, keep=["line_id"])


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines except the header (first line) and copies of it."""
    return drop_header(_lines(spark, folder), "line", "line_id")


def top_words_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent clean words of each book."""
    return words.top_words_by_group(_lines(spark, folder), "book_id", n=5)


def distinctive_words(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n clean words that set each book apart: ``(book_id, rank, word, count, score)``.

    A word's score is its count in the book times the log of the share of books
    that have it, inverted; a word of every book scores 0.
    """
    lines = _lines(spark, folder)
    counts = (words.tokenize(lines, "line", "clean", keep=["book_id"]).groupBy("book_id", "word")
              .agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_books"))
    total = lines.agg(F.count_distinct("book_id").alias("_all"))
    score = F.round(F.col("count") * F.log(F.col("_all") / F.col("_books")), 6)
    order = Window.partitionBy("book_id").orderBy(F.col("score").desc(), F.col("word").asc())
    return (counts.join(spread, "word").join(F.broadcast(total)).withColumn("score", score)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("book_id", "rank", "word", "count", "score"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct whitespace tokens."""
    return words.approx_distinct_words(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten most frequent whitespace tokens, one pass."""
    return words.approx_top_words(_lines(spark, folder), n=10)


# DuckDB statements over a view ``text_lines`` that state what the jobs return.
WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

LINE_COUNT_SQL = """
SELECT 'linecount' AS key, COUNT(*) AS count FROM text_lines HAVING COUNT(*) > 0
"""

KEYWORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word IN ('Shakespeare', 'why', 'Lord', 'Library', 'GUTENBERG', 'WILLIAM', 'COLLEGE', 'WORLD')
GROUP BY word
"""

CLEAN_WORDS_CTE = r"""
WITH clean AS (
  SELECT book_id, unnest(string_split(translate(line, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', ''), ' ')) AS word
  FROM text_lines
), counts AS (
  SELECT word, COUNT(*) AS count FROM clean WHERE word <> '' GROUP BY word
)
"""

CLEAN_WORD_COUNT_SQL = CLEAN_WORDS_CTE + "SELECT word, count FROM counts"

TOP_WORDS_SQL = CLEAN_WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 10
"""

RAREST_WORDS_SQL = CLEAN_WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count ASC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count ASC, word LIMIT 10
"""

TOP_WORDS_BY_BOOK_SQL = CLEAN_WORDS_CTE + """
, by_book AS (
  SELECT book_id, word, COUNT(*) AS count FROM clean WHERE word <> '' GROUP BY book_id, word
)
SELECT book_id, rank, word, count FROM (
  SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY count DESC, word) AS INTEGER) AS rank,
         word, count
  FROM by_book)
WHERE rank <= 5
"""

TOKENIZE_LINES_SQL = r"""
SELECT line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
"""

DROP_HEADER_LINES_SQL = """
SELECT line_id, book_id, line_no, line FROM text_lines
WHERE line <> (SELECT line FROM text_lines ORDER BY line_id LIMIT 1)
"""

STREAMING_LINE_COUNT_SQL = "SELECT book_id, COUNT(*) AS lines FROM text_lines GROUP BY book_id"

DISTINCTIVE_WORDS_SQL = r"""
WITH w AS (
  SELECT book_id, unnest(string_split(regexp_replace(line, '[!-/:-@\[-`{-~]', '', 'g'), ' ')) AS word FROM text_lines
), c AS (
  SELECT book_id, word, COUNT(*) AS count FROM w WHERE word <> '' GROUP BY ALL
), s AS (
  SELECT *, round(count * ln((SELECT COUNT(DISTINCT book_id) FROM text_lines) / COUNT(*) OVER (PARTITION BY word)), 6)
    AS score FROM c
)
SELECT * FROM (
  SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS INTEGER) AS rank,
         word, count, score FROM s)
WHERE rank <= 10
"""
