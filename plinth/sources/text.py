"""Text files in and out.

Reading uses Spark's text source, which ends a line at LF, CR LF or a lone CR
and keeps blank lines. Results of the counting jobs are published as
``key<TAB>value`` lines, one part file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the UTF-8 text files under ``path``: ``(value)``."""
    return spark.read.text(path)


def write_key_values(df: DataFrame, path: str, key: str, value: str, mode: str = "error") -> None:
    """Write ``key<TAB>value`` text lines.

    ``mode="error"`` (the default) refuses to write into an existing folder.
    """
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_key_values(spark: SparkSession, path: str, key: str, value: str,
                    value_type: str = "bigint") -> DataFrame:
    """Read back ``key<TAB>value`` lines written by :func:`write_key_values`.

    The value is the text after the last tab, so a key may itself hold tabs.
    """
    pattern = "(?s)^(.*)\t([^\t]*)$"
    raw = spark.read.text(path)
    return raw.select(F.regexp_extract("value", pattern, 1).alias(key),
                      F.regexp_extract("value", pattern, 2).cast(value_type).alias(value))


def drop_header(lines: DataFrame, text_col: str = "line", order_col: str = "line_id") -> DataFrame:
    """Drop the first line (smallest ``order_col``) and every line equal to it.

    The header is found with one aggregate and joined back as a one-row
    broadcast, so the filter stays a map-side anti join.
    """
    header = lines.agg(F.min_by(F.col(text_col), F.col(order_col)).alias("_header"))
    return lines.join(F.broadcast(header), F.col(text_col) == F.col("_header"), "left_anti")
