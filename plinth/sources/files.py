"""Landed files: listing them and reading raw capture files.

Capture files are headerless comma-separated text, usually gzip-compressed;
Spark's text source decompresses them by extension. A gzip file cannot be
split, so each file is read by one task; landing many files keeps the read
parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """``(path, name, length, modified)`` of the files under ``path``.

    Uses the binary-file source without its ``content`` column, so no file is
    read, only listed.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path).select("path", "length", "modificationTime")
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("name"),
                        F.col("length").alias("length"), F.col("modificationTime").alias("modified"))


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """``(capture, line)``: one row per line of the capture files under
    ``path``, with the file's name as ``capture``. Blank lines are kept."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("capture"),
                      F.col("value").alias("line"))


def read_capture_records(spark: SparkSession, path: str) -> DataFrame:
    """``(capture, fields)``: the comma-separated pieces of every line of the capture files.

    The files of a capture lie in the folder ``capture=<name>`` of ``path``. LF, CR LF and a
    lone CR end a line. Blank lines and empty pieces are kept, and nothing is trimmed.
    """
    lines = spark.read.schema("value string, capture string").text(path)
    return lines.select("capture", F.split("value", ",", -1).alias("fields"))


def land_capture_files(spark: SparkSession, path: str, dest: str) -> str:
    """Land capture files as the Parquet table ``<dest>/conn_lines.parquet``
    with columns ``(record_id, capture, line)``, the layout the connection jobs read.

    Record ids are assigned once, here, and stored with the rows, so every
    later job sees the same ids.
    """
    lines = read_capture_files(spark, path).withColumn("record_id", F.monotonically_increasing_id())
    out = os.path.join(dest, "conn_lines.parquet")
    lines.select("record_id", "capture", "line").write.mode("error").parquet(out)
    return out


def describe_fields(df: DataFrame) -> DataFrame:
    """``(position, name, type)`` of a DataFrame's columns, 0-based."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("type", T.StringType())])
    return df.sparkSession.createDataFrame(rows, schema)
