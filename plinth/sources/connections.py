"""Network connection capture lines: 42 comma-separated fields, no header.

A line, with one trailing CR removed, is valid when it has exactly 42 fields,
its integer fields are ASCII digits and its rate fields are ASCII digits with
an optional fraction. Text fields are kept exactly as written. Validation is a
single anchored regular expression per line, evaluated inside the generated
code of the scan stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Field names of a capture line by position, with their kind
# (int: ASCII digits, rate: digits with optional fraction, text: as written).
CONNECTION_FIELDS = (
    ("duration", "int"), ("protocol_type", "text"), ("service", "text"), ("flag", "text"),
    ("src_bytes", "int"), ("dst_bytes", "int"), ("land", "int"), ("wrong_fragment", "int"),
    ("urgent", "int"), ("hot", "int"), ("num_failed_logins", "int"), ("logged_in", "int"),
    ("num_compromised", "int"), ("root_shell", "int"), ("su_attempted", "int"), ("num_root", "int"),
    ("num_file_creations", "int"), ("num_shells", "int"), ("num_access_files", "int"),
    ("num_outbound_cmds", "int"), ("is_host_login", "int"), ("is_guest_login", "int"),
    ("count", "int"), ("srv_count", "int"), ("serror_rate", "rate"), ("srv_serror_rate", "rate"),
    ("rerror_rate", "rate"), ("srv_rerror_rate", "rate"), ("same_srv_rate", "rate"),
    ("diff_srv_rate", "rate"), ("srv_diff_host_rate", "rate"), ("dst_host_count", "int"),
    ("dst_host_srv_count", "int"), ("dst_host_same_srv_rate", "rate"), ("dst_host_diff_srv_rate", "rate"),
    ("dst_host_same_src_port_rate", "rate"), ("dst_host_srv_diff_host_rate", "rate"),
    ("dst_host_serror_rate", "rate"), ("dst_host_srv_serror_rate", "rate"), ("dst_host_rerror_rate", "rate"),
    ("dst_host_srv_rerror_rate", "rate"), ("label", "text"),
)

FIELD_NAMES = tuple(n for n, _ in CONNECTION_FIELDS)
POSITION = {n: i for i, n in enumerate(FIELD_NAMES)}
N_FIELDS = len(CONNECTION_FIELDS)

_PIECE = {"int": "[0-9]+", "rate": "[0-9]+(?:\\.[0-9]+)?", "text": "[^,]*"}
# One anchored pattern for a whole valid line.
LINE_PATTERN = "^" + ",".join(_PIECE[k] for _, k in CONNECTION_FIELDS) + "\\z"
_TYPE = {"int": "bigint", "rate": "double", "text": "string"}


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing CR."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\\r\\z", "")


def field_count(line: Column | str) -> Column:
    """Number of comma-separated pieces after removing one trailing CR."""
    return F.size(F.split(strip_one_cr(line), ",", -1))


_KINDS = tuple(k for _, k in CONNECTION_FIELDS)


def parse_connections(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields`` (the raw text pieces) and ``reason`` (NULL when valid).

    The checks are written so that the split array is referenced once by the
    row filter: Spark pushes the filter below the projection and would
    otherwise repeat the split for every field it inspects.
    """
    text = strip_one_cr(line_col)
    fields = F.split(text, ",", -1)
    kinds = F.array(*[F.lit(k) for k in _KINDS])
    # Digits-only fields longer than 18 characters may not fit a BIGINT.
    overflow = F.exists(F.zip_with(fields, kinds, lambda f, k: (k == "int") & (F.length(f) > 18)
                                   & f.try_cast("bigint").isNull()), lambda b: b)
    bad_shape = F.when(F.size(fields) != N_FIELDS,
                       F.concat(F.lit("expected 42 fields, found "), F.size(fields).cast("string"))) \
        .otherwise(F.lit("malformed numeric field"))
    reason = F.when(~text.rlike(LINE_PATTERN), bad_shape).when(overflow, F.lit("integer out of 64-bit range"))
    return lines.withColumn("fields", fields).withColumn("reason", reason)


def field(name: str, typed: bool = True) -> Column:
    """One field of a parsed line by name, typed or as written."""
    pos = POSITION[name]
    raw = F.col("fields").getItem(pos)
    if not typed:
        return raw.alias(name)
    kind = dict(CONNECTION_FIELDS)[name]
    return raw.cast(_TYPE[kind]).alias(name)


def valid_connections(parsed: DataFrame, names: tuple[str, ...] = FIELD_NAMES,
                      keep: tuple[str, ...] = ("record_id", "capture")) -> DataFrame:
    """Typed columns ``keep + names`` of the valid lines."""
    return parsed.where(F.col("reason").isNull()).select(*keep, *[field(n) for n in names])


def quarantined_connections(parsed: DataFrame) -> DataFrame:
    """``(record_id, line, reason)`` of the invalid lines."""
    return parsed.where(F.col("reason").isNotNull()).select("record_id", "line", "reason")


def connection_records(lines: DataFrame, names: tuple[str, ...] = FIELD_NAMES,
                       keep: tuple[str, ...] = ("record_id", "capture")) -> DataFrame:
    """Valid typed records straight from raw lines."""
    return valid_connections(parse_connections(lines), names, keep)


def capture_files(lines: DataFrame) -> DataFrame:
    """``(capture, records, bytes)``: lines per capture file and their UTF-8
    size, each line counted with one terminator byte."""
    return (lines.groupBy("capture")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes")))


def _landed(lines: DataFrame) -> DataFrame:
    """Each raw line as typed fields or, if invalid, as it is with a reason."""
    valid = F.col("reason").isNull()
    typed = [F.when(valid, F.col("fields").getItem(POSITION[n]).cast(_TYPE[k])).alias(n) for n, k in CONNECTION_FIELDS]
    return parse_connections(lines).select(
        "record_id", "capture", *typed, F.when(~valid, F.col("line")).alias("line"), "reason",
        (F.octet_length("line") + 1).alias("bytes"), valid.alias("valid"))


_LANDED = "record_id long, capture string, " + ", ".join(f"{n} {_TYPE[k]}" for n, k in CONNECTION_FIELDS) \
    + ", line string, reason string, bytes int, valid boolean"


def ingest(lines: DataFrame, dest: str) -> dict[str, int]:
    """Land raw lines under ``dest`` and return how many are ``valid`` and ``rejected``.

    Every line is read and parsed once: typed records and rejected lines go to two
    partitions of one table and are counted on the way. The list of capture files is made from
    two columns of that table.
    """
    counts = Observation("ingest")
    landed = _landed(lines).observe(counts, F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected"))
    landed.write.mode("error").partitionBy("valid").parquet(os.path.join(dest, "lines"))
    files = _landed_lines(lines.sparkSession, dest).groupBy("capture").agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))
    files.write.mode("error").parquet(os.path.join(dest, "captures"))
    return counts.get


def _landed_lines(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.schema(_LANDED).parquet(os.path.join(dest, "lines"))


def landed_records(spark: SparkSession, dest: str) -> DataFrame:
    """The typed records that :func:`ingest` wrote under ``dest``."""
    return _landed_lines(spark, dest).where("valid").select("record_id", "capture", *FIELD_NAMES)


def landed_quarantine(spark: SparkSession, dest: str) -> DataFrame:
    """``(record_id, line, reason)`` of the lines that :func:`ingest` rejected."""
    return _landed_lines(spark, dest).where("NOT valid").select("record_id", "line", "reason")
