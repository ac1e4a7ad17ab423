"""Parsers for raw one-record-per-line inputs: integers, ``KEY AMOUNT`` pairs
and ``x,y`` points.

Each parser returns every input row with the parsed columns and a ``reason``
column that is NULL for a valid row. :func:`valid` and :func:`rejected` split
that into the typed rows and the quarantine, so both come from one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def valid(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows without a reject reason, projected to ``columns``."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The quarantined rows: ``columns`` plus ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*columns, "reason")


# A decimal number: optional sign, digits, optional fraction and exponent.
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# An integer between optional spaces, tabs and CR.
INTEGER_LINE = r"^[ \t\r]*([+-]?[0-9]+)[ \t\r]*\z"
# Two numbers between optional spaces, separated by a comma; anything after a
# second comma is ignored.
POINT_LINE = r"(?s)^ *(" + _NUMBER + r") *, *(" + _NUMBER + r") *(?:,.*)?\z"


def _finite(v: F.Column) -> F.Column:
    return (v < F.lit(float("inf"))) & (v > F.lit(float("-inf")))


def parse_integers(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse one integer per line: ``+``/``-`` and ASCII digits after trimming
    spaces, tabs and CR, within 64 bits. Adds ``n`` and ``reason``.

    Validation is one anchored regular expression, so Spark evaluates it once
    per row even after pushing the filter into the scan.
    """
    value = F.col(value_col)
    n = F.regexp_extract(value, INTEGER_LINE, 1).try_cast("bigint")
    reason = (F.when(~value.rlike(INTEGER_LINE), F.lit("not an integer"))
              .when(n.isNull(), F.lit("out of 64-bit range")))
    return lines.withColumn("n", F.when(value.rlike(INTEGER_LINE), n)).withColumn("reason", reason)


def parse_key_amounts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``KEY AMOUNT`` lines split on single spaces; extra fields are ignored.

    The key is the first field as written. The amount is the second field
    trimmed of spaces, tabs and CR. Adds ``key``, ``amount`` and ``reason``.
    """
    fields = F.split(F.col(value_col), " ", 3)
    second = F.coalesce(F.get(fields, 1), F.lit(""))
    amount = F.regexp_extract(second, INTEGER_LINE, 1).try_cast("bigint")
    ok = second.rlike(INTEGER_LINE)
    reason = (F.when(F.size(fields) < 2, F.lit("fewer than two fields"))
              .when(~ok | amount.isNull(), F.lit("amount is not a 64-bit integer")))
    return (lines.withColumn("key", fields.getItem(0))
            .withColumn("amount", F.when(ok, amount))
            .withColumn("reason", reason))


def parse_points(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``x,y`` lines (extra fields ignored) into finite doubles.

    Each coordinate, trimmed of spaces, must be a decimal number with an
    optional sign, fraction and exponent. Adds ``x``, ``y`` and ``reason``.
    """
    value = F.col(value_col)
    x = F.regexp_extract(value, POINT_LINE, 1).try_cast("double")
    y = F.regexp_extract(value, POINT_LINE, 2).try_cast("double")
    shaped = value.rlike(POINT_LINE)
    reason = (F.when(~shaped, F.lit("not two decimal numbers"))
              .when(~(_finite(x) & _finite(y)), F.lit("coordinate is not finite")))
    return (lines.withColumn("x", F.when(shaped, x)).withColumn("y", F.when(shaped, y))
            .withColumn("reason", reason))
