"""Numeric Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parity(n: Column | str) -> Column:
    """``'even'`` or ``'odd'`` from the non-negative remainder modulo 2, so -3
    is odd and -0 is even."""
    c = F.col(n) if isinstance(n, str) else n
    return F.when(F.pmod(c, F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))
