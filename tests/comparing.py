"""Comparing what a job returns with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(folder: str, *tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = []
    for r in rows:
        vals = []
        for v in tuple(r):
            if isinstance(v, float):
                v = round(v, digits)
            elif hasattr(v, "as_tuple"):
                v = float(v)
            elif isinstance(v, datetime.datetime) and v.tzinfo is not None:
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def same_as_sql(spark_df, folder: str, sql: str, *tables: str, ordered: bool = False, digits: int = 6):
    got = [tuple(r) for r in spark_df.collect()]
    want = duck(folder, *tables).execute(sql).fetchall()
    if ordered:
        assert [norm([r], digits) for r in got] == [norm([r], digits) for r in want]
    assert norm(got, digits) == norm(want, digits), (len(got), len(want))
    return got
