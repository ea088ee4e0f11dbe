"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("trips", "trip_changes", "trip_file_lines", "trip_states", "locations", "vehicle_types")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    return v


def _rows(records, digits):
    return [tuple(_norm(v, digits) for v in r) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_sql: str, con, digits: int = 6, float_tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame and the DuckDB query give the same rows.

    Floats are compared after rounding to ``digits`` decimals, then again with
    an absolute tolerance, to absorb last-bit differences between engines.
    """
    got = spark_df.collect()
    cols = spark_df.columns
    cur = con.execute(duck_sql)
    exp_cols = [d[0] for d in cur.description]
    assert exp_cols == cols, f"columns differ: {exp_cols} vs {cols}"
    exp = cur.fetchall()
    a = sorted(_rows([tuple(r) for r in got], digits), key=_key)
    b = sorted(_rows(exp, digits), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    mismatches = []
    for ra, rb in zip(a, b):
        if ra != rb:
            ok = len(ra) == len(rb) and all(
                x == y
                or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= float_tol * max(1.0, abs(y)))
                for x, y in zip(ra, rb)
            )
            if not ok:
                mismatches.append((ra, rb))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
    return len(a)
