"""Run reference SQL in DuckDB over the Parquet tables and compare results
with a Spark DataFrame, column by column, with a small float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["invoice_lines", "retail_export", "churn_scores"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def round_floats(row, digits=6):
    return tuple(round(v, digits) if isinstance(v, float) else v for v in row)


def compare(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    a = sorted((round_floats(r) for r in spark_rows), key=_key)
    b = sorted((round_floats(r) for r in duck_rows), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, 1e-6, 1e-6) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) > 5:
                break
    return problems
