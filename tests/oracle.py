"""Run a DuckDB statement over the raw tables of a data folder and compare it with a Spark result."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

RAW_TABLES = ("readings", "meter_messages", "query_timings", "size_snapshots")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return ("n", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("n", float(v))
    return ("s", v)


def _sort_key(row):
    return tuple((x is None, x if x is not None else ("",)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= rel * max(abs(x), abs(y)) or abs(x - y) <= 1e-12
    return a == b


def spark_rows(df) -> tuple[list, list]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_result, duck_result, rel: float = 1e-9, ordered: bool = False) -> list:
    """Differences between two (columns, rows) results; empty when they agree."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    s = [tuple(_norm(v) if v is not None else None for v in r) for r in s_rows]
    d = [tuple(_norm(v) if v is not None else None for v in r) for r in d_rows]
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs duckdb {len(d)}")
    if not ordered:
        s, d = sorted(s, key=_sort_key), sorted(d, key=_sort_key)
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs duckdb {b}")
            if len(problems) > 5:
                break
    return problems
