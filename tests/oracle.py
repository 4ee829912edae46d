"""Comparison of Spark query results with DuckDB SQL over the same exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

EXPORT_TABLES = ("ratings", "movie_lines", "user_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in EXPORT_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10e}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def compare(spark_rows, oracle_rows, ordered: bool = False) -> list[str]:
    """Differences between two result sets (empty when they agree)."""
    a = normalise(spark_rows)
    b = normalise(oracle_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            problems.append(f"row {i}: width {len(x)} != {len(y)}")
            continue
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                    problems.append(f"row {i} col {j}: {u} != {v}")
            elif isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-6):
                    problems.append(f"row {i} col {j}: {u} != {v}")
            elif u != v:
                problems.append(f"row {i} col {j}: {u!r} != {v!r}")
        if len(problems) > 10:
            break
    return problems
