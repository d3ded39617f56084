"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["users", "sessions", "flights", "hotels", "perk_catalog"]


def duckdb_result(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, location: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Problems found (empty when the results agree as multisets of rows)."""
    cols, expected = duckdb_result(location, sql)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return [f"columns differ: {spark_df.columns} vs {cols}"]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    for g, e in zip(got, exp):
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)):
            problems.append(f"row differs: {g} vs {e}")
            if len(problems) > 5:
                break
    return problems
