"""Compare a Spark query with its DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from moodtick.sources.tables import INPUT_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _key(row):
    return tuple((k[0], round(k[1], 6)) if k and k[0] == "f" else k for k in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows: list, duck_rows: list, columns: list[str]) -> list[str]:
    """Differences between two bags of rows (empty when equal up to float rounding)."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs reference {b}")
            if len(problems) > 5:
                break
    return problems
