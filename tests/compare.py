"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb

TABLES = ["movies", "users", "ratings", "tags", "movie_lines", "xy_points", "xy_series"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row: Iterable) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int,)) and not isinstance(v, bool):
            key.append((1, float(v)))
        else:
            key.append((2, repr(v)))
    return tuple(key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_cols: list[str], spark_rows: list[tuple], ref_cols: list[str], ref_rows: list[tuple],
               rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two results as readable lines (empty when they match)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_tol):
            problems.append(f"{x!r} != {y!r}")
            if len(problems) >= limit:
                break
    return problems
