"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["home_sales", "quote_requests", "appraisal_requests", "grade_labels"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return abs(a.timestamp() - b.timestamp()) < 1e-6
    return a == b


def mismatches(got: list[dict], want: list[dict], key: list[str], rel: float = 1e-9,
               limit: int = 5) -> list[str]:
    """Differences between two row sets matched on ``key`` (all columns if key is empty)."""
    problems = []
    if got and want and set(got[0]) != set(want[0]):
        return [f"columns differ: {sorted(got[0])} vs {sorted(want[0])}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    if not key:
        order = sorted(got, key=repr), sorted(want, key=repr)
        for i, (a, b) in enumerate(zip(*order)):
            if not _close(a, b, rel):
                problems.append(f"row {i}: spark {a} vs duckdb {b}")
        return problems[:limit]

    def kf(r):
        return tuple(r[k] for k in key)

    g = {kf(r): r for r in got}
    w = {kf(r): r for r in want}
    for k in sorted(set(g) | set(w), key=repr):
        if k not in g or k not in w:
            problems.append(f"key {k} only in {'spark' if k in g else 'duckdb'}")
        elif not _close(g[k], w[k], rel):
            problems.append(f"key {k}: spark {g[k]} vs duckdb {w[k]}")
        if len(problems) >= limit:
            break
    return problems
