"""Compare a Spark result with DuckDB check SQL over the same tables, as multisets."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb

TABLES = ["bars", "tick_messages", "prediction_messages", "forest_trees"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bytes):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):+.6f}"))
        elif isinstance(v, tuple):
            out.append((2, repr(tuple(round(x, 6) if isinstance(x, float) and not math.isnan(x) else x for x in v))))
        else:
            out.append((3, repr(v)))
    return out


def close_enough(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close_enough(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], key: list[int] | None = None, rel=1e-9, abs_=1e-9) -> list[str]:
    """Differences between two multisets of rows (sorted by key columns, else all columns)."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    if key:
        kf = lambda r: _sort_key([r[i] for i in key])
    else:
        kf = _sort_key
    got.sort(key=kf)
    want.sort(key=kf)
    out = []
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(close_enough(x, y, rel, abs_) for x, y in zip(g, w)):
            out.append(f"{g} != {w}")
            if len(out) > 5:
                break
    return out
