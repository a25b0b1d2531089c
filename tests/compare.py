"""Multiset comparison of a Spark result with DuckDB SQL over the same parquet tables."""

import datetime as dt
import math
import os

import duckdb

from quillspark.oracles import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    by_name = {c.lower(): i for i, c in enumerate(rel.columns)}
    idx = [by_name[c.lower()] for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return round(v, 5) + 0.0
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    return x == y


def multiset_diff(a, b, tol=1e-9, limit=5):
    """None when both row lists are equal as multisets (floats within ``tol``), else a report."""
    def key(row):
        return repr(_coarse(row))

    sa, sb = sorted(a, key=key), sorted(b, key=key)
    bad = [(x, y) for x, y in zip(sa, sb) if not _close(x, y, tol)]
    if len(sa) == len(sb) and not bad:
        return None
    return f"{len(a)} vs {len(b)} rows; first differences (spark, sql): {bad[:limit]}"
