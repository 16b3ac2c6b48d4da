"""Compare a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("~",)
    return ("v", v)


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-7) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _row_key(row):
    return tuple(_norm(v) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-6,
                     abs_tol: float = 1e-7) -> int:
    """Rows of ``spark_df`` equal the rows of ``sql`` as multisets; returns the row count."""
    cols = spark_df.columns
    got = [[_plain(r[c]) for c in cols] for r in spark_df.collect()]
    rel_ = duck(data_dir).sql(sql)
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in cols], (rel_.columns, cols)
    want = [list(_plain(x) for x in r) for r in rel_.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_row_key)
    want.sort(key=_row_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), (g, w)
    return len(got)


def assert_frames_close(got_df, want_df, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Two DataFrames hold the same rows as multisets, doubles compared with a tolerance."""
    cols = want_df.columns
    got = [[_plain(r[c]) for c in cols] for r in got_df.select(*cols).collect()]
    want = [[_plain(r[c]) for c in cols] for r in want_df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_row_key)
    want.sort(key=_row_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), (g, w)
    return len(got)
