"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("card_txn", "txn_unscored", "txn_identity", "score_template", "model_scores")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= 1e-6 * max(1.0, abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same columns (case-insensitive) and the same multiset of rows, floats to 1e-6 relative."""
    res = con.execute(sql)
    want_cols = [d[0].lower() for d in res.description]
    assert [c.lower() for c in df.columns] == want_cols
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)
