"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, source_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    """Assert the DataFrame equals the SQL result as a multiset (or in order)."""
    got_cols = df.columns
    want_cols, want = duckdb_rows(source_dir, sql)
    assert got_cols == want_cols, (got_cols, want_cols)
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in want]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
