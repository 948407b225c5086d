"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ["articles", "article_feed", "article_changes", "search_requests", "books", "title_sketches",
          "mixed_entities", "import_batches", "request_options", "book_messages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of_spark(df, columns, places):
    return [tuple(_norm(r[c], places) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns, places):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], places) for i in idx) for row in res.fetchall()]


def assert_same(df, con, sql, places: int = 6):
    cols = df.columns
    got = rows_of_spark(df, cols, places)
    want = rows_of_duck(con, sql, cols, places)
    key = lambda r: tuple((x is None, repr(x)) for x in r)
    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    if got_s != want_s:
        gs, ws = set(got_s), set(want_s)
        extra = [r for r in got_s if r not in ws][:3]
        missing = [r for r in want_s if r not in gs][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
