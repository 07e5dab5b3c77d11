"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

import marquee

TABLES = ["movie_revenue", "movies", "revenue_lake", "movies_lake", "web_pages", "crawl_payloads"]


def sql_for(name: str) -> str:
    """The SQL stored beside the code that computes ``name``."""
    matches = list(Path(marquee.__file__).parent.rglob(f"{name}.sql"))
    assert len(matches) == 1, f"expected one {name}.sql, found {matches}"
    return matches[0].read_text()


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_matches_sql(df, folder: str, sql: str, float_tol: float = 1e-9):
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
