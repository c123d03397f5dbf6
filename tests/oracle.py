"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["price_ticks", "venue_ticks", "exchanges", "captures", "staged_lines", "price_alerts", "venue_alerts",
          "daily_summaries"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    return v


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return norm(a) == norm(b)


def _key(row):
    return tuple((x is None, str(norm(x)) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def compare(df, data_dir: str, sql: str, ordered: bool = False, columns=None):
    """Assert that ``df`` equals the SQL result (as a multiset unless ``ordered``)."""
    cols, expected = duck(data_dir, sql)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in df.collect()]
    idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert all(same(x, y) for x, y in zip(g, e)), f"{g} != {e}"
