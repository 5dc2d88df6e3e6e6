"""Compare a Spark result with SQL stating the expected result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(df, sql: str, root: str, ordered: bool = False) -> None:
    """Assert the Spark DataFrame equals the SQL result (as a multiset, or in order)."""
    got_rows = [tuple(r) for r in df.collect()]
    want_rows = duck(root).execute(sql).fetchall()
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_rows]
        want = [tuple(_norm(v) for v in r) for r in want_rows]
        assert got == want, f"order or values differ\n got={got[:5]}\nwant={want[:5]}"
        return
    g, w = rows_of(got_rows), rows_of(want_rows)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(got_rows)} vs {len(want_rows)} rows; missing={list(missing)[:5]} extra={list(extra)[:5]}"
    )
