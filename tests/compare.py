"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((1, round(v, 4)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b):
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    if a[0] in ("d", "i") and b[0] in ("d", "i"):
        return Decimal(a[1]) == Decimal(b[1])
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """Spark result and DuckDB result hold the same multiset (or sequence) of rows."""
    scols, srows = spark_df.columns, [tuple(r) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    a = [tuple(_norm(v) for v in r) for r in srows]
    b = [tuple(_norm(v) for v in r) for r in drows]
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark  {x}\n duckdb {y}")


def assert_frames_equal(a, b):
    """Two Spark DataFrames hold the same multiset of rows (columns matched by name)."""
    b = b.select(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
