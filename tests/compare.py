"""Comparison of Spark results with DuckDB check SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with every stored table registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if f.is_integer() and abs(f) < 2**53:
            return (2, int(f))
        if math.isnan(f):
            return (0, "")
        return (2, float(f"{f:.6g}"))
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, dict):
        return (5, tuple(sorted((str(k), str(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    return (4, str(v))


def _row_key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        na = a is None or (isinstance(a, float) and math.isnan(a))
        nb = b is None or (isinstance(b, float) and math.isnan(b))
        return na and nb
    if isinstance(a, (int, float, decimal.Decimal)) and isinstance(b, (int, float, decimal.Decimal)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dict) and isinstance(b, dict):
        return a == b
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert that a Spark DataFrame and check SQL return the same rows.

    Columns are matched by name (the SQL may return extra helper columns).
    Floats compare with a small relative tolerance.  Returns the row count.
    """
    columns = columns or spark_df.columns
    cols, duck = duck_rows(tables_dir, sql)
    idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in duck]
    actual = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    assert len(actual) == len(expected), f"row count {len(actual)} != check SQL {len(expected)}"
    actual.sort(key=_row_key)
    expected.sort(key=_row_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row differs:\n  spark {a}\n  sql   {e}"
    return len(actual)
