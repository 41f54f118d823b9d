"""Compare a Spark result with rows stated in DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "risk_landing", "landing_files", "ingest_runs", "risk_silver_prior",
    "status_updates", "status_codes", "risk_corrections",
)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, data_dir: str, columns) -> list[tuple]:
    cur = duckdb_connection(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def spark_rows(df, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.select(*columns).collect()]


def _key(v):
    if v is None:
        return (True, "", 0)
    if isinstance(v, float):
        return (False, "num", (1, 0.0) if math.isnan(v) else (0, v))
    if isinstance(v, int) and not isinstance(v, bool):
        return (False, "num", (0, v))
    if isinstance(v, tuple):
        return (False, "tuple", repr(v))
    return (False, type(v).__name__, v)


def _sort_key(row):
    return tuple(_key(v) for v in row)


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, columns=None, rel: float = 0.0):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows.

    ``rel`` > 0 compares doubles with that relative tolerance (for unrounded measures);
    rounded measures are compared exactly with the default.
    """
    columns = list(columns or spark_df.columns)
    expected = duckdb_rows(sql, data_dir, columns)
    actual = spark_rows(spark_df, columns)
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)}, sql {len(expected)}"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    bad = [(a, e) for a, e in zip(actual, expected) if not all(_equal(x, y, rel) for x, y in zip(a, e))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"


def assert_frames_equal(a, b):
    """Two DataFrames hold the same multiset of rows (NaN equal to NaN, null to null)."""
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
