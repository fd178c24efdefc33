"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

TABLES = (
    "weekly_sales stores store_features sales_updates sensor_readings movies ratings app_users "
    "order_stream employees equipment allocations region nation customer supplier part orders "
    "lineitem events documents"
).split()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Relative rounding: sums of doubles may differ in their last bits by order.
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _split(row: tuple, digits: int) -> tuple[tuple, tuple]:
    """Exact part (everything but floats) and float part of a normalized row."""
    exact, floats = [], []
    for v in row:
        n = _norm(v, 17)
        if isinstance(n, float):
            exact.append("<float>")
            floats.append(n)
        else:
            exact.append(n)
    return tuple(exact), tuple(floats)


def same_rows(left: list[tuple], right: list[tuple], digits: int = 10) -> tuple[bool, str]:
    """Multiset equality; floats match within a relative tolerance of 10**-digits."""
    tol = 10.0 ** (-digits)
    groups: dict = {}
    for side, rows in ((0, left), (1, right)):
        for r in rows:
            exact, floats = _split(r, digits)
            groups.setdefault(exact, ([], []))[side].append(floats)
    bad = []
    for exact, (a, b) in groups.items():
        if len(a) != len(b):
            bad.append((exact, len(a), len(b)))
            continue
        for fa, fb in zip(sorted(a), sorted(b)):
            if not all(math.isclose(x, y, rel_tol=tol, abs_tol=tol) for x, y in zip(fa, fb)):
                bad.append((exact, fa, fb))
                break
    if not bad:
        return True, ""
    return False, f"{len(left)} vs {len(right)} rows; first differences: {bad[:5]}"


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 10) -> None:
    con = duck(data_dir)
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    ok, msg = same_rows(rows_of_spark(df), expected, digits)
    assert ok, msg
