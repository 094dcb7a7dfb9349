"""Compare a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        x, y = float(x), float(y)
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _sort_key(row):
    return tuple((x[0], str(x[1])) for x in row)


def rows_equal(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    """Whether two row lists match; floats within ``rel`` relative tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} duckdb {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: spark {a} duckdb {b}"
    return True, ""


def assert_matches(df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    cur = con.execute(sql)
    duck_rows = cur.fetchall()
    duck_cols = [d[0] for d in cur.description]
    assert df.columns == duck_cols, f"columns differ: {df.columns} vs {duck_cols}"
    ok, why = rows_equal([tuple(r) for r in df.collect()], duck_rows, ordered, rel)
    assert ok, why
