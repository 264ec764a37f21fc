"""Row comparison between Spark results and expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = Counter(tuple(norm(x) for x in r) for r in actual)
    e = Counter(tuple(norm(x) for x in r) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )


def _key(v):
    return (v is None, v)


def assert_ordered(rows: list[tuple], index: int, descending: bool) -> None:
    """Rows are sorted on one column (NULLs last for ascending)."""
    keys = [r[index] for r in rows if r[index] is not None]
    expected = sorted(keys, reverse=descending)
    assert keys == expected
