"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def canon(value):
    """Comparable form of a cell: floats rounded, NaN as None, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(canon(v) for v in row) for row in rows), key=sort_key)


def spark_rows(df) -> list[tuple]:
    return canon_rows(tuple(r) for r in df.collect())
