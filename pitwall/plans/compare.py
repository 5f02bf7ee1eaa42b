"""Compare a Spark result with rows from another engine, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalise(value):
    """A comparable form of a cell: floats rounded to 9 significant digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def row_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def differences(left_rows, right_rows, limit: int = 5) -> list[str]:
    """Rows found on one side only (with multiplicity), at most ``limit`` of each."""
    a, b = row_bag(left_rows), row_bag(right_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    out = [f"left only: {r}" for r in only_a] + [f"right only: {r}" for r in only_b]
    return out
