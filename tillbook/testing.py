"""Helpers for comparing a job's result with an independent computation."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def normalize(value):
    """A hashable, type-neutral form of a value for multiset comparison."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, int):
        return ("num", decimal.Decimal(value))
    if isinstance(value, float):
        return ("float", round(value, 6))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, dt.date):
        return ("date", value)
    return value


def row_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def compare_rows(actual, expected, limit: int = 5) -> list[str]:
    """Differences between two row collections as readable lines (empty when equal)."""
    a, e = row_multiset(actual), row_multiset(expected)
    if a == e:
        return []
    out = [f"rows: {sum(a.values())} vs expected {sum(e.values())}"]
    for row, n in list((a - e).items())[:limit]:
        out.append(f"unexpected x{n}: {row}")
    for row, n in list((e - a).items())[:limit]:
        out.append(f"missing x{n}: {row}")
    return out


def spark_rows(df: DataFrame):
    return [tuple(r) for r in df.collect()]
