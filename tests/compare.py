"""Multiset comparison of Spark rows with DuckDB rows, doubles within a tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _exact_part(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in _exact_part(row)) + tuple(
        v if isinstance(v, float) and not math.isnan(v) else -math.inf for v in row if isinstance(v, float)
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        if math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_rows, sql_rows, rel: float = 1e-9, drop_last: bool = False):
    """Both sides hold the same rows, in any order; doubles may differ by ``rel``."""
    cut = -1 if drop_last else None
    a = sorted((tuple(_norm(v) for v in list(r)[:cut]) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in list(r)[:cut]) for r in sql_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]}"
