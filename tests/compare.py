"""Order-insensitive comparison of a Spark result with an expected frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        # Dates come back as midnight timestamps from one engine and as dates
        # from the other.
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9,
                     float_cols=()):
    """Same columns (by name) and the same multiset of rows."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    # Round floats for ordering so float noise does not change the order.
    def sort_key(row):
        return _key(tuple(round(x, 6) if isinstance(x, float) else x for x in row))
    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, tol), f"row {i} differs:\n  got      {x}\n  expected {y}"
