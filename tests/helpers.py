"""Frame comparison for Spark results against equivalent SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered=False):
    assert list(actual.columns) == list(expected.columns)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for ra, re in zip(a, e):
        for x, y in zip(ra, re):
            if x is None or y is None:
                assert x is None and y is None, (ra, re)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, re)
            else:
                assert x == y, (ra, re)
