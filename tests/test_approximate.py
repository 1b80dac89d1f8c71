"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from petrolake.plans import jobs
from tests.conftest import duck_for


def _within_rank(values: np.ndarray, got: float, p: float, tol: float = 0.01) -> bool:
    """``got`` is a value of the column lying between the values at the ranks
    nearest to position p * (n - 1) + 1 +/- tol * n (1-based)."""
    values = np.sort(values)
    n = len(values)
    target = p * (n - 1) + 1
    lo = max(1, math.floor(target - tol * n))
    hi = min(n, math.ceil(target + tol * n))
    return bool((values == got).any()) and values[lo - 1] <= got <= values[hi - 1]


def test_approx_oil_fences(spark, sf001):
    row = jobs.approx_oil_fences(spark, sf001).first()
    oil = duck_for(sf001).execute("SELECT CAST(oil_ton AS DOUBLE) AS x FROM production WHERE oil_ton > 0").df().x
    assert row["n_active"] == len(oil)
    for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
        assert _within_rank(oil.to_numpy(), row[name], p)
    assert row["low"] == pytest.approx(row["q1"] - 1.5 * (row["q3"] - row["q1"]))
    assert row["n_outliers"] == int(((oil < row["low"]) | (oil > row["high"])).sum())


def test_approx_sensor_medians(spark, sf001):
    rows = {r["feature"]: r for r in jobs.approx_sensor_medians(spark, sf001).collect()}
    con = duck_for(sf001)
    for f, r in rows.items():
        vals = con.execute(f"SELECT CAST({f} AS DOUBLE) AS x FROM pump_sensors WHERE {f} IS NOT NULL").df().x
        assert r["n"] == len(vals)
        assert _within_rank(vals.to_numpy(), r["median"], 0.5)


def test_approx_delay_quartiles(spark, sf001):
    got = jobs.approx_delay_quartiles(spark, sf001).toPandas()
    raw = duck_for(sf001).execute(
        "SELECT weather_conditions AS w, CAST(delay_hours AS DOUBLE) AS x FROM deliveries "
        "WHERE weather_conditions IS NOT NULL AND delay_hours IS NOT NULL"
    ).df()
    assert set(got.weather_conditions) == set(raw.w)
    for _, r in got.iterrows():
        vals = raw[raw.w == r.weather_conditions].x.to_numpy()
        assert r.n == len(vals)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert _within_rank(vals, r[name], p)


def test_approx_pumps_per_day(spark, sf001):
    got = jobs.approx_pumps_per_day(spark, sf001).toPandas().set_index("date")
    exact = duck_for(sf001).execute(
        "SELECT CAST(timestamp AS DATE) AS date, count(*) AS readings, count(DISTINCT pump_id) AS pumps "
        "FROM pump_sensors WHERE timestamp IS NOT NULL GROUP BY 1"
    ).df()
    exact["date"] = pd.to_datetime(exact["date"]).dt.date
    exact = exact.set_index("date")
    assert set(got.index) == set(exact.index)
    assert (got.readings == exact.readings.loc[got.index]).all()
    err = (got.pumps - exact.pumps.loc[got.index]).abs()
    bound = np.ceil(0.05 * exact.pumps.loc[got.index])
    assert (err <= bound).mean() >= 0.95
    assert (err <= np.ceil(0.10 * exact.pumps.loc[got.index])).all()
