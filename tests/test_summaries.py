"""Ranges combined from stored daily summaries stay near the exact ones."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from petrolake.operators import summaries
from petrolake.plans import jobs
from petrolake.sources import lake
from tests.conftest import duck_for


def test_ranges_stay_near_exact_ranks(spark, sf001):
    rows = {(r["measure"], r["date"]): r for r in jobs.sensor_operating_band(spark, sf001).collect()}
    readings = duck_for(sf001).execute("SELECT * FROM pump_sensors WHERE timestamp IS NOT NULL").df()
    day = readings.timestamp.dt.date
    assert len(rows) == 5 * day.nunique()
    for (measure, date), r in rows.items():
        window = readings[(day <= date) & (day > date - dt.timedelta(days=30)) & readings[measure].notna()]
        values = np.sort(window[measure].astype(float).to_numpy())
        n = len(values)
        assert r["readings"] == n
        for p, got in ((0.05, r["p05"]), (0.5, r["median"]), (0.95, r["p95"])):
            off, rank = max(1, 0.01 * n), p * (n - 1) + 1
            low, high = np.searchsorted(values, got, "left") + 1, np.searchsorted(values, got, "right")
            assert low <= high and low <= rank + off and high >= rank - off
        pumps = window.pump_id.nunique()
        assert abs(r["pumps"] - pumps) <= math.ceil(0.05 * pumps)


def test_a_rerun_replaces_only_its_date(spark, tmp_dir):
    noon = dt.datetime(2025, 8, 1, 12)
    schema = "pump_id long, timestamp timestamp_ntz, rpm double"
    days = [(i % 3, noon + dt.timedelta(days=i // 4), float(i)) for i in range(12)] + [(1, noon + dt.timedelta(days=3), None)]
    lake.write_date_partitioned(summaries.daily_summaries(spark.createDataFrame(days, schema), ["rpm"]), tmp_dir)
    again = spark.createDataFrame([(7, noon + dt.timedelta(days=1), 100.0)], schema)
    daily = summaries.daily_summaries(again, ["rpm"])
    assert lake.write_date_partitioned(daily, tmp_dir) == (1, 1)
    band = summaries.operating_band(lake.read_date_partitioned(spark, tmp_dir, daily.columns), days=2).orderBy("date").collect()
    assert [tuple(r)[2:] for r in band] == [(4, 0.0, 1.0, 3.0, 3), (5, 0.0, 2.0, 100.0, 4), (5, 8.0, 10.0, 100.0, 4), (4, 8.0, 9.0, 11.0, 3)]
