"""Alarm causes and warning times on readings made up for the test."""

from __future__ import annotations

import datetime as dt

from petrolake.operators import upkeep

NIGHT = dt.datetime(2025, 8, 1)


def test_alarm_cause_skips_missing_and_constant_features(spark):
    rows = [(i, 10.0 + i % 2, 5.0, None) for i in range(40)] + [(40, 90.0, None, None), (41, None, 5.0, None)]
    sensors = spark.createDataFrame(rows, "record_id long, temperature double, vibration double, rpm double")
    found = {r["record_id"]: r for r in upkeep.sensor_alarm_causes(sensors, ["vibration", "temperature", "rpm"]).collect()}
    assert (found[40]["zscore_anomaly"], found[40]["cause"]) == (1, "temperature")
    assert tuple(found[41])[1:] == (0, None, None)
    assert sum(r["zscore_anomaly"] for r in found.values()) == 1


def test_lead_time_counts_from_first_anomaly_in_window(spark):
    ago = lambda h: NIGHT - dt.timedelta(hours=h)
    flags = spark.createDataFrame(
        [(1, ago(49), 1, 1), (1, ago(48), 0, 0), (1, ago(30.5), 1, 0), (1, ago(2), 1, 1), (1, NIGHT, 1, 1), (2, ago(1), 0, 0)],
        "pump_id long, timestamp timestamp_ntz, is_anomaly int, zscore_anomaly int",
    )
    failures = spark.createDataFrame(
        [(1, 1, NIGHT, "x"), (2, 1, NIGHT, "x"), (3, 2, NIGHT, None), (4, None, NIGHT, None), (5, 1, None, None)],
        "failure_id long, pump_id long, failure_date timestamp_ntz, failure_type string",
    )
    rows = upkeep.failure_lead_time(failures, flags).orderBy("failure_id").collect()
    assert [tuple(r)[3:] for r in rows] == [(3, 30.5, 2.0), (3, 30.5, 2.0), (1, None, None), (0, None, None), (0, None, None)]
