"""Reports and daily jobs against values worked out by hand, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from petrolake.operators import flow_model, reliability
from petrolake.plans import jobs, refresh
from petrolake.schemas import PRODUCTION, WELL_TELEMETRY
from petrolake.session import LAKE_ROOT_CONF

NOON = dt.datetime(2025, 8, 1, 12)
DAY = dt.timedelta(days=1)


def test_readings_get_the_risk_of_their_pump(spark):
    flags = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "record_id long, pump_id long")
    risk = spark.createDataFrame([(7, 0.9, 0.25), (9, 0.1, 0.5)], "pump_id long, anomaly_rate double, risk_score double")
    rows = reliability.attach_risk(flags, risk).orderBy("record_id").collect()
    assert [tuple(r) for r in rows] == [(1, 7, 0.25), (2, 7, 0.25), (3, 8, None), (4, None, None)]


def test_a_reading_is_anomalous_if_either_method_says_so(spark):
    # 98 readings near 10, one far above, one far below; a tenth is isolated, two deviate.
    rows = [(i, 1, NOON, 10.0 + i % 7 / 10, 5.0) for i in range(98)] + [(98, 1, NOON, 60.0, 5.0), (99, 1, NOON, -40.0, 5.0)]
    sensors = spark.createDataFrame(rows, "record_id long, pump_id long, timestamp timestamp_ntz, temperature double, rpm double")
    found = {r["record_id"]: r for r in reliability.scored_readings(sensors, ["temperature", "rpm"]).collect()}
    assert {i for i, r in found.items() if r["zscore_anomaly"]} == {98, 99}
    assert found[98]["iso_anomaly"] == found[99]["iso_anomaly"] == 1
    assert all(r["is_anomaly"] == max(r["zscore_anomaly"], r["iso_anomaly"]) for r in found.values())


def test_anomalies_are_counted_per_calendar_day(spark):
    midnight = dt.datetime(2025, 8, 2)
    rows = [(NOON, 1), (NOON, 0), (midnight, 1), (midnight - dt.timedelta(microseconds=1), 1), (None, 1), (NOON + 2 * DAY, None)]
    daily = reliability.anomalies_per_day(spark.createDataFrame(rows, "timestamp timestamp_ntz, is_anomaly int")).orderBy("date")
    assert [tuple(r)[1:] for r in daily.collect()] == [(2, 3), (1, 1), (0, 1)]


def test_prediction_errors_and_chart_limit(spark):
    day = NOON.date()
    rows = [(1, day, 10.0, 12.0, 2.0), (2, day, 20.0, 19.0, 1.0), (3, day, None, 99.0, None), (1, day + DAY, 5.0, 5.5, 0.5)]
    predictions = spark.createDataFrame(rows, "well_id long, date date, daily_oil_ton double, predicted_oil_ton double, abs_error double")
    assert {tuple(r) for r in flow_model.mae_by_date(predictions).collect()} == {(day, 1.5, 2), (day + DAY, 0.5, 1)}
    pairs = flow_model.actual_vs_predicted(predictions).collect()
    assert {tuple(r)[2:] for r in pairs} == {(10.0, 12.0, 20.0), (20.0, 19.0, 20.0), (5.0, 5.5, 20.0)}


def test_nightly_run_exports_before_it_builds_marts(spark, tmp_dir, monkeypatch):
    steps = []

    def step(name, rows, schema):
        def run(session, source_dir, lake_root):
            steps.append((name, source_dir, lake_root))
            return session.createDataFrame(rows, schema)

        return run

    exported = [("raw", "wells", 3, None), ("processed", "production", 5, 2)]
    monkeypatch.setattr(refresh, "export_lake", step("export", exported, "zone string, dataset string, rows long, partitions long"))
    monkeypatch.setattr(refresh, "refresh_marts", step("marts", [("mart_failures", 4)], "mart string, rows long"))
    rows = refresh.nightly_refresh(spark, "source", tmp_dir).collect()
    assert steps == [("export", "source", tmp_dir), ("marts", "source", tmp_dir)]
    assert [tuple(r) for r in rows] == [("export", "raw/wells", 3), ("export", "processed/production", 5), ("marts", "mart_failures", 4)]


@pytest.mark.parametrize("name", ["telemetry_daily", "daily_production"])
def test_a_daily_job_leaves_other_dates_alone(spark, tmp_dir, name):
    table, schema = {"telemetry_daily": ("well_telemetry", WELL_TELEMETRY), "daily_production": ("production", PRODUCTION)}[name]

    def source(number, days):
        when = {"timestamp": lambda d: NOON + d * DAY, "date": lambda d: NOON.date() + d * DAY}
        rows = [tuple(when[f.name](d) if f.name in when else 100 * number + d if f.name.endswith("_id") else None for f in schema) for d in days]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{number}/{table}.parquet")
        return f"{tmp_dir}/{number}"

    def files():
        root = f"{tmp_dir}/lake/processed/{name}"
        return {day: sorted(os.listdir(f"{root}/{day}")) for day in os.listdir(root) if day.startswith("date=")}

    before = spark.conf.get(LAKE_ROOT_CONF, None)
    spark.conf.set(LAKE_ROOT_CONF, f"{tmp_dir}/lake")
    try:
        assert getattr(jobs, name)(spark, source(1, range(3))).count() == 3
        first = files()
        assert getattr(jobs, name)(spark, source(2, [1])).count() == 1
        second = files()
    finally:
        spark.conf.set(LAKE_ROOT_CONF, before) if before else spark.conf.unset(LAKE_ROOT_CONF)
    assert [day for day in first if first[day] != second[day]] == ["date=2025-08-02"] and first.keys() == second.keys()
