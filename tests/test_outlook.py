"""Decline of wells and failures of pumps, by values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from petrolake.operators import outlook
from petrolake.plans import jobs


def test_decline_follows_halving_weeks(spark):
    monday = dt.date(2025, 9, 1)
    # Medians of 80, 40 and 10 in the weeks 0, 1 and 3: the oil halves every week.
    oil = [(1, 0, 80), (1, 1, 90), (1, 2, 5), (1, 8, 40), (1, 9, 0), (1, 22, 5), (1, 23, 15), (2, 3, 7), (None, 3, 7)]
    rows = [(w, monday + dt.timedelta(days=d), Decimal(x)) for w, d, x in oil]
    production = spark.createDataFrame(rows, "well_id long, date date, oil_ton decimal(10,2)")
    one, two = outlook.well_decline_forecast(production).orderBy("well_id").collect()
    assert (one["weeks"], one["last_week"]) == (3, dt.date(2025, 9, 22))
    assert one["weekly_factor"] == pytest.approx(0.5)
    assert one["fitted_oil_ton"] == pytest.approx(10)
    assert one["forecast_oil_ton"] == pytest.approx(10 / 2**13)
    assert tuple(two) == (2, 1, dt.date(2025, 9, 1), None, None, None)


def test_labels_and_splits_at_their_edges(spark):
    def at(day, hour=0):
        return dt.datetime(2025, 10, 28) + dt.timedelta(days=day, hours=hour)

    sensors = spark.createDataFrame(
        [(1, at(d, 5), *[Decimal(d)] * 5) for d in range(8)] + [(1, dt.datetime(2025, 12, 30), *[None] * 5)],
        "pump_id long, timestamp timestamp_ntz, temperature decimal(5,2), vibration decimal(5,2), current decimal(8,2), "
        "rpm decimal(8,2), pressure decimal(8,2)",
    )
    failures = spark.createDataFrame([(1, at(3)), (1, at(3)), (None, at(5))], "pump_id long, failure_date timestamp_ntz")
    rows = outlook.pump_days(sensors, failures).orderBy("date").collect()
    assert [r["label"] for r in rows] == [0, 1, 1, 0, 0, 0, 0, 0, None]
    assert [r["split"] for r in rows] == ["train"] * 2 + ["gap"] + ["test"] * 5 + ["forecast"]
    assert [r["recent_failures"] for r in rows] == [0, 0, 0, 1, 1, 1, 1, 1, 0]
    assert rows[4]["rise_rpm"] == 1 and rows[4]["level_rpm"] == 4 - 1.5


def test_later_data_never_change_a_training_row(spark, sf001):
    sensors, failures = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("pump_sensors", "pump_failures"))
    cut = F.lit("2025-11-01 00:00:00").cast("timestamp_ntz")
    whole = outlook.pump_days(sensors, failures).filter("split = 'train'")
    early = outlook.pump_days(sensors.filter(F.col("timestamp") < cut), failures.filter(F.col("failure_date") < cut))
    early = early.filter("split = 'train'")
    assert whole.count() > 100 and whole.exceptAll(early).count() == early.exceptAll(whole).count() == 0


def test_days_before_failures_score_higher(spark, sf001):
    scored = jobs.failure_forecast(spark, sf001)
    assert scored.columns == ["pump_id", "date", "split", "label", "failure_probability"]
    assert scored.filter("failure_probability NOT BETWEEN 0 AND 1 OR failure_probability IS NULL").count() == 0
    assert outlook.failure_test_metrics(scored).first()["area_under_roc"] > 0.7


def test_training_rows_of_one_label_or_none(spark):
    days = spark.createDataFrame([("train", 0)], "split string, label int")
    assert outlook.fit_failure_model(days) == 0.0
    assert outlook.fit_failure_model(days.limit(0)) is None
    assert outlook.failure_probabilities(days, None).first()["failure_probability"] is None
