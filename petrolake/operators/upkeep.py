"""Maintenance planning: transmitter gaps, pump failure rates, lost oil, alarm causes and warning times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.exprs import day_number, varies
from petrolake.operators.reliability import FEATURES, pre_failure_windows

# The span that the failure log covers.
LOG_FIRST_DAY = dt.date(2025, 7, 1)
LOG_LAST_DAY = dt.date(2025, 12, 31)


def telemetry_gaps(telemetry: DataFrame) -> DataFrame:
    """Per well, the clock hours without a reading between its first and its last one.

    Readings are reduced to one row per well and hour first, so the window
    over a well's hours stays small however often it reports.
    """
    hours = (
        telemetry.filter("well_id is not null and timestamp is not null")
        .groupBy("well_id", (day_number("timestamp").cast("long") * 24 + F.hour("timestamp")).alias("hour"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    gap = F.col("hour") - F.lag("hour").over(Window.partitionBy("well_id").orderBy("hour")) - 1
    expected = F.max("hour") - F.min("hour") + 1
    return hours.withColumn("gap", gap).groupBy("well_id").agg(
        F.min("first").alias("first_reading"),
        F.max("last").alias("last_reading"),
        expected.alias("expected_hours"),
        (expected - F.count(F.lit(1))).alias("missing_hours"),
        F.count_if(F.col("gap") > 0).alias("gaps"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap_hours"),
    )


def pump_failure_rate_by_model(
    pumps: DataFrame, failures: DataFrame, first_day: dt.date = LOG_FIRST_DAY, last_day: dt.date = LOG_LAST_DAY
) -> DataFrame:
    """Failures per pump-year by pump type and manufacturer, in lower case without outer spaces.

    A pump is observed from its installation, or ``first_day`` if that is
    later, through ``last_day``. A failure recorded twice counts once.
    """
    observed = pumps.filter(F.col("install_date") <= F.lit(last_day)).select(
        "pump_id",
        F.lower(F.trim("type")).alias("pump_type"),
        F.lower(F.trim("manufacturer")).alias("manufacturer"),
        F.greatest("install_date", F.lit(first_day)).alias("since"),
    )
    day = F.to_date("failure_date")
    counted = (
        failures.select("pump_id", "failure_date").distinct().join(observed.select("pump_id", "since"), "pump_id")
        .filter((day >= F.col("since")) & (day <= F.lit(last_day)))
        .groupBy("pump_id").agg(F.count(F.lit(1)).alias("n"))
    )
    years = F.sum(F.datediff(F.lit(last_day), "since") + 1) / 365
    failed = F.coalesce(F.sum("n"), F.lit(0))
    return observed.join(counted, "pump_id", "left").groupBy("pump_type", "manufacturer").agg(
        F.count(F.lit(1)).alias("pumps"),
        years.alias("pump_years"),
        failed.alias("failures"),
        (failed / years).alias("failures_per_pump_year"),
    )


def failure_oil_loss(failures: DataFrame, pumps: DataFrame, production: DataFrame, days: int = 30) -> DataFrame:
    """Oil that each pump failure cost: its downtime times the well's usual output.

    Usual output is the mean over producing rows of the ``days`` days before
    the failure. Production is summed per well and day, and each failing
    well-day looks up the days before it, so no well is paired with its whole history.
    """
    distinct = (
        failures.filter("pump_id is not null and failure_date is not null")
        .groupBy("pump_id", "failure_date").agg(F.max("downtime_hours").alias("downtime_hours"))
        .join(pumps.select("pump_id", "well_id"), "pump_id", "left")
        .withColumn("day", F.to_date("failure_date"))
    )
    daily = (
        production.filter("oil_ton > 0 and well_id is not null").groupBy("well_id", "date")
        .agg(F.sum("oil_ton").alias("oil"), F.count(F.lit(1)).alias("n"))
    )
    before = distinct.filter("well_id is not null").select("well_id", "day").distinct().withColumn(
        "date", F.explode(F.sequence(F.date_sub("day", days), F.date_sub("day", 1)))
    )
    usual = before.join(daily, ["well_id", "date"]).groupBy("well_id", "day").agg(
        (F.sum("oil").cast("double") / F.sum("n")).alias("usual_oil_ton")
    )
    return distinct.join(usual, ["well_id", "day"], "left").select(
        "pump_id",
        "failure_date",
        "well_id",
        "downtime_hours",
        "usual_oil_ton",
        (F.col("usual_oil_ton") * F.col("downtime_hours").cast("double") / 24).alias("lost_oil_ton"),
    )


def sensor_alarm_causes(sensors: DataFrame, features: list[str] = FEATURES, threshold: float = 2.5) -> DataFrame:
    """Per reading, the feature furthest from its fleet mean, in standard deviations, and whether it is an anomaly.

    Missing values are skipped, not filled. A feature that never varies has no
    deviation; on a tie the first feature in order is the cause.
    """
    stats = sensors.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in features],
        *[F.when(varies(F.col(f)), F.stddev_samp(F.col(f).cast("double"))).alias(f"sd_{f}") for f in features],
    ).first()

    def deviation(f: str) -> Column:
        mean, sd = (F.lit(stats[f"{s}_{f}"]).cast("double") for s in ("mean", "sd"))
        return F.abs(F.col(f).cast("double") - mean) / sd

    most = F.greatest(*[F.col(f"d_{f}") for f in features])
    return sensors.select("record_id", *[deviation(f).alias(f"d_{f}") for f in features]).select(
        "record_id",
        F.coalesce((most > threshold).cast("int"), F.lit(0)).alias("zscore_anomaly"),
        most.alias("max_deviation"),
        F.coalesce(*[F.when(F.col(f"d_{f}") == most, F.lit(f)) for f in features]).alias("cause"),
    )


def failure_lead_time(failures: DataFrame, flags: DataFrame, hours: int = 48) -> DataFrame:
    """Hours from the first anomalous reading in the ``hours`` before each failure to the failure.

    ``flags`` are readings with their anomaly flags. Every failure row is
    kept; without an anomalous reading its lead is NULL.
    """

    def lead(flag: str) -> Column:
        first = F.min(F.when(F.col(flag) == 1, F.col("timestamp")))
        seconds = F.timestamp_diff("MICROSECOND", first, F.col("failure_date")) / 1e6
        return seconds / 3600

    found = (
        pre_failure_windows(failures, flags, hours, ["is_anomaly", "zscore_anomaly"])
        .groupBy("failure_id", "failure_date")
        .agg(F.count(F.lit(1)).alias("readings"), lead("is_anomaly").alias("lead_hours"), lead("zscore_anomaly").alias("zscore_lead_hours"))
        .drop("failure_date")
    )
    return failures.select("failure_id", "pump_id", "failure_date").join(found, "failure_id", "left").select(
        "failure_id", "pump_id", "failure_date", F.coalesce("readings", F.lit(0)).alias("readings"), "lead_hours", "zscore_lead_hours"
    )


# Equivalent SQL (DuckDB dialect).

TELEMETRY_GAPS_SQL = """
WITH h AS (
  SELECT well_id, date_trunc('hour', timestamp) AS hour, min(timestamp) AS lo, max(timestamp) AS hi
  FROM well_telemetry WHERE well_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
g AS (SELECT *, date_diff('hour', lag(hour) OVER (PARTITION BY well_id ORDER BY hour), hour) - 1 AS gap FROM h)
SELECT well_id, min(lo) AS first_reading, max(hi) AS last_reading,
       date_diff('hour', min(hour), max(hour)) + 1 AS expected_hours,
       coalesce(sum(gap), 0)::BIGINT AS missing_hours, count(*) FILTER (gap > 0) AS gaps,
       coalesce(max(gap), 0) AS longest_gap_hours
FROM g GROUP BY well_id
"""

PUMP_FAILURE_RATE_BY_MODEL_SQL = """
WITH p AS (
  SELECT pump_id, lower(trim(type)) AS pump_type, lower(trim(manufacturer)) AS manufacturer,
         greatest(install_date, DATE '2025-07-01') AS since
  FROM pumps WHERE install_date <= DATE '2025-12-31'),
c AS (
  SELECT p.*, (SELECT count(DISTINCT f.failure_date) FROM pump_failures f WHERE f.pump_id = p.pump_id
               AND f.failure_date::DATE BETWEEN p.since AND DATE '2025-12-31') AS n FROM p)
SELECT pump_type, manufacturer, count(*) AS pumps, sum(DATE '2025-12-31' - since + 1) / 365 AS pump_years,
       sum(n)::BIGINT AS failures, sum(n) / (sum(DATE '2025-12-31' - since + 1) / 365) AS failures_per_pump_year
FROM c GROUP BY pump_type, manufacturer
"""

FAILURE_OIL_LOSS_SQL = """
WITH f AS (
  SELECT pump_id, failure_date, max(downtime_hours) AS downtime_hours FROM pump_failures
  WHERE pump_id IS NOT NULL AND failure_date IS NOT NULL GROUP BY ALL),
u AS (
  SELECT f.pump_id, f.failure_date, p.well_id, f.downtime_hours, sum(r.oil_ton)::DOUBLE / count(r.oil_ton) AS usual_oil_ton
  FROM f LEFT JOIN pumps p USING (pump_id)
  LEFT JOIN production r ON r.well_id = p.well_id AND r.oil_ton > 0
   AND r.date BETWEEN f.failure_date::DATE - 30 AND f.failure_date::DATE - 1
  GROUP BY ALL)
SELECT *, usual_oil_ton * downtime_hours::DOUBLE / 24 AS lost_oil_ton FROM u
"""
