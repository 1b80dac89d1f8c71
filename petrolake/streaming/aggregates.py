"""Streaming aggregates and per-row flags over arriving source rows.

* ``telemetry_daily``: per (well_id, date) sensor means; a late reading
  updates its day whenever it arrives, so there is no watermark and no
  reading is dropped. State holds sums and counts per well-day.
* ``delivery_delay``: running counts and mean delay per weather condition.
* ``production_upsert``: the latest entry (highest prod_id) per well-day.
* ``pump_zscore``: each reading flagged against a fixed fleet baseline, a
  stateless map into an exactly-once file sink.

Update-mode aggregates emit the full new values of every changed key; the
upsert table keeps the newest per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petrolake.functions.exprs import mean_of, varies
from petrolake.operators.production import finish_telemetry_daily
from petrolake.schemas import SENSOR_FEATURES
from petrolake.streaming.upsert import batch_writer, read_latest

TELEMETRY_DAILY_SCHEMA = (
    "well_id bigint, date date, avg_pressure_in double, avg_pressure_out double, "
    "avg_temperature double, avg_pump_speed double, avg_pump_current double, pump_hours bigint, "
    "avg_vibration double, avg_oil_flow_rate double, avg_pressure double, power_kw double"
)
DELIVERY_DELAY_SCHEMA = "weather_conditions string, deliveries bigint, delayed bigint, avg_delay double"
PRODUCTION_SCHEMA = (
    "well_id bigint, date date, prod_id bigint, oil_ton decimal(10,2), gas_m3 decimal(12,2), "
    "water_m3 decimal(12,2), energy_kwh decimal(12,2), downtime_hours decimal(5,2), "
    "temperature decimal(5,2), pressure decimal(5,2)"
)

PRODUCTION_COLUMNS = [
    "well_id", "date", "prod_id", "oil_ton", "gas_m3", "water_m3", "energy_kwh",
    "downtime_hours", "temperature", "pressure",
]


def _start(df: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return sink(writer).start()


def start_telemetry_daily(readings: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    rows = readings.filter(F.col("well_id").isNotNull() & F.col("timestamp").isNotNull())
    daily = rows.groupBy("well_id", F.to_date("timestamp").alias("date")).agg(
        mean_of("pressure_in").alias("avg_pressure_in"),
        mean_of("pressure_out").alias("avg_pressure_out"),
        mean_of("temperature").alias("avg_temperature"),
        mean_of("pump_speed_rpm").alias("avg_pump_speed"),
        mean_of("pump_current").alias("avg_pump_current"),
        F.count(F.lit(1)).alias("pump_hours"),
        mean_of("vibration").alias("avg_vibration"),
        mean_of("oil_flow_rate").alias("avg_oil_flow_rate"),
    )
    return _start(finish_telemetry_daily(daily), "update",
                  lambda w: w.foreachBatch(batch_writer(table, TELEMETRY_DAILY_SCHEMA, ["well_id", "date"])),
                  checkpoint, trigger)


def read_telemetry_daily(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, TELEMETRY_DAILY_SCHEMA, ["well_id", "date"])


def start_delivery_delay(deliveries: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    stats = (
        deliveries.filter(F.col("weather_conditions").isNotNull())
        .groupBy("weather_conditions")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(F.col("delay_hours") > 0, 1)).alias("delayed"),
            mean_of("delay_hours").alias("avg_delay"),
        )
    )
    write = batch_writer(table, DELIVERY_DELAY_SCHEMA, ["weather_conditions"])
    return _start(stats, "update", lambda w: w.foreachBatch(write), checkpoint, trigger)


def read_delivery_delay(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, DELIVERY_DELAY_SCHEMA, ["weather_conditions"])


def start_production_upsert(entries: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Merge production entries by (well_id, date): the highest prod_id wins.

    Stateless: each batch writes its entries, and reading keeps the highest
    prod_id per key, which is what an in-place update in arrival order gives.
    """
    rows = entries.filter(F.col("well_id").isNotNull()).select(*PRODUCTION_COLUMNS)
    write = batch_writer(table, PRODUCTION_SCHEMA, ["well_id", "date"], ["prod_id"])
    return _start(rows, "append", lambda w: w.foreachBatch(write), checkpoint, trigger)


def read_production_upsert(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, PRODUCTION_SCHEMA, ["well_id", "date"], order=["prod_id"])


def zscore_baseline(sensors: DataFrame, baseline_end: str = "2025-10-01 00:00:00",
                    features=SENSOR_FEATURES) -> DataFrame:
    """One row: mean and sample std of each feature over readings before
    ``baseline_end`` (NULLs skipped)."""
    before = sensors.filter(F.col("timestamp") < F.lit(baseline_end).cast("timestamp_ntz"))
    return before.agg(
        *[
            agg
            for f in features
            for agg in (
                F.avg(F.col(f).cast("double")).alias(f"_mu_{f}"),
                F.when(varies(F.col(f)), F.stddev_samp(F.col(f).cast("double"))).alias(f"_ss_{f}"),
            )
        ]
    )


def flag_against_baseline(readings: DataFrame, baseline: DataFrame, threshold: float = 2.5,
                          features=SENSOR_FEATURES) -> DataFrame:
    """record_id, pump_id, timestamp, zscore_anomaly; NULL features never flag.

    The baseline is one row of ten numbers; it is read once and compiled
    into the streaming plan as constants.
    """
    row = baseline.first()
    hit = F.lit(False)
    for f in features:
        x = F.col(f).cast("double")
        mu, sd = row[f"_mu_{f}"], row[f"_ss_{f}"]
        if mu is None or sd is None or not sd > 0:
            continue
        hit = hit | F.coalesce(F.abs(x - F.lit(mu)) / F.lit(sd) > F.lit(threshold), F.lit(False))
    return readings.select(
        "record_id", "pump_id", "timestamp", F.when(hit, 1).otherwise(0).cast("int").alias("zscore_anomaly")
    )


def start_pump_zscore(readings: DataFrame, baseline: DataFrame, output: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append flagged readings to a Parquet folder (exactly-once file sink)."""
    flagged = flag_against_baseline(readings, baseline)
    return _start(flagged, "append", lambda w: w.format("parquet").option("path", output),
                  checkpoint, trigger)


# Equivalent SQL (DuckDB dialect): the final state of each stream over the
# whole table.

DELIVERY_DELAY_STREAM_SQL = """
SELECT weather_conditions, count(*) AS deliveries,
       count(*) FILTER (WHERE delay_hours > 0) AS delayed,
       CAST(sum(delay_hours) AS DOUBLE) / NULLIF(count(delay_hours), 0) AS avg_delay
FROM deliveries WHERE weather_conditions IS NOT NULL GROUP BY weather_conditions
"""

PRODUCTION_UPSERT_STREAM_SQL = """
SELECT well_id, date, prod_id, oil_ton, gas_m3, water_m3, energy_kwh, downtime_hours, temperature, pressure
FROM (SELECT *, row_number() OVER (PARTITION BY well_id, date ORDER BY prod_id DESC) AS rn
      FROM production WHERE well_id IS NOT NULL)
WHERE rn = 1
"""


def _zscore_stream_sql() -> str:
    stats = ", ".join(
        f"avg(CAST({f} AS DOUBLE)) AS mu_{f}, stddev_samp(CAST({f} AS DOUBLE)) AS sd_{f}"
        for f in SENSOR_FEATURES
    )
    hits = " OR ".join(
        f"coalesce(sd_{f} > 0 AND abs(CAST(s.{f} AS DOUBLE) - mu_{f}) / sd_{f} > 2.5, false)"
        for f in SENSOR_FEATURES
    )
    return (
        f"WITH b AS (SELECT {stats} FROM pump_sensors WHERE timestamp < TIMESTAMP '2025-10-01 00:00:00')\n"
        f"SELECT s.record_id, s.pump_id, s.timestamp, CAST(CASE WHEN {hits} THEN 1 ELSE 0 END AS INTEGER)"
        " AS zscore_anomaly FROM pump_sensors s, b"
    )


PUMP_ZSCORE_STREAM_SQL = _zscore_stream_sql()
