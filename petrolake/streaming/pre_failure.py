"""Streaming pre-failure profiles: failures and readings both arrive as streams.

A failure's profile aggregates the same pump's readings in the 24 hours
before it. Either side can arrive first: a reading may land hours after its
timestamp and after the failure it precedes. Each micro-batch therefore
pairs

* new readings with every failure seen so far (earlier batches and this one),
* new failures with every reading seen in earlier batches,

so each (failure, reading) pair is counted exactly once. Per batch, the
pairs are reduced to partial sums per failure; the profile is the sum of the
partials. Failures, readings and partials are kept in logs of the job, which
are read up to the current batch: a replayed batch writes the same content
again, so restarting from the checkpoint neither loses nor double-counts a
pair. The logs are folded into snapshots while the job runs. Readings are
stored by day, so pairing new failures with old readings reads only the days
their windows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from petrolake.functions.exprs import day_number
from petrolake.operators.reliability import pre_failure_windows
from petrolake.streaming.log import EPOCH, FOLD_EVERY, fold_log, read_log, write_epoch

_EVENT_COLUMNS = [
    ("kind", T.StringType()),
    ("id", T.LongType()),
    ("pump_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("failure_type", T.StringType()),
    ("vibration", T.DecimalType(5, 2)),
    ("temperature", T.DecimalType(5, 2)),
]


def as_events(failures: DataFrame, readings: DataFrame) -> DataFrame:
    """Both streams in one event schema, so one query sees them in one order."""

    def shape(df: DataFrame, kind: str, id_col: str, ts_col: str) -> DataFrame:
        cols = {
            "kind": F.lit(kind),
            "id": F.col(id_col),
            "pump_id": F.col("pump_id"),
            "ts": F.col(ts_col),
            "failure_type": F.col("failure_type") if kind == "f" else F.lit(None),
            "vibration": F.col("vibration") if kind == "s" else F.lit(None),
            "temperature": F.col("temperature") if kind == "s" else F.lit(None),
        }
        return df.select(*[cols[n].cast(t).alias(n) for n, t in _EVENT_COLUMNS])

    return shape(failures, "f", "failure_id", "failure_date").unionByName(
        shape(readings, "s", "record_id", "timestamp")
    )


def _failures(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind") == "f").select(
        F.col("id").alias("failure_id"), "pump_id", F.col("ts").alias("failure_date"), "failure_type"
    )


def _readings(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind") == "s").select(
        F.col("id").alias("record_id"), "pump_id", F.col("ts").alias("timestamp"), "vibration", "temperature"
    )


FAILURES = "failure_id long, pump_id long, failure_date timestamp_ntz, failure_type string"
READINGS = "record_id long, pump_id long, timestamp timestamp_ntz, vibration decimal(5,2), temperature decimal(5,2), day int"
PARTIALS = "failure_id long, n long, sum_vib decimal(38,2), n_vib long, max_vib decimal(5,2), sum_temp decimal(38,2), n_temp long"


def _partials(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("failure_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("vibration").cast("decimal(38,2)").alias("sum_vib"),
        F.count("vibration").alias("n_vib"),
        F.max("vibration").alias("max_vib"),
        F.sum("temperature").cast("decimal(38,2)").alias("sum_temp"),
        F.count("temperature").alias("n_temp"),
    )


def _totals(partials: DataFrame) -> DataFrame:
    """One row of sums per failure."""
    return partials.groupBy("failure_id").agg(
        F.sum("n").alias("n"),
        F.sum("sum_vib").cast("decimal(38,2)").alias("sum_vib"),
        F.sum("n_vib").alias("n_vib"),
        F.max("max_vib").alias("max_vib"),
        F.sum("sum_temp").cast("decimal(38,2)").alias("sum_temp"),
        F.sum("n_temp").alias("n_temp"),
    )


def batch_processor(state: str, hours: int = 24, every: int = FOLD_EVERY):
    """The ``foreachBatch`` function maintaining the state; it folds the state every ``every`` batches."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fold_log(spark, f"{state}/failures", FAILURES, epoch_id, every=every)
        fold_log(spark, f"{state}/readings", READINGS, epoch_id, partition_by=("day",), every=every)
        fold_log(spark, f"{state}/partials", PARTIALS, epoch_id, _totals, every=every)
        batch = batch.persist()
        new_f = _failures(batch).filter(F.col("pump_id").isNotNull() & F.col("failure_date").isNotNull())
        new_s = _readings(batch).filter(F.col("pump_id").isNotNull() & F.col("timestamp").isNotNull())
        old_f = read_log(spark, f"{state}/failures", FAILURES, epoch_id).drop(EPOCH)
        old_s = read_log(spark, f"{state}/readings", READINGS, epoch_id).drop(EPOCH)
        columns = ["failure_id", "vibration", "temperature"]
        pairs = pre_failure_windows(new_f.unionByName(old_f), new_s, hours).select(*columns)
        # At most one row per calendar day.
        failing = new_f.select(day_number("failure_date").alias("d")).distinct().collect()
        days = sorted({d for r in failing for d in range(r["d"] - max(1, -(-hours // 24)), r["d"] + 1)})
        if days:
            old_window = old_s.filter(F.col("day").isin(days)).drop("day")
            pairs = pairs.unionByName(pre_failure_windows(new_f, old_window, hours).select(*columns))
        write_epoch(_partials(pairs), f"{state}/partials", epoch_id)
        write_epoch(new_f, f"{state}/failures", epoch_id)
        # A day's readings go into few files, whatever the number of tasks.
        by_day = new_s.withColumn("day", day_number("timestamp")).hint("rebalance", "day")
        write_epoch(by_day, f"{state}/readings", epoch_id, ("day",))
        batch.unpersist()

    return process


def start_pre_failure(failures: DataFrame, readings: DataFrame, state: str, checkpoint: str,
                      trigger: dict | None = None, hours: int = 24) -> StreamingQuery:
    events = as_events(failures, readings)
    writer = events.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    )
    return writer.foreachBatch(batch_processor(state, hours)).start()


def read_pre_failure(spark: SparkSession, state: str) -> DataFrame:
    """Current profile of every failure with at least one reading in its window."""
    failures = read_log(spark, f"{state}/failures", FAILURES).drop(EPOCH)
    totals = _totals(read_log(spark, f"{state}/partials", PARTIALS)).filter(F.col("n") > 0)
    return totals.join(failures, "failure_id").select(
        "failure_id",
        "pump_id",
        "failure_date",
        "failure_type",
        F.try_divide(F.col("sum_vib").cast("double"), F.col("n_vib").cast("double")).alias("avg_vibration"),
        F.col("max_vib").cast("double").alias("max_vibration"),
        F.try_divide(F.col("sum_temp").cast("double"), F.col("n_temp").cast("double")).alias(
            "avg_temperature"
        ),
    )


# Equivalent SQL (DuckDB dialect): the final profiles over the whole tables.
PRE_FAILURE_STREAM_SQL = """
SELECT f.failure_id, f.pump_id, f.failure_date, f.failure_type,
       CAST(sum(s.vibration) AS DOUBLE) / NULLIF(count(s.vibration), 0) AS avg_vibration,
       CAST(max(s.vibration) AS DOUBLE) AS max_vibration,
       CAST(sum(s.temperature) AS DOUBLE) / NULLIF(count(s.temperature), 0) AS avg_temperature
FROM pump_failures f JOIN pump_sensors s
  ON s.pump_id = f.pump_id AND s.timestamp >= f.failure_date - INTERVAL 24 HOURS
 AND s.timestamp < f.failure_date
GROUP BY f.failure_id, f.pump_id, f.failure_date, f.failure_type
"""
