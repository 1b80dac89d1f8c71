"""Stored daily summaries of pump measures, and the normal ranges combined from them.

A summary holds, per date and measure, the number of values, a sketch of their
distribution and a sketch of the pumps they came from. Sketches of several
days merge into one, so a range over a month reads 30 small rows per measure
and never the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.operators.reliability import FEATURES

# Ranks of merged sketches are off by about half a percent of the values.
QUANTILE_SIZE = 600
# Counts of distinct pumps are off by about one percent.
DISTINCT_BITS = 14


def daily_summaries(sensors: DataFrame, measures: list[str] = FEATURES) -> DataFrame:
    """(date, measure, readings, spread, pumps): one row per measure and date with a reading.

    Readings are reduced where they lie; only sketches are shuffled, so a pump
    that reports very often makes no task larger.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = sensors.filter("timestamp is not null").select(F.to_date("timestamp").alias("date"), "pump_id", F.inline(pairs))
    return values.groupBy("date", "measure").agg(
        F.count("value").alias("readings"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("spread"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.col("pump_id")), DISTINCT_BITS).alias("pumps"),
    )


def operating_band(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Range of every measure over the ``days`` calendar days up to each summarised date.

    Returns (measure, date, readings, p05, median, p95, pumps); the quantiles
    are values that occur, and NULL without values.
    """
    dates = summaries.select("measure", "date")
    windows = summaries.withColumn("date", F.explode(F.sequence("date", F.date_add("date", days - 1))))
    merged = windows.join(dates, ["measure", "date"], "left_semi").groupBy("measure", "date").agg(
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double(F.when(F.col("readings") > 0, F.col("spread"))).alias("spread"),
        F.hll_sketch_estimate(F.hll_union_agg("pumps")).alias("pumps"),
    )

    def at(p: float):
        return F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("spread", F.lit(p)))

    return merged.select(
        "measure", "date", "readings", at(0.05).alias("p05"), at(0.5).alias("median"), at(0.95).alias("p95"), "pumps"
    )
