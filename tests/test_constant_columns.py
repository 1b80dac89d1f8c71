"""A column with one value has no deviation, however many partitions it is merged from."""

from __future__ import annotations

from pyspark.sql import functions as F

from petrolake.functions.exprs import guarded_corr
from petrolake.operators import reliability


def test_constant_column_never_flags_or_correlates(spark):
    readings = spark.range(0, 1003, 1, 7).select(
        F.col("id").alias("record_id"),
        *[F.lit("57.30").cast("decimal(8,2)").alias(f) for f in reliability.FEATURES],
    )
    flags = reliability.sensor_zscore_flags(readings)
    assert flags.filter("zscore_anomaly != 0").count() == 0
    scores = reliability.standardized_sensors(readings)
    assert scores.filter(" or ".join(f"z_{f} != 0" for f in reliability.FEATURES)).count() == 0
    feature = reliability.FEATURES[0]
    assert readings.agg(guarded_corr("record_id", feature).alias("r")).first()["r"] is None
