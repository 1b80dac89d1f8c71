"""Looking ahead: the decline of wells and the failures of pumps.

Both work on small summaries (one row per well and week, one per pump and day),
so a well or pump with many readings costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.exprs import active_rows, day_number
from petrolake.functions.stats import quantiles, value_counts
from petrolake.schemas import SENSOR_FEATURES

# --- decline of wells ---------------------------------------------------------


def well_decline_forecast(production: DataFrame, weeks_ahead: int = 13) -> DataFrame:
    """Exponential decline per well, fitted to the medians of its weeks, and the oil it leads to.

    The line through the logarithms comes from plain sums per well, so all
    wells are fitted in one grouping without a model object for each.
    """
    rows = production.filter(active_rows("oil_ton") & F.col("well_id").isNotNull() & F.col("date").isNotNull())
    week = ["well_id", "week"]
    rows = rows.select("well_id", F.date_trunc("week", "date").cast("date").alias("week"), "oil_ton")
    medians = quantiles(value_counts(rows, {"oil": F.col("oil_ton")}, week), ["oil"], [0.5], week)
    # Weeks are counted from a recent Monday, which keeps the sums small.
    number = F.datediff("week", F.lit(dt.date(2024, 1, 1))) / 7
    points = medians.select("well_id", "week", number.alias("w"), F.ln(F.col("oil")[0]).alias("y"))
    fitted = points.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.max("week").alias("last_week"),
        F.max("w").alias("last"),
        F.regr_slope("y", "w").alias("slope"),
        F.regr_intercept("y", "w").alias("start"),
    )

    def known(value: Column) -> Column:
        return F.when(F.col("weeks") >= 2, value)

    oil = F.exp(F.col("start") + F.col("slope") * F.col("last"))
    return fitted.select(
        "well_id", "weeks", "last_week",
        known(F.exp("slope")).alias("weekly_factor"),
        known(oil).alias("fitted_oil_ton"),
        known(oil * F.exp(F.col("slope") * weeks_ahead)).alias("forecast_oil_ton"),
    )


# Equivalent SQL (DuckDB dialect).
WELL_DECLINE_FORECAST_SQL = """
WITH weekly AS (
  SELECT well_id, date_trunc('week', date) AS week, ln(median(CAST(oil_ton AS DOUBLE))) AS y
  FROM production WHERE oil_ton > 0 AND well_id IS NOT NULL GROUP BY ALL
), points AS (SELECT *, date_diff('day', DATE '2024-01-01', week) / 7 AS w FROM weekly),
fitted AS (
  SELECT well_id, count(*) AS weeks, CAST(max(week) AS DATE) AS last_week, max(w) AS last,
         CASE WHEN count(*) > 1 THEN regr_slope(y, w) END AS b, CASE WHEN count(*) > 1 THEN regr_intercept(y, w) END AS a
  FROM points GROUP BY well_id
)
SELECT well_id, weeks, last_week, exp(b) AS weekly_factor, exp(a + b * last) AS fitted_oil_ton,
       exp(a + b * (last + 13)) AS forecast_oil_ton
FROM fitted
"""

# --- failures of pumps --------------------------------------------------------

# A pump-day is labelled by the failures of so many days after it.
HORIZON_DAYS = 2
# A pump's own normal level is taken from so many days before.
NORMAL_DAYS = 14
PUMP_DAY_FEATURES = [f"{kind}_{f}" for f in SENSOR_FEATURES for kind in ("level", "peak", "rise")] + ["recent_failures"]


def pump_days(
    sensors: DataFrame, failures: DataFrame, train_end: dt.datetime = dt.datetime(2025, 11, 1), log_end: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """One row per pump and day with readings: features, label and split.

    Features use what is known at the end of the day: that day's mean and peak
    of every measure relative to the pump's previous days, the rise since the
    day before, and the failures of the last ``NORMAL_DAYS`` days. The label says
    whether the pump fails within the ``HORIZON_DAYS`` after it. Measures without a value
    count as unchanged.
    """
    means = {f"mean_{f}": F.avg(F.col(f).cast("double")) for f in SENSOR_FEATURES}
    peaks = {f"max_{f}": F.max(F.col(f).cast("double")) for f in SENSOR_FEATURES}
    read = (
        sensors.filter(F.col("pump_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("pump_id", day_number("timestamp").alias("day"), F.to_date("timestamp").alias("date"))
        .agg(*[F.round(x, 6).alias(name) for name, x in {**means, **peaks}.items()])
    )
    failed = (
        failures.filter(F.col("pump_id").isNotNull() & F.col("failure_date").isNotNull())
        .select("pump_id", day_number("failure_date").alias("day"), F.lit(1).alias("failed")).distinct()
    )
    # Days with a failure but no reading stay until the windows have seen them.
    days = read.join(failed, ["pump_id", "day"], "full")
    pump = Window.partitionBy("pump_id").orderBy("day")
    before, after = pump.rangeBetween(-NORMAL_DAYS, -1), pump.rangeBetween(1, HORIZON_DAYS)
    features = {"recent_failures": F.count("failed").over(pump.rangeBetween(1 - NORMAL_DAYS, 0)).cast("double")}
    for f in SENSOR_FEATURES:
        mean, normal = F.col(f"mean_{f}"), F.avg(f"mean_{f}").over(before)
        features[f"level_{f}"] = mean - normal
        features[f"peak_{f}"] = F.col(f"max_{f}") - normal
        features[f"rise_{f}"] = mean - F.avg(f"mean_{f}").over(pump.rangeBetween(-1, -1))
    midnight = F.date_add("date", 1).cast("timestamp_ntz")
    end = F.date_add("date", 1 + HORIZON_DAYS).cast("timestamp_ntz")
    train_end, log_end = F.lit(train_end.isoformat(" ")).cast("timestamp_ntz"), F.lit(log_end.isoformat(" ")).cast("timestamp_ntz")
    split = F.when(end > log_end, "forecast").when(midnight >= train_end, "test").when(end <= train_end, "train").otherwise("gap")
    return days.select(
        "pump_id", "date", split.alias("split"),
        F.when(end <= log_end, (F.count("failed").over(after) > 0).cast("int")).alias("label"),
        *[F.round(F.coalesce(features[name], F.lit(0.0)), 6).alias(name) for name in PUMP_DAY_FEATURES],
    ).filter("date IS NOT NULL")


def _vectors(days: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=PUMP_DAY_FEATURES, outputCol="features").transform(days)


def fit_failure_model(days: DataFrame, trees: int = 100, max_depth: int = 6, seed: int = 42) -> RandomForestClassificationModel | float | None:
    """Fit on the training rows alone; their common label if they have only one, None without any.

    Trees of limited depth keep the model small however many pumps there are.
    Rows are laid out by key, since sampling goes by partition; this makes a
    fit repeatable.
    """
    train = days.filter("split = 'train'")
    rows, least, most = train.agg(F.count(F.lit(1)), F.min("label"), F.max("label")).first()
    if least == most:
        return None if least is None else float(least)
    train = train.repartition(8 + rows // 100_000, "pump_id", "date").sortWithinPartitions("pump_id", "date")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, minInstancesPerNode=5, seed=seed)
    return forest.fit(_vectors(train))


def failure_probabilities(days: DataFrame, model: RandomForestClassificationModel | float | None) -> DataFrame:
    """Add ``failure_probability`` to pump-days."""
    if model is None or isinstance(model, float):
        return days.withColumn("failure_probability", F.lit(model).cast("double"))
    return model.transform(_vectors(days)).withColumn("failure_probability", vector_to_array("probability")[1])


def failure_test_metrics(scored: DataFrame) -> DataFrame:
    """One row on the test days: how many, how many before a failure, their mean
    probabilities, and the chance that a day before a failure scores above another one."""
    test = scored.filter("split = 'test'")
    summary = test.agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("label").alias("days_before_failure"),
        F.avg(F.when(F.col("label") == 1, F.col("failure_probability"))).alias("mean_before_failure"),
        F.avg(F.when(F.col("label") == 0, F.col("failure_probability"))).alias("mean_otherwise"),
    )
    ranked = test.filter("failure_probability IS NOT NULL").select(F.col("label").cast("double").alias("label"), "failure_probability")
    both = ranked.select("label").distinct().count() == 2
    area = BinaryClassificationEvaluator(rawPredictionCol="failure_probability").evaluate(ranked) if both else None
    return summary.withColumn("area_under_roc", F.lit(area).cast("double"))
