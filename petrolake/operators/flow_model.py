"""Flow-rate prediction: features, hold-out split, linear and forest models.

The label is the planned ``daily_oil_ton`` of a well-day; the features are
telemetry means for that day with daily production as the fallback
(``avg_pressure, avg_temperature, power_kw, pump_hours``).

Feature building aggregates each input to (well_id, date) *before* joining,
so the joins are one-to-one and a well with many readings does not multiply
rows. Least squares is an MLlib estimator (distributed normal equations),
saved as a ``PipelineModel`` together with the feature assembler; the forest
is that of ``flow_forest``. A saved model scores new rows without refitting.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.functions.exprs import mean_of, varies
from petrolake.functions.stats import attach, measure_values, spread_quantiles, value_at_rank
from petrolake.operators import flow_forest
from petrolake.operators.flow_forest import Forest
from petrolake.schemas import FLOW_FEATURES, FLOW_LABEL
from petrolake.session import spread

FEATURES = list(FLOW_FEATURES)
KEYS = ["well_id", "date", FLOW_LABEL]
LINEAR = "linear_regression"
FOREST = "random_forest"


def flow_features(
    targets: DataFrame,
    telemetry: DataFrame,
    production: DataFrame,
    hours_from_downtime: bool = False,
) -> DataFrame:
    """One row per distinct (well_id, date, daily_oil_ton) of the plan.

    Telemetry means first, production as fallback; pump_hours is the number
    of joined reading rows, |readings| x max(|production rows|, 1) x
    |identical plan rows|, so 0 on days without telemetry. With
    ``hours_from_downtime`` such days instead get 24 minus the day's largest
    recorded downtime (0 downtime when none is recorded).
    """
    plan = targets.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_d"))
    power = F.col("pump_current") * F.col("pressure_out")
    readings = (
        telemetry.filter(F.col("well_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("well_id", F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("_nr"),
            mean_of("pressure_out").alias("_r_pressure"),
            mean_of("temperature").alias("_r_temperature"),
            mean_of(power).alias("_r_power"),
        )
    )
    daily = (
        production.filter(F.col("well_id").isNotNull())
        .groupBy("well_id", "date")
        .agg(
            F.count(F.lit(1)).alias("_np"),
            F.max("pressure").cast("double").alias("_p_pressure"),
            F.max("temperature").cast("double").alias("_p_temperature"),
            F.max("energy_kwh").cast("double").alias("_p_energy"),
            F.max("downtime_hours").cast("double").alias("_p_downtime"),
        )
    )
    joined = plan.join(readings, ["well_id", "date"], "left").join(daily, ["well_id", "date"], "left")
    counted = (
        F.coalesce(F.col("_nr"), F.lit(0))
        * F.greatest(F.coalesce(F.col("_np"), F.lit(0)), F.lit(1))
        * F.col("_d")
    ).cast("long")
    if hours_from_downtime:
        counted = F.when(F.col("_nr").isNotNull(), counted).otherwise(
            (F.lit(24.0) - F.coalesce(F.col("_p_downtime"), F.lit(0.0))).cast("long")
        )
    return joined.select(
        "well_id",
        "date",
        FLOW_LABEL,
        F.coalesce("_r_pressure", "_p_pressure").alias("avg_pressure"),
        F.coalesce("_r_temperature", "_p_temperature").alias("avg_temperature"),
        F.coalesce(F.col("_r_power") / F.lit(1000.0), F.col("_p_energy") / F.lit(24.0)).alias("power_kw"),
        counted.alias("pump_hours"),
    )


def _key_string() -> F.Column:
    def part(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("∅"))

    return F.concat_ws("|", *[part(c) for c in KEYS])


def assign_split(features: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows are 'test'.

    Rows are ordered by a hash of (seed, well_id, date), then by a second
    hash and the full key for rows of the same well-day; the first
    ceil(f * n) rows are the test set. The cut-off is found by distributed
    rank selection, so no sort of the whole table is needed, and the
    assignment depends only on the row's key and the seed, never on
    partitioning, row order, label or features. ``features`` should be a
    materialised frame: it is scanned a few times.
    """
    h1 = F.xxhash64(F.lit(seed), F.col("well_id"), F.col("date"))
    keyed = features.withColumns(
        {
            "_h1": h1,
            "_h2": F.xxhash64(F.lit(seed + 1), F.col("well_id"), F.col("date"), F.col(FLOW_LABEL)),
            "_key": _key_string(),
        }
    )
    n = features.count()
    k = math.ceil(test_fraction * n)
    if k == 0:
        test = F.lit(False)
    elif k >= n:
        test = F.lit(True)
    else:
        v = value_at_rank(keyed, "_h1", k - 1)
        below = keyed.filter(F.col("_h1") < F.lit(v)).count()
        # Rows sharing the cut-off hash: few (a well-day with several plan
        # values, or a hash collision); order them by the second hash and key.
        ties = sorted(
            (r["_h2"], r["_key"]) for r in keyed.filter(F.col("_h1") == F.lit(v)).select("_h2", "_key").collect()
        )
        chosen = [key for _, key in ties[: k - below]]
        test = (F.col("_h1") < F.lit(v)) | ((F.col("_h1") == F.lit(v)) & F.col("_key").isin(chosen))
    return keyed.withColumn("split", F.when(test, "test").otherwise("train")).drop("_h1", "_h2", "_key")


def feature_medians(features: DataFrame) -> dict[str, float | None]:
    """Exact median of each feature over all rows (distributed selection, for all features at once)."""
    values = measure_values(features, {f: F.col(f) for f in FEATURES})
    return spread_quantiles(values.withColumn("times", F.lit(1)), FEATURES, 0.5)


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill each feature's NULLs with its median, as ``<feature>_in`` doubles."""
    return df.withColumns(
        {
            f"{f}_in": F.coalesce(F.col(f).cast("double"), F.lit(medians[f]).cast("double"))
            for f in FEATURES
        }
    )


def _assembler() -> VectorAssembler:
    # Rows whose features are all NULL even after imputation (a feature with
    # no value at all) cannot be scored; "keep" turns them into NaN.
    return VectorAssembler(inputCols=[f"{f}_in" for f in FEATURES], outputCol="features", handleInvalid="keep")


# Training rows per task; the number of tasks follows the table.
ROWS_PER_PARTITION = 100_000


def training_rows(imputed: DataFrame) -> DataFrame:
    """Train-split rows with a label, laid out deterministically.

    Sums of floating-point numbers depend on their order, so hash-partitioning
    on the key and sorting within partitions makes a fit repeatable whatever
    the input layout.
    """
    rows = imputed.filter((F.col("split") == "train") & F.col(FLOW_LABEL).isNotNull()).withColumn(
        "label", F.col(FLOW_LABEL).cast("double")
    )
    partitions = 8 + rows.count() // ROWS_PER_PARTITION
    return rows.repartition(partitions, "well_id", "date").sortWithinPartitions(*KEYS)


def fit_linear(train: DataFrame) -> PipelineModel:
    """Ordinary least squares with an intercept and no penalty."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )
    return Pipeline(stages=[_assembler(), lr]).fit(train)


def write_model(model: PipelineModel | Forest, folder: str, spark: SparkSession) -> None:
    """Save a model, replacing an earlier one of the same kind."""
    if isinstance(model, Forest):
        model.save(folder, spark)
    else:
        model.write().overwrite().save(folder)


def saved_forest(folder: str) -> Forest:
    return Forest(folder, tuple(f"{f}_in" for f in FEATURES))


def fit_forest(train: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = 30, max_bins: int = 32) -> Forest:
    """Bootstrap regression forest using all features at every split, with
    trees grown until no split lowers their error."""
    return flow_forest.fit(train, [f"{f}_in" for f in FEATURES], "label", KEYS, trees, seed, max_depth, max_bins)


def linear_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(FEATURES, lr.coefficients.toArray())
    ]


def predict(model: PipelineModel | Forest, imputed: DataFrame) -> DataFrame:
    """Score rows: adds predicted_oil_ton, error and abs_error."""
    scored = model.transform(spread(imputed)).withColumn("predicted_oil_ton", F.col("prediction"))
    error = F.col(FLOW_LABEL).cast("double") - F.col("predicted_oil_ton")
    return scored.withColumns({"error": error, "abs_error": F.abs(error)})


def test_metrics(scored: DataFrame, model_name: str) -> DataFrame:
    """Hold-out MAE, RMSE and R^2 over test rows with a label (one row)."""
    y = F.col(FLOW_LABEL).cast("double")
    test = scored.filter((F.col("split") == "test") & F.col(FLOW_LABEL).isNotNull())
    sse = F.sum(F.col("error") * F.col("error"))
    sst = F.var_pop(y) * F.count(y)
    return test.agg(
        F.avg(F.abs(F.col("error"))).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.when(varies(y) & (sst > 0), F.lit(1.0) - sse / sst).alias("r2"),
    ).select(F.lit(model_name).alias("model"), "mae", "rmse", "r2")


def choose(comparison: DataFrame) -> DataFrame:
    """Mark the chosen model: higher R^2; the forest on a tie or a NULL R^2."""
    both = comparison.agg(
        F.max(F.when(F.col("model") == LINEAR, F.col("r2"))).alias("_lin"),
        F.max(F.when(F.col("model") == FOREST, F.col("r2"))).alias("_rf"),
    )
    linear_wins = F.coalesce(F.col("_lin") > F.col("_rf"), F.lit(False))
    return attach(comparison, both).select(
        "model", "mae", "rmse", "r2",
        F.when(F.col("model") == LINEAR, linear_wins).otherwise(~linear_wins).alias("chosen"),
    )


def mae_by_date(predictions: DataFrame) -> DataFrame:
    """Mean absolute error per day over rows with an error."""
    return (
        predictions.filter(F.col("abs_error").isNotNull())
        .groupBy("date")
        .agg(F.avg("abs_error").alias("mae"), F.count(F.lit(1)).alias("n_rows"))
    )


def actual_vs_predicted(predictions: DataFrame) -> DataFrame:
    """Actual/predicted pairs with the largest of either as a common axis limit."""
    pairs = predictions.filter(F.col(FLOW_LABEL).isNotNull()).select(
        "well_id",
        "date",
        F.col(FLOW_LABEL).cast("double").alias("actual"),
        F.col("predicted_oil_ton").alias("predicted"),
    )
    limit = pairs.agg(F.greatest(F.max("actual"), F.max("predicted")).alias("axis_max"))
    return attach(pairs, limit)


# Equivalent SQL (DuckDB dialect) for the feature table.
FLOW_FEATURES_SQL = """
WITH t AS (SELECT well_id, date, daily_oil_ton, count(*) AS d FROM well_targets
           GROUP BY well_id, date, daily_oil_ton),
r AS (SELECT well_id, CAST(timestamp AS DATE) AS date, count(*) AS nr,
             CAST(sum(pressure_out) AS DOUBLE) / NULLIF(count(pressure_out), 0) AS rp,
             CAST(sum(temperature) AS DOUBLE) / NULLIF(count(temperature), 0) AS rt,
             CAST(sum(pump_current * pressure_out) AS DOUBLE)
               / NULLIF(count(pump_current * pressure_out), 0) AS rpow
      FROM well_telemetry WHERE well_id IS NOT NULL AND timestamp IS NOT NULL
      GROUP BY well_id, CAST(timestamp AS DATE)),
p AS (SELECT well_id, date, count(*) AS np, CAST(max(pressure) AS DOUBLE) AS pp,
             CAST(max(temperature) AS DOUBLE) AS pt, CAST(max(energy_kwh) AS DOUBLE) AS pe
      FROM production WHERE well_id IS NOT NULL GROUP BY well_id, date)
SELECT t.well_id, t.date, t.daily_oil_ton,
       coalesce(r.rp, p.pp) AS avg_pressure,
       coalesce(r.rt, p.pt) AS avg_temperature,
       coalesce(r.rpow / 1000.0, p.pe / 24.0) AS power_kw,
       CAST(coalesce(r.nr, 0) * greatest(coalesce(p.np, 0), 1) * t.d AS BIGINT) AS pump_hours
FROM t LEFT JOIN r ON r.well_id = t.well_id AND r.date = t.date
       LEFT JOIN p ON p.well_id = t.well_id AND p.date = t.date
"""
