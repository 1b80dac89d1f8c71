"""Pump reliability: sensor standardisation, anomaly flags, risk, pre-failure profiles.

Statistics are fleet-wide (over all pumps), computed as one-row aggregates
whose values are used as constants in the row expressions. Per-pump results group by
``pump_id`` with partial aggregation before the shuffle, so a pump that
holds a large share of the readings only sends one partial row per input
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.functions.exprs import day_number, mean_of, round_half_even, varies
from petrolake.functions.stats import attach, exact_quantile, spread_quantiles, value_counts
from petrolake.operators.iforest import fit_forest, score_column
from petrolake.session import materialize, spread
from petrolake.schemas import SENSOR_FEATURES

FEATURES = list(SENSOR_FEATURES)


def sensor_stats(sensors: DataFrame, features: list[str] = FEATURES) -> dict[str, float | None]:
    """Fleet statistics per feature, as plain numbers.

    ``_m_<f>``: exact median of the non-NULL values (0 when none), used to
    fill NULLs; ``_mu_<f>``, ``_sp_<f>``, ``_ss_<f>``: mean, population and
    sample standard deviation of the filled column; ``_n``: the row count.
    Two one-row aggregates (the medians, then the moments of the filled
    values) whose single row is brought back once, so later stages use the
    numbers as constants instead of re-running the aggregates.
    """
    counts = materialize(value_counts(sensors, {f: F.col(f) for f in features}), "sensor-values")
    found = spread_quantiles(counts, features, 0.5)
    medians = {f"_m_{f}": 0.0 if found[f] is None else found[f] for f in features}
    moments = sensors.agg(
        F.count(F.lit(1)).alias("_n"),
        *[
            agg
            for f in features
            for agg in (
                F.avg(_fill(f, medians)).alias(f"_mu_{f}"),
                F.when(varies(_fill(f, medians)), F.stddev_pop(_fill(f, medians))).otherwise(0.0).alias(f"_sp_{f}"),
                F.when(varies(_fill(f, medians)), F.stddev_samp(_fill(f, medians))).otherwise(0.0).alias(f"_ss_{f}"),
            )
        ],
    ).first().asDict()
    return {**medians, **moments}


def _fill(f: str, stats: dict) -> Column:
    return F.coalesce(F.col(f).cast("double"), F.lit(stats[f"_m_{f}"]).cast("double"))


def filled(f: str, stats: dict) -> Column:
    """Feature value with NULL replaced by the fleet median."""
    return _fill(f, stats)


def standard_score(f: str, stats: dict) -> Column:
    """(x - mean) / population std of the filled feature; 0 when the std is 0."""
    sd, mu = stats[f"_sp_{f}"], stats[f"_mu_{f}"]
    if sd is None or not sd > 0:
        return F.lit(0.0)
    return (filled(f, stats) - F.lit(mu)) / F.lit(sd)


def zscore_flag(features: list[str], threshold: float, stats: dict) -> Column:
    """1 when some filled feature lies strictly more than ``threshold`` sample
    deviations from its mean; a zero or undefined deviation never flags."""
    hit = F.lit(False)
    for f in features:
        sd, mu = stats[f"_ss_{f}"], stats[f"_mu_{f}"]
        if sd is None or not sd > 0:
            continue
        hit = hit | F.coalesce(F.abs(filled(f, stats) - F.lit(mu)) / F.lit(sd) > F.lit(threshold), F.lit(False))
    return F.when(hit, 1).otherwise(0).cast("int")


def standardized_sensors(sensors: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """record_id and z_<feature> for every reading."""
    stats = sensor_stats(sensors, features)
    return sensors.select("record_id", *[standard_score(f, stats).alias(f"z_{f}") for f in features])


def sensor_zscore_flags(
    sensors: DataFrame, features: list[str] = FEATURES, threshold: float = 2.5
) -> DataFrame:
    """record_id, zscore_anomaly over median-filled features, fleet-wide sample std."""
    stats = sensor_stats(sensors, features)
    return sensors.select("record_id", zscore_flag(features, threshold, stats).alias("zscore_anomaly"))


def scored_readings(
    sensors: DataFrame,
    features: list[str] = FEATURES,
    threshold: float = 2.5,
    contamination: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Every reading as stored with zscore_anomaly, iso_anomaly and is_anomaly.

    The z-score flag and the isolation score are computed in one projection
    over the readings and written once to the shared checkpoint folder; the
    exact score cut-off is then found on that table and applied to it. No
    join of the readings with themselves is needed.
    """
    stats = sensor_stats(sensors, features)
    z_cols = [standard_score(f, stats) for f in features]
    forest, psi = fit_forest(
        sensors.select("record_id", *[z.alias(f"z_{f}") for z, f in zip(z_cols, features)]),
        [f"z_{f}" for f in features],
        seed=seed,
        n_rows=stats["_n"],
    )
    spark = sensors.sparkSession
    scored = materialize(
        spread(sensors).select(
            *sensors.columns,
            zscore_flag(features, threshold, stats).alias("zscore_anomaly"),
            score_column(forest, psi, z_cols, spark).alias("_score"),
        ),
        "pump-scores",
    )
    cut = exact_quantile(scored, "_score", 1.0 - contamination, n=stats["_n"])
    iso = F.when(F.col("_score") > F.lit(cut), 1).otherwise(0).cast("int")
    return scored.select(
        *sensors.columns,
        "zscore_anomaly",
        iso.alias("iso_anomaly"),
        F.greatest(F.col("zscore_anomaly"), iso).cast("int").alias("is_anomaly"),
    )


def pump_risk(flags: DataFrame) -> DataFrame:
    """Per-pump risk from anomaly rate, peak vibration and mean temperature.

    risk = 0.5 rate + 0.3 vib / (max vib + 1e-6) + 0.2 temp / (max temp + 1e-6),
    rounded to 4 places with ties to even; the maxima are across pumps.
    """
    per_pump = (
        flags.filter(F.col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(
            F.avg("is_anomaly").alias("anomaly_rate"),
            F.max("vibration").cast("double").alias("max_vibration"),
            mean_of("temperature").alias("avg_temperature"),
        )
    )
    fleet = per_pump.agg(
        F.max("max_vibration").alias("_mv"), F.max("avg_temperature").alias("_mt")
    )
    score = (
        F.lit(0.5) * F.col("anomaly_rate")
        + F.lit(0.3) * (F.col("max_vibration") / (F.col("_mv") + F.lit(1e-6)))
        + F.lit(0.2) * (F.col("avg_temperature") / (F.col("_mt") + F.lit(1e-6)))
    )
    return attach(per_pump, fleet).select(
        "pump_id",
        "anomaly_rate",
        "max_vibration",
        "avg_temperature",
        round_half_even(score, 4).alias("risk_score"),
    )


def pump_risk_simple(flags: DataFrame) -> DataFrame:
    """risk = 0.6 rate + 0.4 vib / max vib, rounded to 3 places (ties to even)."""
    per_pump = (
        flags.filter(F.col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(
            F.avg("is_anomaly").alias("anomaly_rate"),
            F.max("vibration").cast("double").alias("max_vibration"),
        )
    )
    fleet = per_pump.agg(F.max("max_vibration").alias("_mv"))
    score = F.lit(0.6) * F.col("anomaly_rate") + F.lit(0.4) * F.try_divide(
        F.col("max_vibration"), F.when(F.col("_mv") != 0, F.col("_mv"))
    )
    return (
        attach(per_pump, fleet)
        .select("pump_id", "anomaly_rate", "max_vibration", round_half_even(score, 3).alias("risk_score"))
        .orderBy(F.desc_nulls_last("risk_score"), F.asc("pump_id"))
    )


def attach_risk(flags: DataFrame, risk: DataFrame) -> DataFrame:
    """Each reading with its pump's risk score (NULL without a pump)."""
    return flags.join(risk.select("pump_id", "risk_score"), "pump_id", "left").select(
        *flags.columns, "risk_score"
    )


def pre_failure_windows(
    failures: DataFrame,
    sensors: DataFrame,
    hours: int = 24,
    measures: Sequence[str] = ("vibration", "temperature"),
) -> DataFrame:
    """Interval join: each failure with the same pump's readings in
    [failure_date - hours, failure_date), reduced to ``measures``.

    Joining on pump_id alone would pair every failure with every reading of
    its pump. Instead both sides get a day-bucket key: a reading carries the
    day of its timestamp, and each failure is expanded to the days its window
    touches. The equi-join on (pump_id, day) plus the exact bounds as a
    residual condition gives the same pairs, and a pump with many readings is
    split across its days.
    """
    days = max(1, -(-hours // 24))
    f = failures.filter(F.col("pump_id").isNotNull() & F.col("failure_date").isNotNull()).select(
        "failure_id",
        F.col("pump_id").alias("f_pump_id"),
        "failure_date",
        "failure_type",
        F.explode(
            F.sequence(
                day_number("failure_date") - F.lit(days), day_number("failure_date")
            )
        ).alias("f_day"),
    )
    s = sensors.filter(F.col("pump_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "pump_id", "timestamp", *measures, day_number("timestamp").alias("day")
    )
    window_start = F.col("failure_date") - F.expr(f"INTERVAL {int(hours)} HOURS")
    return f.join(
        s,
        (F.col("f_pump_id") == F.col("pump_id"))
        & (F.col("f_day") == F.col("day"))
        & (F.col("timestamp") >= window_start)
        & (F.col("timestamp") < F.col("failure_date")),
        "inner",
    ).drop("f_day", "day")


def pre_failure_profile(failures: DataFrame, sensors: DataFrame, hours: int = 24) -> DataFrame:
    """Per failure row with readings in its window: mean and max vibration,
    mean temperature. Failures recorded twice stay two rows."""
    return pre_failure_with_id(failures, sensors, hours).drop("failure_id")


def pre_failure_with_id(failures: DataFrame, sensors: DataFrame, hours: int = 24) -> DataFrame:
    pairs = pre_failure_windows(failures, sensors, hours)
    return pairs.groupBy("failure_id", "f_pump_id", "failure_date", "failure_type").agg(
        mean_of("vibration").alias("avg_vibration"),
        F.max("vibration").cast("double").alias("max_vibration"),
        mean_of("temperature").alias("avg_temperature"),
    ).select(
        "failure_id",
        F.col("f_pump_id").alias("pump_id"),
        "failure_date",
        "failure_type",
        "avg_vibration",
        "max_vibration",
        "avg_temperature",
    )


def anomalies_per_day(flags: DataFrame) -> DataFrame:
    """Anomalous readings and all readings per calendar day."""
    return (
        flags.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("anomalies"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def vibration_series(sensors: DataFrame) -> DataFrame:
    """Time-ordered vibration per pump (a distributed range-partitioned sort)."""
    return (
        sensors.filter(F.col("pump_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("pump_id", "timestamp", "vibration", "record_id")
        .orderBy("pump_id", "timestamp", "record_id")
    )


def monitored_pumps(sensors: DataFrame) -> DataFrame:
    return sensors.filter(F.col("pump_id").isNotNull()).select("pump_id").distinct()


def approx_sensor_medians(
    sensors: DataFrame, features: list[str] = FEATURES, accuracy: int = 10000
) -> DataFrame:
    """Per feature: exact non-NULL count and an approximate median (fixed memory)."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"n_{f}"), F.percentile_approx(x, 0.5, accuracy).alias(f"m_{f}")]
    stats = sensors.agg(*aggs)
    return stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"n_{f}").alias("n"),
                        F.col(f"m_{f}").alias("median"),
                    )
                    for f in features
                ]
            )
        ).alias("r")
    ).select("r.feature", F.col("r.n").cast("long").alias("n"), "r.median")


def approx_pumps_per_day(sensors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact readings and a HyperLogLog++ estimate of distinct pumps."""
    return (
        sensors.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("pump_id", rsd).cast("long").alias("pumps"),
        )
    )


# Equivalent SQL (DuckDB dialect).

_FILLED = """
WITH m AS (SELECT {meds} FROM pump_sensors),
f AS (SELECT s.record_id, s.pump_id, s.timestamp, {fills} FROM pump_sensors s, m)
"""


def _filled_sql() -> str:
    meds = ", ".join(
        f"coalesce(median(CAST({f} AS DOUBLE)), 0.0) AS m_{f}" for f in SENSOR_FEATURES
    )
    fills = ", ".join(
        f"coalesce(CAST(s.{f} AS DOUBLE), m.m_{f}) AS {f}" for f in SENSOR_FEATURES
    )
    return _FILLED.format(meds=meds, fills=fills)


STANDARDIZED_SENSORS_SQL = (
    _filled_sql()
    + ", st AS (SELECT "
    + ", ".join(f"avg({f}) AS mu_{f}, stddev_pop({f}) AS sd_{f}" for f in SENSOR_FEATURES)
    + " FROM f)\nSELECT record_id, "
    + ", ".join(
        f"CASE WHEN sd_{f} > 0 THEN ({f} - mu_{f}) / sd_{f} ELSE 0.0 END AS z_{f}"
        for f in SENSOR_FEATURES
    )
    + " FROM f, st"
)

SENSOR_ZSCORE_FLAGS_SQL = (
    _filled_sql()
    + ", st AS (SELECT "
    + ", ".join(f"avg({f}) AS mu_{f}, stddev_samp({f}) AS sd_{f}" for f in SENSOR_FEATURES)
    + " FROM f)\nSELECT record_id, CAST(CASE WHEN "
    + " OR ".join(
        f"coalesce(sd_{f} > 0 AND abs({f} - mu_{f}) / sd_{f} > 2.5, false)" for f in SENSOR_FEATURES
    )
    + " THEN 1 ELSE 0 END AS INTEGER) AS zscore_anomaly FROM f, st"
)

PRE_FAILURE_PROFILE_SQL = """
SELECT f.pump_id, f.failure_date, f.failure_type,
       CAST(sum(s.vibration) AS DOUBLE) / NULLIF(count(s.vibration), 0) AS avg_vibration,
       CAST(max(s.vibration) AS DOUBLE) AS max_vibration,
       CAST(sum(s.temperature) AS DOUBLE) / NULLIF(count(s.temperature), 0) AS avg_temperature
FROM pump_failures f JOIN pump_sensors s
  ON s.pump_id = f.pump_id AND s.timestamp >= f.failure_date - INTERVAL 24 HOURS
 AND s.timestamp < f.failure_date
GROUP BY f.failure_id, f.pump_id, f.failure_date, f.failure_type
"""

VIBRATION_SERIES_SQL = """
SELECT pump_id, timestamp, vibration, record_id FROM pump_sensors
WHERE pump_id IS NOT NULL AND timestamp IS NOT NULL ORDER BY pump_id, timestamp, record_id
"""

MONITORED_PUMPS_SQL = """
SELECT DISTINCT pump_id FROM pump_sensors WHERE pump_id IS NOT NULL
"""
