"""Production cleaning for the lake and for analysis.

Two cleanings exist and differ on purpose:

* ``clean_production`` (the lake export): medians of *active* rows fill NULL
  temperature and pressure in *all* rows (0 without any); active oil values
  outside the 1.5-IQR fences are *replaced* by the active median. Row count
  is unchanged.
* ``trim_production`` (analysis): medians of *all* joined rows fill NULLs in
  *active* rows only; active rows outside the fences are *removed*.

Each needs a handful of whole-table statistics. They come from one aggregate
(partial per partition, one small merge) attached to the rows as a scalar
subquery, so there is exactly one extra scan and no join or shuffle of the
rows themselves. Exact medians and quartiles are taken from a table of distinct
values with counts; the measures are two-decimal numbers, so it is bounded by
the value domain, not the row count. ``approx_oil_fences`` is the fixed-memory
alternative for unbounded domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions.exprs import active_rows, clipped_downtime_ratio, is_active, mean_of, to_number
from petrolake.functions.stats import attach, quantiles, value_counts

MEASURES = ("oil_ton", "gas_m3", "water_m3", "energy_kwh", "downtime_hours", "temperature", "pressure")


QUARTILES = (0.25, 0.5, 0.75)


def coerce_measures(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Cast measures to double; unparsable values and NaN become NULL.

    Columns that are absent are skipped.
    """
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: to_number(c) for c in present})


def clean_production(production: DataFrame, k: float = 1.5) -> DataFrame:
    """Clean production for the lake (see module docstring)."""
    df = coerce_measures(production)
    active = is_active("oil_ton")
    active_values = {c: F.when(active, F.col(c)) for c in ("temperature", "pressure", "oil_ton")}
    stats = quantiles(value_counts(df, active_values), list(active_values), QUARTILES).select(
        F.coalesce(F.col("temperature")[1], F.lit(0.0)).alias("_med_t"),
        F.coalesce(F.col("pressure")[1], F.lit(0.0)).alias("_med_p"),
        F.col("oil_ton")[0].alias("_q1"),
        F.col("oil_ton")[1].alias("_med_oil"),
        F.col("oil_ton")[2].alias("_q3"),
    )
    rows = attach(df, stats)
    iqr = F.col("_q3") - F.col("_q1")
    outlier = active & (
        (F.col("oil_ton") < F.col("_q1") - F.lit(k) * iqr)
        | (F.col("oil_ton") > F.col("_q3") + F.lit(k) * iqr)
    )
    temperature = F.coalesce(F.col("temperature"), F.col("_med_t"))
    pressure = F.coalesce(F.col("pressure"), F.col("_med_p"))
    return rows.select(
        "prod_id",
        "well_id",
        "date",
        F.when(F.coalesce(outlier, F.lit(False)), F.col("_med_oil"))
        .otherwise(F.col("oil_ton"))
        .alias("oil_ton"),
        "gas_m3",
        "water_m3",
        "energy_kwh",
        "downtime_hours",
        temperature.alias("temperature"),
        pressure.alias("pressure"),
        clipped_downtime_ratio("downtime_hours").alias("downtime_ratio"),
        pressure.alias("avg_pressure"),
        temperature.alias("avg_temperature"),
    )


def daily_production(clean: DataFrame) -> DataFrame:
    """Daily field totals and means over all cleaned rows, idle days included."""
    return (
        clean.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("oil_ton"), F.lit(0.0)).alias("total_oil_ton"),
            F.coalesce(F.sum("gas_m3"), F.lit(0.0)).alias("total_gas_m3"),
            F.avg("pressure").alias("avg_pressure"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("downtime_ratio").alias("avg_downtime_ratio"),
        )
    )


def trim_production(production: DataFrame, wells: DataFrame, k: float = 1.5) -> DataFrame:
    """Analysis cleaning: fill active rows from all-row medians, drop oil outliers."""
    joined = production.join(wells.select("well_id", "name"), "well_id", "inner")
    active = is_active("oil_ton")
    oil = F.col("oil_ton").cast("double")
    values = {"temperature": F.col("temperature"), "pressure": F.col("pressure"), "oil_ton": F.when(active, oil)}
    stats = quantiles(value_counts(joined, values), list(values), QUARTILES).select(
        F.col("temperature")[1].alias("_med_t"),
        F.col("pressure")[1].alias("_med_p"),
        F.col("oil_ton")[0].alias("_q1"),
        F.col("oil_ton")[2].alias("_q3"),
    )
    rows = attach(joined, stats)
    iqr = F.col("_q3") - F.col("_q1")
    outlier = active & ((oil < F.col("_q1") - F.lit(k) * iqr) | (oil > F.col("_q3") + F.lit(k) * iqr))
    kept = rows.filter(~F.coalesce(outlier, F.lit(False)))

    def fill(c: str):
        x = F.col(c).cast("double")
        return F.when(active, F.coalesce(x, F.col(f"_med_{c[0]}"))).otherwise(x)

    return kept.select(
        "prod_id",
        "well_id",
        "name",
        "date",
        "oil_ton",
        "gas_m3",
        "water_m3",
        "energy_kwh",
        "downtime_hours",
        fill("temperature").alias("temperature"),
        fill("pressure").alias("pressure"),
        clipped_downtime_ratio("downtime_hours").alias("downtime_ratio"),
        fill("pressure").alias("avg_pressure"),
        fill("temperature").alias("avg_temperature"),
    )


def daily_production_trimmed(trimmed: DataFrame) -> DataFrame:
    """Daily totals and means over trimmed rows, active and idle alike."""
    return (
        trimmed.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("oil_ton").cast("double"), F.lit(0.0)).alias("total_oil"),
            F.avg("pressure").alias("avg_pressure"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("downtime_ratio").alias("downtime_coef"),
        )
    )


def first_days(daily: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest dates of a daily summary, ascending."""
    return daily.orderBy(F.asc("date")).limit(n)


def well_kpi_trimmed(trimmed: DataFrame) -> DataFrame:
    """Per-well mean oil and downtime percent over trimmed active rows."""
    return (
        trimmed.filter(active_rows("oil_ton"))
        .groupBy("well_id", "name")
        .agg(
            mean_of("oil_ton").alias("avg_oil"),
            (F.avg("downtime_ratio") * F.lit(100.0)).alias("downtime_pct"),
        )
    )


def active_medians(production: DataFrame) -> DataFrame:
    """Exact medians of temperature and pressure on active days."""
    rows = production.filter(active_rows("oil_ton"))
    values = {c: F.col(c) for c in ("temperature", "pressure")}
    medians = quantiles(value_counts(rows, values), list(values), [0.5]).select(
        F.col("temperature")[0].alias("median_temperature"), F.col("pressure")[0].alias("median_pressure")
    )
    return attach(rows.agg(F.count(F.lit(1)).alias("n_active")), medians)


def oil_iqr_fences(production: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact quartiles, median and 1.5-IQR fences of active oil, with outlier count."""
    rows = production.filter(active_rows("oil_ton")).select(F.col("oil_ton").cast("double").alias("x"))
    quartiles = quantiles(value_counts(rows, {"x": F.col("x")}), ["x"], QUARTILES).select(
        F.col("x")[0].alias("q1"), F.col("x")[2].alias("q3"), F.col("x")[1].alias("median")
    )
    stats = attach(rows.agg(F.count(F.lit(1)).alias("n_active")), quartiles)
    return _with_fences_and_outliers(rows, stats, k).select(
        "q1", "q3", "median", "low", "high", "n_active", "n_outliers"
    )


def approx_oil_fences(production: DataFrame, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (fixed-memory sketch) with exact counts for their fences."""
    rows = production.filter(active_rows("oil_ton")).select(F.col("oil_ton").cast("double").alias("x"))
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    stats = rows.agg(q.alias("q"), F.count(F.lit(1)).alias("n_active")).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "n_active"
    )
    return _with_fences_and_outliers(rows, stats, k).select(
        "q1", "median", "q3", "low", "high", "n_active", "n_outliers"
    )


def _with_fences_and_outliers(rows: DataFrame, stats: DataFrame, k: float) -> DataFrame:
    """Add fences to a one-row quartile frame and count the rows outside them."""
    iqr = F.col("q3") - F.col("q1")
    fenced = stats.withColumns(
        {"low": F.col("q1") - F.lit(k) * iqr, "high": F.col("q3") + F.lit(k) * iqr}
    )
    outliers = attach(rows, fenced.select("low", "high")).agg(
        F.count(F.when((F.col("x") < F.col("low")) | (F.col("x") > F.col("high")), 1)).alias(
            "n_outliers"
        )
    )
    return attach(fenced, outliers)


# Equivalent SQL (DuckDB dialect).

def clean_production_sql(source: str = "production") -> str:
    """The lake cleaning over any relation with the production columns."""
    return CLEAN_PRODUCTION_TEMPLATE.replace("{source}", source)


CLEAN_PRODUCTION_TEMPLATE = """
WITH p AS (
  SELECT prod_id, well_id, date, CAST(oil_ton AS DOUBLE) AS oil_ton, CAST(gas_m3 AS DOUBLE) AS gas_m3,
         CAST(water_m3 AS DOUBLE) AS water_m3, CAST(energy_kwh AS DOUBLE) AS energy_kwh,
         CAST(downtime_hours AS DOUBLE) AS downtime_hours, CAST(temperature AS DOUBLE) AS temperature,
         CAST(pressure AS DOUBLE) AS pressure, coalesce(oil_ton > 0, false) AS active
  FROM {source}
), s AS (
  SELECT coalesce(median(temperature) FILTER (WHERE active), 0.0) AS med_t,
         coalesce(median(pressure) FILTER (WHERE active), 0.0) AS med_p,
         quantile_cont(oil_ton, 0.25) FILTER (WHERE active) AS q1,
         quantile_cont(oil_ton, 0.75) FILTER (WHERE active) AS q3,
         median(oil_ton) FILTER (WHERE active) AS med_oil
  FROM p
)
SELECT prod_id, well_id, date,
       CASE WHEN active AND (oil_ton < q1 - 1.5 * (q3 - q1) OR oil_ton > q3 + 1.5 * (q3 - q1))
            THEN med_oil ELSE oil_ton END AS oil_ton,
       gas_m3, water_m3, energy_kwh, downtime_hours,
       coalesce(temperature, med_t) AS temperature, coalesce(pressure, med_p) AS pressure,
       least(greatest(coalesce(downtime_hours, 0.0) / 24.0, 0.0), 1.0) AS downtime_ratio,
       coalesce(pressure, med_p) AS avg_pressure, coalesce(temperature, med_t) AS avg_temperature
FROM p, s
"""

CLEAN_PRODUCTION_SQL = clean_production_sql()

DAILY_PRODUCTION_SQL = f"""
SELECT date, coalesce(sum(oil_ton), 0.0) AS total_oil_ton, coalesce(sum(gas_m3), 0.0) AS total_gas_m3,
       avg(pressure) AS avg_pressure, avg(temperature) AS avg_temperature,
       avg(downtime_ratio) AS avg_downtime_ratio
FROM ({CLEAN_PRODUCTION_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

TRIM_PRODUCTION_SQL = """
WITH j AS (
  SELECT p.*, w.name, coalesce(p.oil_ton > 0, false) AS active
  FROM production p JOIN wells w ON w.well_id = p.well_id
), s AS (
  SELECT median(CAST(temperature AS DOUBLE)) AS med_t, median(CAST(pressure AS DOUBLE)) AS med_p,
         quantile_cont(CAST(oil_ton AS DOUBLE), 0.25) FILTER (WHERE active) AS q1,
         quantile_cont(CAST(oil_ton AS DOUBLE), 0.75) FILTER (WHERE active) AS q3
  FROM j
), k AS (
  SELECT j.*, s.med_t, s.med_p FROM j, s
  WHERE NOT coalesce(active AND (CAST(oil_ton AS DOUBLE) < q1 - 1.5 * (q3 - q1)
                                 OR CAST(oil_ton AS DOUBLE) > q3 + 1.5 * (q3 - q1)), false)
)
SELECT prod_id, well_id, name, date, oil_ton, gas_m3, water_m3, energy_kwh, downtime_hours,
       CASE WHEN active THEN coalesce(CAST(temperature AS DOUBLE), med_t) ELSE CAST(temperature AS DOUBLE) END
         AS temperature,
       CASE WHEN active THEN coalesce(CAST(pressure AS DOUBLE), med_p) ELSE CAST(pressure AS DOUBLE) END
         AS pressure,
       least(greatest(coalesce(CAST(downtime_hours AS DOUBLE), 0.0) / 24.0, 0.0), 1.0) AS downtime_ratio,
       CASE WHEN active THEN coalesce(CAST(pressure AS DOUBLE), med_p) ELSE CAST(pressure AS DOUBLE) END
         AS avg_pressure,
       CASE WHEN active THEN coalesce(CAST(temperature AS DOUBLE), med_t) ELSE CAST(temperature AS DOUBLE) END
         AS avg_temperature
FROM k
"""

DAILY_PRODUCTION_TRIMMED_SQL = f"""
SELECT date, coalesce(CAST(sum(oil_ton) AS DOUBLE), 0.0) AS total_oil, avg(pressure) AS avg_pressure,
       avg(temperature) AS avg_temperature, avg(downtime_ratio) AS downtime_coef
FROM ({TRIM_PRODUCTION_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

FIRST_TRIMMED_DAYS_SQL = f"""
SELECT * FROM ({DAILY_PRODUCTION_TRIMMED_SQL}) ORDER BY date LIMIT 5
"""

WELL_KPI_TRIMMED_SQL = f"""
SELECT well_id, name, CAST(sum(oil_ton) AS DOUBLE) / NULLIF(count(oil_ton), 0) AS avg_oil,
       avg(downtime_ratio) * 100.0 AS downtime_pct
FROM ({TRIM_PRODUCTION_SQL}) WHERE oil_ton > 0 GROUP BY well_id, name
"""

ACTIVE_MEDIANS_SQL = """
SELECT count(*) AS n_active, median(CAST(temperature AS DOUBLE)) AS median_temperature,
       median(CAST(pressure AS DOUBLE)) AS median_pressure
FROM production WHERE oil_ton > 0
"""

OIL_IQR_FENCES_SQL = """
WITH r AS (SELECT CAST(oil_ton AS DOUBLE) AS x FROM production WHERE oil_ton > 0),
s AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.5) AS median,
             count(*) AS n_active FROM r),
f AS (SELECT q1, q3, median, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high, n_active FROM s)
SELECT f.*, (SELECT count(*) FROM r WHERE r.x < f.low OR r.x > f.high) AS n_outliers FROM f
"""
