"""Delivery logistics: the enriched mart, delay analyses, cost statistics.

Text keys such as weather conditions and driver names are grouped exactly as
stored: case and white-space variants form their own groups. Deliveries may
reference drivers and vehicles that do not exist; left joins keep them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.exprs import guarded_corr, mean_of
from petrolake.functions.stats import attach, quantiles, value_counts


def cost_per_km_dec(cost: str = "cost_usd", km: str = "distance_km") -> Column:
    """cost / distance in exact decimal arithmetic rounded half away from zero to
    cents; NULL at zero distance. Kept decimal so later means sum exactly."""
    return F.when(F.col(km) != 0, F.round(F.col(cost) / F.col(km), 2))


def logistics_enriched(deliveries: DataFrame, drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every delivery with driver and vehicle details, cost per km and a delay flag."""
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), "experience_years")
    v = vehicles.select("vehicle_id", "plate_number")
    joined = deliveries.join(d, "driver_id", "left").join(v, "vehicle_id", "left")
    return joined.select(
        *deliveries.columns,
        "driver_name",
        "experience_years",
        "plate_number",
        cost_per_km_dec().cast("double").alias("cost_per_km"),
        F.when(F.coalesce(F.col("delay_hours") > 0, F.lit(False)), 1).otherwise(0).alias("is_delayed"),
    )


def delay_by_weather(deliveries: DataFrame) -> DataFrame:
    """Mean delay per weather condition, worst first (NULL means last)."""
    return (
        deliveries.filter(F.col("weather_conditions").isNotNull())
        .groupBy("weather_conditions")
        .agg(mean_of("delay_hours").alias("avg_delay"))
        .orderBy(F.desc_nulls_last("avg_delay"), F.asc("weather_conditions"))
    )


def _with_driver_name(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Deliveries of named drivers; namesakes later merge into one group.

    An inner join is the left join followed by dropping NULL names.
    """
    names = drivers.select("driver_id", F.col("name").alias("driver_name")).filter(
        F.col("driver_name").isNotNull()
    )
    return deliveries.join(names, "driver_id", "inner")


def delay_by_driver(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Mean delay per driver name, worst first."""
    return (
        _with_driver_name(deliveries, drivers)
        .groupBy("driver_name")
        .agg(mean_of("delay_hours").alias("avg_delay"))
        .orderBy(F.desc_nulls_last("avg_delay"), F.asc("driver_name"))
    )


def driver_kpi(deliveries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver name: deliveries, mean delay, mean (rounded) cost per km."""
    rows = _with_driver_name(deliveries, drivers).withColumn("cpk", cost_per_km_dec())
    return rows.groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        mean_of("delay_hours").alias("avg_delay"),
        mean_of("cpk").alias("avg_cost_km"),
    )


def distance_delay_correlation(deliveries: DataFrame) -> DataFrame:
    """Pearson correlation of distance and delay over complete pairs."""
    x = F.col("distance_km").cast("double")
    y = F.col("delay_hours").cast("double")
    return deliveries.agg(
        F.regr_count(y, x).cast("long").alias("n_pairs"),
        guarded_corr(x, y).alias("corr"),
    )


def cost_per_km_summary(deliveries: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of cost per km."""
    cpk = deliveries.select(cost_per_km_dec().alias("cpk")).filter(F.col("cpk").isNotNull())
    x = F.col("cpk").cast("double")
    quartiles = quantiles(value_counts(cpk, {"x": x}), ["x"], [0.25, 0.5, 0.75]).select(
        *[F.col("x")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
    )
    summary = cpk.agg(
        F.count(F.lit(1)).alias("n"),
        mean_of("cpk").alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    return attach(summary, quartiles).select("n", "mean", "std", "min", "q25", "q50", "q75", "max")


def delay_boxplot(deliveries: DataFrame, k: float = 1.5) -> DataFrame:
    """Box-plot statistics of delay per weather condition.

    Quartiles, whiskers and outliers all come from the distinct delays of each
    condition and their counts, so the deliveries are read and grouped once.
    """
    rows = deliveries.filter(F.col("weather_conditions").isNotNull())
    group = ["weather_conditions"]
    delays = value_counts(rows, {"x": F.col("delay_hours")}, group)
    quartiles = quantiles(delays, ["x"], [0.25, 0.5, 0.75], group).select(
        *group, *[F.col("x")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    )
    reach = F.lit(k) * (F.col("q3") - F.col("q1"))
    x, low, high = F.col("value"), F.col("q1") - reach, F.col("q3") + reach
    return delays.join(quartiles, group).groupBy(*group, "q1", "median", "q3").agg(
        F.sum("times").alias("n"),
        F.min(F.when(x >= low, x)).alias("whisker_low"),
        F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((x < low) | (x > high), F.col("times"))), F.lit(0)).alias("n_outliers"),
    ).select(*group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def best_routes(deliveries: DataFrame, k: int = 5) -> DataFrame:
    """The k on-time deliveries with the lowest cost per km (single trips)."""
    on_time = deliveries.filter(F.col("delay_hours") == 0).select(
        "delivery_id",
        "source",
        "destination",
        cost_per_km_dec().cast("double").alias("cost_per_km"),
        "distance_km",
    )
    order = [F.asc_nulls_last("cost_per_km"), F.asc("delivery_id")]
    top = on_time.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *on_time.columns
    )


def delivery_cost_by_route(deliveries: DataFrame) -> DataFrame:
    """Per (source, destination) route as stored: trips, total volume, mean
    cost per km (of the rounded per-trip values) and the share of trips with
    exactly zero delay. Destinations are skewed; partial aggregation keeps a
    busy route to one row per partition before the shuffle."""
    rows = deliveries.filter(F.col("source").isNotNull() & F.col("destination").isNotNull())
    return rows.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("volume_ton").alias("total_volume_ton"),
        mean_of(cost_per_km_dec()).alias("avg_cost_per_km"),
        (F.count(F.when(F.col("delay_hours") == 0, 1)) / F.count(F.lit(1))).alias("on_time_share"),
    )


def cost_distance_points(deliveries: DataFrame) -> DataFrame:
    """Distance, cost and delay per delivery as stored."""
    return deliveries.select("delivery_id", "distance_km", "cost_usd", "delay_hours")


def approx_delay_quartiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay quartiles per weather condition.

    A mergeable quantile sketch per group keeps memory fixed however many
    rows a group holds; rank error is at most n / accuracy.
    """
    rows = deliveries.select(
        "weather_conditions", F.col("delay_hours").cast("double").alias("x")
    ).filter(F.col("weather_conditions").isNotNull() & F.col("x").isNotNull())
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("weather_conditions").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "weather_conditions",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


# Equivalent SQL (DuckDB dialect). Cost per km is computed in integer cents:
# round half away from zero of cost/distance at 2 places.
_CPK = """CASE WHEN d.distance_km IS NULL OR d.cost_usd IS NULL OR d.distance_km = 0 THEN NULL ELSE
  sign(CAST(round(d.cost_usd * 100) AS BIGINT)) * sign(CAST(round(d.distance_km * 100) AS BIGINT))
  * ((abs(CAST(round(d.cost_usd * 100) AS BIGINT)) * 200 + abs(CAST(round(d.distance_km * 100) AS BIGINT)))
     // (2 * abs(CAST(round(d.distance_km * 100) AS BIGINT)))) END"""

LOGISTICS_ENRICHED_SQL = f"""
SELECT d.*, dr.name AS driver_name, dr.experience_years, v.plate_number,
       ({_CPK}) / 100.0 AS cost_per_km,
       CAST(CASE WHEN d.delay_hours > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_delayed
FROM deliveries d
LEFT JOIN drivers dr ON dr.driver_id = d.driver_id
LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
"""

DELAY_BY_WEATHER_SQL = """
SELECT weather_conditions,
       CAST(sum(delay_hours) AS DOUBLE) / NULLIF(count(delay_hours), 0) AS avg_delay
FROM deliveries WHERE weather_conditions IS NOT NULL
GROUP BY weather_conditions ORDER BY avg_delay DESC NULLS LAST, weather_conditions
"""

DELAY_BY_DRIVER_SQL = """
SELECT dr.name AS driver_name,
       CAST(sum(d.delay_hours) AS DOUBLE) / NULLIF(count(d.delay_hours), 0) AS avg_delay
FROM deliveries d JOIN drivers dr ON dr.driver_id = d.driver_id
WHERE dr.name IS NOT NULL
GROUP BY dr.name ORDER BY avg_delay DESC NULLS LAST, driver_name
"""

DRIVER_KPI_SQL = f"""
SELECT dr.name AS driver_name, count(*) AS deliveries,
       CAST(sum(d.delay_hours) AS DOUBLE) / NULLIF(count(d.delay_hours), 0) AS avg_delay,
       (CAST(sum({_CPK}) AS DOUBLE) / 100.0) / NULLIF(count({_CPK}), 0) AS avg_cost_km
FROM deliveries d JOIN drivers dr ON dr.driver_id = d.driver_id
WHERE dr.name IS NOT NULL GROUP BY dr.name
"""

DISTANCE_DELAY_CORRELATION_SQL = """
WITH r AS (SELECT CAST(distance_km AS DOUBLE) AS x, CAST(delay_hours AS DOUBLE) AS y FROM deliveries)
SELECT CAST(regr_count(y, x) AS BIGINT) AS n_pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM r
"""

COST_PER_KM_SUMMARY_SQL = f"""
WITH c AS (SELECT ({_CPK}) AS k FROM deliveries d), v AS (SELECT k, k / 100.0 AS x FROM c WHERE k IS NOT NULL)
SELECT count(*) AS n, (CAST(sum(k) AS DOUBLE) / 100.0) / NULLIF(count(k), 0) AS mean,
       stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM v
"""

DELAY_BOXPLOT_SQL = """
WITH r AS (SELECT weather_conditions AS w, CAST(delay_hours AS DOUBLE) AS x FROM deliveries
           WHERE weather_conditions IS NOT NULL AND delay_hours IS NOT NULL),
q AS (SELECT w, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM r GROUP BY w),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.w AS weather_conditions, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN r.x >= f.lo THEN r.x END) AS whisker_low,
       max(CASE WHEN r.x <= f.hi THEN r.x END) AS whisker_high,
       count(CASE WHEN r.x < f.lo OR r.x > f.hi THEN 1 END) AS n_outliers
FROM f JOIN r ON r.w = f.w
GROUP BY f.w, f.n, f.q1, f.median, f.q3
"""

BEST_ROUTES_SQL = f"""
WITH c AS (SELECT d.delivery_id, d.source, d.destination, ({_CPK}) / 100.0 AS cost_per_km, d.distance_km
           FROM deliveries d WHERE d.delay_hours = 0)
SELECT CAST(row_number() OVER (ORDER BY cost_per_km ASC NULLS LAST, delivery_id) AS INTEGER) AS rank, *
FROM c ORDER BY cost_per_km ASC NULLS LAST, delivery_id LIMIT 5
"""

DELIVERY_COST_BY_ROUTE_SQL = f"""
SELECT d.source, d.destination, count(*) AS trips,
       CAST(sum(d.volume_ton) AS DECIMAL(20,2)) AS total_volume_ton,
       (CAST(sum({_CPK}) AS DOUBLE) / 100.0) / NULLIF(count({_CPK}), 0) AS avg_cost_per_km,
       CAST(count(*) FILTER (WHERE d.delay_hours = 0) AS DOUBLE) / count(*) AS on_time_share
FROM deliveries d WHERE d.source IS NOT NULL AND d.destination IS NOT NULL
GROUP BY d.source, d.destination
"""

COST_DISTANCE_POINTS_SQL = """
SELECT delivery_id, distance_km, cost_usd, delay_hours FROM deliveries
"""
