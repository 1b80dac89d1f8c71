"""Production marts and analyses: detail, KPIs, daily totals, views.

Inputs are the raw source tables (``production``, ``wells``,
``well_telemetry``, ``well_targets``). "Active" always means ``oil_ton > 0``;
zero, negative and NULL output are idle days.

Joins to ``wells`` are plain equi-joins: the planner broadcasts the dimension
when its measured size is under the broadcast threshold and falls back to a
shuffle join beyond it, and AQE re-plans from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.exprs import (
    active_rows,
    equal_width_bin,
    guarded_corr,
    varies,
    mean_of,
)
from petrolake.functions.stats import attach

DAILY_OIL_VIEW = "v_daily_production"
WELL_KPI_VIEW = "v_well_kpi"


def _active_joined(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Active production rows inner-joined to their well (unknown wells drop)."""
    w = wells.select("well_id", F.col("name").alias("well_name"), "status")
    return production.filter(active_rows("oil_ton")).join(w, "well_id", "inner")


def production_detail(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Active production rows with well name, status and a 4-place downtime ratio.

    downtime_ratio = downtime_hours / 24 in exact decimal arithmetic, rounded
    half away from zero, not clipped; NULL stays NULL.
    """
    return _active_joined(production, wells).select(
        "date",
        "well_id",
        "well_name",
        "status",
        "oil_ton",
        "downtime_hours",
        "temperature",
        "pressure",
        "energy_kwh",
        F.round(F.col("downtime_hours") / F.lit(24), 4).alias("downtime_ratio_dec"),
    )


def detail_output(detail: DataFrame) -> DataFrame:
    """The production detail mart with the ratio as a double."""
    return detail.withColumn("downtime_ratio", F.col("downtime_ratio_dec").cast("double")).drop(
        "downtime_ratio_dec"
    )


def well_kpi(detail: DataFrame) -> DataFrame:
    """Per-well KPIs over active days (the production KPI mart).

    avg_downtime_pct is the mean 4-place ratio (a ratio despite its name);
    downtime_pct rounds 100x that ratio to 2 places with ties to even.
    """
    kpi = detail.groupBy("well_id", "well_name").agg(
        mean_of("oil_ton").alias("avg_oil_ton"),
        F.sum("oil_ton").cast("double").alias("total_oil_ton"),
        mean_of("downtime_ratio_dec").alias("avg_downtime_pct"),
        mean_of("pressure").alias("avg_pressure"),
        mean_of("temperature").alias("avg_temperature"),
    )
    return kpi.withColumn(
        "downtime_pct", F.rint(F.col("avg_downtime_pct") * F.lit(10000.0)) / F.lit(100.0)
    )


def daily_oil(detail: DataFrame) -> DataFrame:
    """Daily total oil over active rows of known wells (the daily mart)."""
    return detail.groupBy("date").agg(F.sum("oil_ton").alias("total_oil_ton"))


def daily_oil_view(production: DataFrame) -> DataFrame:
    """Daily total oil over active rows, read from production alone.

    No join: rows with a NULL or unknown well_id still count.
    """
    return (
        production.filter(active_rows("oil_ton"))
        .groupBy("date")
        .agg(F.sum("oil_ton").alias("total_oil_ton"))
    )


def well_kpi_view(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Per-well KPIs over active days with an unrounded downtime percent."""
    rows = _active_joined(production, wells)
    return rows.groupBy("well_id", "well_name").agg(
        mean_of("oil_ton").alias("avg_oil_ton"),
        (
            F.try_divide(
                F.sum("downtime_hours").cast("double"),
                F.lit(24.0) * F.count("downtime_hours").cast("double"),
            )
            * F.lit(100.0)
        ).alias("downtime_pct"),
        mean_of("pressure").alias("avg_pressure"),
        mean_of("temperature").alias("avg_temperature"),
    )


def register_views(production: DataFrame, wells: DataFrame) -> tuple[str, str]:
    """Expose the daily-oil and well-KPI views to SQL clients of the session."""
    daily_oil_view(production).createOrReplaceTempView(DAILY_OIL_VIEW)
    well_kpi_view(production, wells).createOrReplaceTempView(WELL_KPI_VIEW)
    return DAILY_OIL_VIEW, WELL_KPI_VIEW


def well_kpi_brief(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Per-well mean oil and rounded downtime percent over active days."""
    rows = _active_joined(production, wells).withColumnRenamed("well_name", "name")
    r = F.try_divide(
        F.sum("downtime_hours").cast("double"),
        F.lit(24.0) * F.count("downtime_hours").cast("double"),
    )
    return rows.groupBy("well_id", "name").agg(
        mean_of("oil_ton").alias("avg_oil_ton"),
        (F.rint(r * F.lit(10000.0)) / F.lit(100.0)).alias("downtime_pct"),
    )


def top_k(df: DataFrame, order_col: str, k: int, ascending: bool, tie_col: str) -> DataFrame:
    """The k best rows by ``order_col`` (NULLs last), ties by lower ``tie_col``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of k
    rows per partition, so nothing but k rows per task is ever sorted
    centrally; the rank is numbered over those k rows only.
    """
    order = F.asc_nulls_last(order_col) if ascending else F.desc_nulls_last(order_col)
    top = df.orderBy(order, F.asc(tie_col)).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(order, F.asc(tie_col))).cast("int")
    )
    return ranked.select("rank", *[c for c in df.columns])


def best_wells(production: DataFrame, wells: DataFrame, k: int = 2) -> DataFrame:
    brief = well_kpi_brief(production, wells).select("well_id", "name", "avg_oil_ton")
    return top_k(brief, "avg_oil_ton", k, ascending=False, tie_col="well_id")


def worst_wells(production: DataFrame, wells: DataFrame, k: int = 2) -> DataFrame:
    brief = well_kpi_brief(production, wells).select("well_id", "name", "avg_oil_ton")
    return top_k(brief, "avg_oil_ton", k, ascending=True, tie_col="well_id")


def production_correlation(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Pearson correlation of oil output with itself, temperature and pressure.

    One aggregate computes all three pairwise-complete correlations; the
    result is unpivoted to one row per variable.
    """
    rows = production.filter(active_rows("oil_ton")).join(
        wells.select("well_id"), "well_id", "inner"
    )
    oil = F.col("oil_ton").cast("double")
    stats = rows.agg(
        F.when(varies(oil), F.lit(1.0)).alias("c_oil"),
        F.count(oil).alias("n_oil"),
        guarded_corr(oil, "temperature").alias("c_temp"),
        F.regr_count(F.col("temperature").cast("double"), oil).alias("n_temp"),
        guarded_corr(oil, "pressure").alias("c_pres"),
        F.regr_count(F.col("pressure").cast("double"), oil).alias("n_pres"),
    )
    return stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("oil_ton").alias("variable"), F.col("c_oil").alias("corr_with_oil"),
                         F.col("n_oil").alias("n_pairs")),
                F.struct(F.lit("temperature").alias("variable"), F.col("c_temp").alias("corr_with_oil"),
                         F.col("n_temp").alias("n_pairs")),
                F.struct(F.lit("pressure").alias("variable"), F.col("c_pres").alias("corr_with_oil"),
                         F.col("n_pres").alias("n_pairs")),
            )
        ).alias("r")
    ).select("r.variable", "r.corr_with_oil", F.col("r.n_pairs").cast("long").alias("n_pairs"))


def _range_stats(df: DataFrame, column: str, prefix: str) -> DataFrame:
    x = F.col(column).cast("double")
    return df.agg(F.min(x).alias(f"{prefix}_min"), F.max(x).alias(f"{prefix}_max"))


def pressure_bins(detail: DataFrame, n: int = 5) -> DataFrame:
    """Equal-width, right-closed bins of pressure with edges and row counts.

    All n bins are reported, empty ones with 0 rows; no rows when pressure is
    NULL everywhere.
    """
    stats = _range_stats(detail, "pressure", "p").filter(F.col("p_min").isNotNull())
    binned = attach(detail.select("pressure").filter(F.col("pressure").isNotNull()), stats)
    counts = binned.groupBy(
        equal_width_bin("pressure", "p_min", "p_max", n).alias("bin")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    width = (F.col("p_max") - F.col("p_min")) / F.lit(float(n))
    grid = stats.select(
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"), "p_min", "p_max"
    ).select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("p_min") + F.col("bin").cast("double") * width).alias("lo"),
        (F.col("p_min") + (F.col("bin") + 1).cast("double") * width).alias("hi"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def oil_heatmap(detail: DataFrame, n: int = 5) -> DataFrame:
    """Mean oil by pressure bin x temperature bin (long form; empty cells absent)."""
    p, t = F.col("pressure").cast("double"), F.col("temperature").cast("double")
    stats = detail.agg(
        F.min(p).alias("p_min"), F.max(p).alias("p_max"), F.min(t).alias("t_min"), F.max(t).alias("t_max")
    )
    rows = attach(
        detail.select("oil_ton", "pressure", "temperature").filter(
            F.col("pressure").isNotNull() & F.col("temperature").isNotNull()
        ),
        stats,
    )
    return rows.groupBy(
        equal_width_bin("pressure", "p_min", "p_max", n).alias("p_bin"),
        equal_width_bin("temperature", "t_min", "t_max", n).alias("t_bin"),
    ).agg(mean_of("oil_ton").alias("avg_oil_ton"), F.count(F.lit(1)).alias("n_rows"))


def telemetry_daily(telemetry: DataFrame) -> DataFrame:
    """Daily per-well telemetry: sensor means, reading count, pressure and power.

    The day is the calendar date of the wall-clock timestamp. avg_pressure is
    the mean of inlet and outlet means; power_kw is a product of means.
    """
    rows = telemetry.filter(F.col("well_id").isNotNull() & F.col("timestamp").isNotNull())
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
    return finish_telemetry_daily(daily)


def finish_telemetry_daily(daily: DataFrame) -> DataFrame:
    """Add the derived pressure and power columns to daily telemetry means."""
    return daily.withColumns(
        {
            "avg_pressure": (F.col("avg_pressure_in") + F.col("avg_pressure_out")) / F.lit(2.0),
            "power_kw": F.col("avg_pump_current") * F.col("avg_pressure_out") / F.lit(1000.0),
        }
    )


def field_daily_production(production: DataFrame, wells: DataFrame) -> DataFrame:
    """Per oil field and day over active rows of known wells: producing wells,
    total and mean oil.

    A few fields hold most wells, so this groups on a hot key; the aggregate
    is combined per partition before the shuffle, so a large field sends one
    partial row per partition and day. Wells without a field form one group.
    """
    rows = production.filter(active_rows("oil_ton")).join(
        wells.select("well_id", "field_name"), "well_id", "inner"
    )
    return rows.groupBy("field_name", "date").agg(
        F.count_distinct("well_id").alias("wells"),
        F.sum("oil_ton").alias("total_oil_ton"),
        mean_of("oil_ton").alias("avg_oil_ton"),
    )


def plan_vs_actual(targets: DataFrame, production: DataFrame) -> DataFrame:
    """Planned daily oil per well-day against recorded output.

    Both sides are aggregated to (well_id, date) before the join, so the
    join is one-to-one and repeated entries cannot multiply rows.
    """
    plan = (
        targets.filter(F.col("well_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("well_id", "date")
        .agg(F.max("daily_oil_ton").alias("planned_oil_ton"))
    )
    actual = (
        production.filter(F.col("well_id").isNotNull())
        .groupBy("well_id", "date")
        .agg(
            F.count(F.lit(1)).alias("production_rows"),
            F.sum("oil_ton").alias("actual_oil_ton"),
        )
    )
    joined = plan.join(actual, ["well_id", "date"], "left")
    return joined.select(
        "well_id",
        "date",
        "planned_oil_ton",
        F.coalesce(F.col("production_rows"), F.lit(0)).cast("long").alias("production_rows"),
        F.col("actual_oil_ton").cast("decimal(20,2)").alias("actual_oil_ton"),
        (F.col("actual_oil_ton") - F.col("planned_oil_ton")).cast("decimal(21,2)").alias("gap_ton"),
    )


# Equivalent SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the operators above. DuckDB divides decimals as doubles, so exact
# decimal rounding is written in integer hundredths.

# downtime_hours / 24 rounded half away from zero to 4 places, in units of 1e-4.
_RATIO_E4 = """CASE WHEN p.downtime_hours IS NULL THEN NULL ELSE
  sign(CAST(round(p.downtime_hours * 100) AS BIGINT))
  * ((abs(CAST(round(p.downtime_hours * 100) AS BIGINT)) * 200 + 24) // 48) END"""

PRODUCTION_DETAIL_SQL = f"""
SELECT p.date, p.well_id, w.name AS well_name, w.status, p.oil_ton, p.downtime_hours,
       p.temperature, p.pressure, p.energy_kwh,
       ({_RATIO_E4}) / 10000.0 AS downtime_ratio
FROM production p JOIN wells w ON w.well_id = p.well_id
WHERE p.oil_ton > 0
"""

WELL_KPI_SQL = f"""
WITH d AS (
  SELECT p.well_id, w.name AS well_name, p.oil_ton, p.temperature, p.pressure,
         ({_RATIO_E4}) AS r4
  FROM production p JOIN wells w ON w.well_id = p.well_id
  WHERE p.oil_ton > 0
), k AS (
  SELECT well_id, well_name,
         CAST(sum(oil_ton) AS DOUBLE) / NULLIF(count(oil_ton), 0) AS avg_oil_ton,
         CAST(sum(oil_ton) AS DOUBLE) AS total_oil_ton,
         (CAST(sum(r4) AS DOUBLE) / 10000.0) / NULLIF(count(r4), 0) AS avg_downtime_pct,
         CAST(sum(pressure) AS DOUBLE) / NULLIF(count(pressure), 0) AS avg_pressure,
         CAST(sum(temperature) AS DOUBLE) / NULLIF(count(temperature), 0) AS avg_temperature
  FROM d GROUP BY well_id, well_name
)
SELECT *, round_even(avg_downtime_pct * 10000.0, 0) / 100.0 AS downtime_pct FROM k
"""

DAILY_OIL_SQL = """
SELECT p.date, CAST(sum(p.oil_ton) AS DECIMAL(20,2)) AS total_oil_ton
FROM production p JOIN wells w ON w.well_id = p.well_id
WHERE p.oil_ton > 0 GROUP BY p.date
"""

DAILY_OIL_VIEW_SQL = """
SELECT date, CAST(sum(oil_ton) AS DECIMAL(20,2)) AS total_oil_ton
FROM production WHERE oil_ton > 0 GROUP BY date
"""

WELL_KPI_VIEW_SQL = """
SELECT p.well_id, w.name AS well_name,
       CAST(sum(p.oil_ton) AS DOUBLE) / NULLIF(count(p.oil_ton), 0) AS avg_oil_ton,
       CAST(sum(p.downtime_hours) AS DOUBLE) / NULLIF(24.0 * count(p.downtime_hours), 0) * 100.0
         AS downtime_pct,
       CAST(sum(p.pressure) AS DOUBLE) / NULLIF(count(p.pressure), 0) AS avg_pressure,
       CAST(sum(p.temperature) AS DOUBLE) / NULLIF(count(p.temperature), 0) AS avg_temperature
FROM production p JOIN wells w ON w.well_id = p.well_id
WHERE p.oil_ton > 0 GROUP BY p.well_id, w.name
"""

WELL_KPI_BRIEF_SQL = """
SELECT p.well_id, w.name,
       CAST(sum(p.oil_ton) AS DOUBLE) / NULLIF(count(p.oil_ton), 0) AS avg_oil_ton,
       round_even(CAST(sum(p.downtime_hours) AS DOUBLE)
                  / NULLIF(24.0 * count(p.downtime_hours), 0) * 10000.0, 0) / 100.0 AS downtime_pct
FROM production p JOIN wells w ON w.well_id = p.well_id
WHERE p.oil_ton > 0 GROUP BY p.well_id, w.name
"""

_BRIEF_OIL = """
SELECT p.well_id, w.name,
       CAST(sum(p.oil_ton) AS DOUBLE) / NULLIF(count(p.oil_ton), 0) AS avg_oil_ton
FROM production p JOIN wells w ON w.well_id = p.well_id
WHERE p.oil_ton > 0 GROUP BY p.well_id, w.name
"""

BEST_WELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_oil_ton DESC NULLS LAST, well_id) AS INTEGER) AS rank,
       well_id, name, avg_oil_ton
FROM ({_BRIEF_OIL}) ORDER BY avg_oil_ton DESC NULLS LAST, well_id LIMIT 2
"""

WORST_WELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_oil_ton ASC NULLS LAST, well_id) AS INTEGER) AS rank,
       well_id, name, avg_oil_ton
FROM ({_BRIEF_OIL}) ORDER BY avg_oil_ton ASC NULLS LAST, well_id LIMIT 2
"""


def _corr_sql(y: str) -> str:
    return f"""CASE WHEN regr_count({y}, x) >= 2 AND regr_sxx({y}, x) > 0 AND regr_syy({y}, x) > 0
      THEN regr_sxy({y}, x) / sqrt(regr_sxx({y}, x) * regr_syy({y}, x)) END"""


PRODUCTION_CORRELATION_SQL = f"""
WITH r AS (
  SELECT CAST(p.oil_ton AS DOUBLE) AS x, CAST(p.temperature AS DOUBLE) AS t,
         CAST(p.pressure AS DOUBLE) AS pr
  FROM production p JOIN wells w ON w.well_id = p.well_id WHERE p.oil_ton > 0
), s AS (
  SELECT CASE WHEN count(x) >= 2 AND var_pop(x) > 0 THEN 1.0 END AS c_oil, count(x) AS n_oil,
         {_corr_sql('t')} AS c_temp, regr_count(t, x) AS n_temp,
         {_corr_sql('pr')} AS c_pres, regr_count(pr, x) AS n_pres
  FROM r
)
SELECT 'oil_ton' AS variable, c_oil AS corr_with_oil, CAST(n_oil AS BIGINT) AS n_pairs FROM s
UNION ALL SELECT 'temperature', c_temp, CAST(n_temp AS BIGINT) FROM s
UNION ALL SELECT 'pressure', c_pres, CAST(n_pres AS BIGINT) FROM s
"""


def _bin_sql(x: str, lo: str, hi: str, n: int = 5) -> str:
    terms = " + ".join(
        f"CASE WHEN {x} > {lo} + {float(i)} * (({hi} - {lo}) / {float(n)}) THEN 1 ELSE 0 END"
        for i in range(1, n)
    )
    return f"CAST(CASE WHEN {x} IS NULL THEN NULL WHEN {lo} = {hi} THEN {n // 2} ELSE {terms} END AS INTEGER)"


_DETAIL_ROWS = """
SELECT p.oil_ton, CAST(p.pressure AS DOUBLE) AS pressure, CAST(p.temperature AS DOUBLE) AS temperature
FROM production p JOIN wells w ON w.well_id = p.well_id WHERE p.oil_ton > 0
"""

PRESSURE_BINS_SQL = f"""
WITH d AS ({_DETAIL_ROWS}),
s AS (SELECT min(pressure) AS m, max(pressure) AS mx FROM d),
b AS (SELECT {_bin_sql('d.pressure', 's.m', 's.mx')} AS bin
      FROM d, s WHERE d.pressure IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin, m, mx FROM s, range(0, 5) t(i) WHERE m IS NOT NULL)
SELECT g.bin, g.m + CAST(g.bin AS DOUBLE) * ((g.mx - g.m) / 5.0) AS lo,
       g.m + CAST(g.bin + 1 AS DOUBLE) * ((g.mx - g.m) / 5.0) AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM g LEFT JOIN c ON c.bin = g.bin
"""

OIL_HEATMAP_SQL = f"""
WITH d AS ({_DETAIL_ROWS}),
s AS (SELECT min(pressure) AS pm, max(pressure) AS pmx, min(temperature) AS tm,
             max(temperature) AS tmx FROM d)
SELECT {_bin_sql('d.pressure', 's.pm', 's.pmx')} AS p_bin,
       {_bin_sql('d.temperature', 's.tm', 's.tmx')} AS t_bin,
       CAST(sum(d.oil_ton) AS DOUBLE) / NULLIF(count(d.oil_ton), 0) AS avg_oil_ton,
       count(*) AS n_rows
FROM d, s WHERE d.pressure IS NOT NULL AND d.temperature IS NOT NULL
GROUP BY ALL
"""


def _mean_sql(c: str) -> str:
    return f"CAST(sum({c}) AS DOUBLE) / NULLIF(count({c}), 0)"


TELEMETRY_DAILY_SQL = f"""
WITH a AS (
  SELECT well_id, CAST(timestamp AS DATE) AS date,
         {_mean_sql('pressure_in')} AS avg_pressure_in,
         {_mean_sql('pressure_out')} AS avg_pressure_out,
         {_mean_sql('temperature')} AS avg_temperature,
         {_mean_sql('pump_speed_rpm')} AS avg_pump_speed,
         {_mean_sql('pump_current')} AS avg_pump_current,
         count(*) AS pump_hours,
         {_mean_sql('vibration')} AS avg_vibration,
         {_mean_sql('oil_flow_rate')} AS avg_oil_flow_rate
  FROM well_telemetry WHERE well_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY well_id, CAST(timestamp AS DATE)
)
SELECT *, (avg_pressure_in + avg_pressure_out) / 2.0 AS avg_pressure,
       avg_pump_current * avg_pressure_out / 1000.0 AS power_kw FROM a
"""

FIELD_DAILY_PRODUCTION_SQL = """
SELECT w.field_name, p.date, count(DISTINCT p.well_id) AS wells,
       CAST(sum(p.oil_ton) AS DECIMAL(20,2)) AS total_oil_ton,
       CAST(sum(p.oil_ton) AS DOUBLE) / NULLIF(count(p.oil_ton), 0) AS avg_oil_ton
FROM production p JOIN wells w ON w.well_id = p.well_id
WHERE p.oil_ton > 0 GROUP BY w.field_name, p.date
"""

PLAN_VS_ACTUAL_SQL = """
WITH t AS (
  SELECT well_id, date, max(daily_oil_ton) AS planned_oil_ton FROM well_targets
  WHERE well_id IS NOT NULL AND date IS NOT NULL GROUP BY well_id, date
), a AS (
  SELECT well_id, date, count(*) AS production_rows, sum(oil_ton) AS actual_oil_ton
  FROM production WHERE well_id IS NOT NULL GROUP BY well_id, date
)
SELECT t.well_id, t.date, t.planned_oil_ton,
       CAST(coalesce(a.production_rows, 0) AS BIGINT) AS production_rows,
       CAST(a.actual_oil_ton AS DECIMAL(20,2)) AS actual_oil_ton,
       CAST(a.actual_oil_ton - t.planned_oil_ton AS DECIMAL(21,2)) AS gap_ton
FROM t LEFT JOIN a ON a.well_id = t.well_id AND a.date = t.date
"""
