"""One function per report or mart: ``job(spark, source_dir) -> DataFrame``.

Each job reads the source tables it needs from ``source_dir`` with their
declared schemas and returns the lazily planned result in its published
column order. Nothing is collected; the caller decides how to write or show
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.operators import cleaning as clean
from petrolake.operators import flow_model as fm
from petrolake.operators import logistics as logi
from petrolake.operators import production as prod
from petrolake.operators import reliability as rel
from petrolake.operators import field_report, outlook, quality, summaries, upkeep
from petrolake.plans import flow, refresh
from petrolake.schemas import SOURCE_TABLES
from petrolake.session import flow_model_dir, lake_root, materialize, scratch_dir
from petrolake.sources import lake
from petrolake.sources.tables import read_table, read_tables


OUTLOOK_COLUMNS = ["pump_id", "date", "split", "label", "failure_probability"]


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


# --- production -------------------------------------------------------------


def production_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    detail = prod.production_detail(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))
    return prod.detail_output(detail)


def well_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    detail = prod.production_detail(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))
    return prod.well_kpi(detail)


def daily_oil(spark: SparkSession, source_dir: str) -> DataFrame:
    detail = prod.production_detail(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))
    return prod.daily_oil(detail)


def daily_oil_view(spark: SparkSession, source_dir: str) -> DataFrame:
    prod.register_views(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))
    return spark.table(prod.DAILY_OIL_VIEW)


def well_kpi_view(spark: SparkSession, source_dir: str) -> DataFrame:
    prod.register_views(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))
    return spark.table(prod.WELL_KPI_VIEW)


def well_kpi_brief(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.well_kpi_brief(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))


def best_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.best_wells(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))


def worst_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.worst_wells(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))


def production_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.production_correlation(
        _t(spark, source_dir, "production"), _t(spark, source_dir, "wells")
    )


def pressure_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    detail = prod.production_detail(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))
    return prod.pressure_bins(detail)


def oil_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    detail = prod.production_detail(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))
    return prod.oil_heatmap(detail)


def telemetry_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily telemetry per well, written by date: a rerun replaces only the dates it holds."""
    daily = materialize(prod.telemetry_daily(_t(spark, source_dir, "well_telemetry")), "telemetry-daily")
    lake.write_date_partitioned(daily, f"{lake_root(spark)}/processed/telemetry_daily")
    return daily


def field_daily_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.field_daily_production(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))


def plan_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.plan_vs_actual(
        _t(spark, source_dir, "well_targets"), _t(spark, source_dir, "production")
    )


# --- logistics --------------------------------------------------------------



def logistics_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.logistics_enriched(
        _t(spark, source_dir, "deliveries"),
        _t(spark, source_dir, "drivers"),
        _t(spark, source_dir, "vehicles"),
    )


def delay_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.delay_by_weather(_t(spark, source_dir, "deliveries"))


def delay_by_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.delay_by_driver(_t(spark, source_dir, "deliveries"), _t(spark, source_dir, "drivers"))


def driver_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.driver_kpi(_t(spark, source_dir, "deliveries"), _t(spark, source_dir, "drivers"))


def distance_delay_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.distance_delay_correlation(_t(spark, source_dir, "deliveries"))


def cost_per_km_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.cost_per_km_summary(_t(spark, source_dir, "deliveries"))


def delay_boxplot(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.delay_boxplot(_t(spark, source_dir, "deliveries"))


def best_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.best_routes(_t(spark, source_dir, "deliveries"))


def delivery_cost_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.delivery_cost_by_route(_t(spark, source_dir, "deliveries"))


def cost_distance_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.cost_distance_points(_t(spark, source_dir, "deliveries"))


def approx_delay_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return logi.approx_delay_quartiles(_t(spark, source_dir, "deliveries"))


# --- cleaning ---------------------------------------------------------------



def clean_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_production(_t(spark, source_dir, "production"))


def daily_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily production totals, written by date: a rerun replaces only the dates it holds."""
    daily = clean.daily_production(clean.clean_production(_t(spark, source_dir, "production")))
    daily = materialize(daily, "daily-production")
    lake.write_date_partitioned(daily, f"{lake_root(spark)}/processed/daily_production")
    return daily


def trim_production(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.trim_production(_t(spark, source_dir, "production"), _t(spark, source_dir, "wells"))


def daily_production_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.daily_production_trimmed(trim_production(spark, source_dir))


def first_trimmed_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.first_days(daily_production_trimmed(spark, source_dir))


def well_kpi_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.well_kpi_trimmed(trim_production(spark, source_dir))


def active_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.active_medians(_t(spark, source_dir, "production"))


def oil_iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.oil_iqr_fences(_t(spark, source_dir, "production"))


def approx_oil_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.approx_oil_fences(_t(spark, source_dir, "production"))


# --- pump reliability -------------------------------------------------------


def standardized_sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.standardized_sensors(_t(spark, source_dir, "pump_sensors"))


def sensor_zscore_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.sensor_zscore_flags(_t(spark, source_dir, "pump_sensors"))


def isolation_forest_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.scored_readings(_t(spark, source_dir, "pump_sensors")).select("record_id", "iso_anomaly")


def _flags_and_risk(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    flags = rel.scored_readings(_t(spark, source_dir, "pump_sensors"))
    return flags, rel.pump_risk(flags)


def pump_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    flags, risk = _flags_and_risk(spark, source_dir)
    return rel.attach_risk(flags, risk)


def pump_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flags_and_risk(spark, source_dir)[1]


def pump_risk_simple(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.pump_risk_simple(rel.scored_readings(_t(spark, source_dir, "pump_sensors")))


def anomalies_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.anomalies_per_day(rel.scored_readings(_t(spark, source_dir, "pump_sensors")))


def pre_failure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.pre_failure_profile(
        _t(spark, source_dir, "pump_failures"), _t(spark, source_dir, "pump_sensors")
    )


def vibration_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.vibration_series(_t(spark, source_dir, "pump_sensors"))


def monitored_pumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.monitored_pumps(_t(spark, source_dir, "pump_sensors"))


def approx_sensor_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.approx_sensor_medians(_t(spark, source_dir, "pump_sensors"))


def approx_pumps_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return rel.approx_pumps_per_day(_t(spark, source_dir, "pump_sensors"))


# --- maintenance ------------------------------------------------------------


def telemetry_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return upkeep.telemetry_gaps(_t(spark, source_dir, "well_telemetry"))


def pump_failure_rate_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return upkeep.pump_failure_rate_by_model(_t(spark, source_dir, "pumps"), _t(spark, source_dir, "pump_failures"))


def failure_oil_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return upkeep.failure_oil_loss(*(_t(spark, source_dir, t) for t in ("pump_failures", "pumps", "production")))


def sensor_alarm_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    return upkeep.sensor_alarm_causes(_t(spark, source_dir, "pump_sensors"))


def failure_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    flags = rel.scored_readings(_t(spark, source_dir, "pump_sensors"))
    return upkeep.failure_lead_time(_t(spark, source_dir, "pump_failures"), flags)


def sensor_operating_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one summary of the pump readings per date, and combine the last 30 days of each date."""
    path = f"{scratch_dir(spark, 'summaries')}/pump_sensors"
    daily = materialize(summaries.daily_summaries(_t(spark, source_dir, "pump_sensors")), "daily-summaries")
    lake.write_date_partitioned(daily, path)
    stored = lake.read_date_partitioned(spark, path, daily.columns) if lake.path_exists(spark, path) else daily
    return summaries.operating_band(stored)


# --- flow-rate model --------------------------------------------------------


def flow_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.build_features(spark, source_dir)


def flow_split(spark: SparkSession, source_dir: str) -> DataFrame:
    features = materialize(flow.build_features(spark, source_dir), "flow-features")
    return fm.assign_split(features).select(*fm.KEYS, "split")


def linear_flow_model(spark: SparkSession, source_dir: str) -> DataFrame:
    run = flow.prepare(spark, source_dir, models=(fm.LINEAR,))
    rows = fm.linear_coefficients(run.models[fm.LINEAR])
    return spark.createDataFrame(rows, "term string, coefficient double")


def forest_flow_model(spark: SparkSession, source_dir: str) -> DataFrame:
    run = flow.prepare(spark, source_dir, models=(fm.FOREST,))
    return run.scored(fm.FOREST).select(*fm.KEYS, "predicted_oil_ton")


def flow_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.prepare(spark, source_dir).comparison()


def _chosen_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    run = flow.prepare(spark, source_dir)
    return flow.predictions(run, run.chosen_name())


def flow_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prediction mart; saves the model it was made with."""
    run = flow.prepare(spark, source_dir)
    name = run.chosen_name()
    flow.save_model(run, name, flow_model_dir(spark))
    return flow.predictions(run, name)


def flow_model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    run = flow.prepare(spark, source_dir)
    return flow.save_model(run, run.chosen_name(), flow_model_dir(spark))


def mae_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return fm.mae_by_date(_chosen_predictions(spark, source_dir))


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    return fm.actual_vs_predicted(_chosen_predictions(spark, source_dir))


def flow_model_rescore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score current rows with the model saved by the last refresh (no refit)."""
    return flow.rescore(spark, source_dir, flow_model_dir(spark))


# --- outlook ------------------------------------------------------------------


def field_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["wells", "production", "well_targets", "pumps", "pump_failures"]
    return field_report.field_monthly_report(*[_t(spark, source_dir, name) for name in names])


def well_decline_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook.well_decline_forecast(_t(spark, source_dir, "production"))


def failure_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of a failure within 48 hours after every pump-day; saves the model and its test metrics."""
    days = outlook.pump_days(_t(spark, source_dir, "pump_sensors"), _t(spark, source_dir, "pump_failures"))
    days = materialize(days, "pump-days")
    model = outlook.fit_failure_model(days)
    scored = materialize(outlook.failure_probabilities(days, model).select(*OUTLOOK_COLUMNS), "failure-forecast")
    folder = f"{lake_root(spark)}/models/pump_failure"
    if hasattr(model, "write"):
        model.write().overwrite().save(f"{folder}/model")
    outlook.failure_test_metrics(scored).coalesce(1).write.mode("overwrite").json(f"{folder}/metrics")
    return scored


# --- lake, marts and data quality -------------------------------------------


def integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.integrity_check(read_tables(spark, source_dir, SOURCE_TABLES))


def raw_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = refresh.raw_snapshot(spark, source_dir, lake_root(spark))
    return spark.createDataFrame(rows, "table_name string, rows long")


def export_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.export_lake(spark, source_dir, lake_root(spark))


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_marts(spark, source_dir, lake_root(spark))


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.nightly_refresh(spark, source_dir, lake_root(spark))
