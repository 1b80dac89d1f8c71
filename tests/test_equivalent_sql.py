"""Every job with equivalent SQL returns the same rows as DuckDB running it,
on the regular tables and on the copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest

from petrolake.operators import cleaning, field_report, flow_model, logistics, outlook, production, quality, reliability, upkeep
from petrolake.plans import jobs
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = {
    "field_monthly_report": field_report.FIELD_MONTHLY_REPORT_SQL,
    "well_decline_forecast": outlook.WELL_DECLINE_FORECAST_SQL,
    "production_detail": production.PRODUCTION_DETAIL_SQL,
    "well_kpi": production.WELL_KPI_SQL,
    "daily_oil": production.DAILY_OIL_SQL,
    "daily_oil_view": production.DAILY_OIL_VIEW_SQL,
    "well_kpi_view": production.WELL_KPI_VIEW_SQL,
    "well_kpi_brief": production.WELL_KPI_BRIEF_SQL,
    "best_wells": production.BEST_WELLS_SQL,
    "worst_wells": production.WORST_WELLS_SQL,
    "production_correlation": production.PRODUCTION_CORRELATION_SQL,
    "pressure_bins": production.PRESSURE_BINS_SQL,
    "oil_heatmap": production.OIL_HEATMAP_SQL,
    "telemetry_daily": production.TELEMETRY_DAILY_SQL,
    "plan_vs_actual": production.PLAN_VS_ACTUAL_SQL,
    "field_daily_production": production.FIELD_DAILY_PRODUCTION_SQL,
    "logistics_enriched": logistics.LOGISTICS_ENRICHED_SQL,
    "delay_by_weather": logistics.DELAY_BY_WEATHER_SQL,
    "delay_by_driver": logistics.DELAY_BY_DRIVER_SQL,
    "driver_kpi": logistics.DRIVER_KPI_SQL,
    "distance_delay_correlation": logistics.DISTANCE_DELAY_CORRELATION_SQL,
    "cost_per_km_summary": logistics.COST_PER_KM_SUMMARY_SQL,
    "delay_boxplot": logistics.DELAY_BOXPLOT_SQL,
    "best_routes": logistics.BEST_ROUTES_SQL,
    "cost_distance_points": logistics.COST_DISTANCE_POINTS_SQL,
    "delivery_cost_by_route": logistics.DELIVERY_COST_BY_ROUTE_SQL,
    "clean_production": cleaning.CLEAN_PRODUCTION_SQL,
    "daily_production": cleaning.DAILY_PRODUCTION_SQL,
    "trim_production": cleaning.TRIM_PRODUCTION_SQL,
    "daily_production_trimmed": cleaning.DAILY_PRODUCTION_TRIMMED_SQL,
    "first_trimmed_days": cleaning.FIRST_TRIMMED_DAYS_SQL,
    "well_kpi_trimmed": cleaning.WELL_KPI_TRIMMED_SQL,
    "active_medians": cleaning.ACTIVE_MEDIANS_SQL,
    "oil_iqr_fences": cleaning.OIL_IQR_FENCES_SQL,
    "standardized_sensors": reliability.STANDARDIZED_SENSORS_SQL,
    "sensor_zscore_flags": reliability.SENSOR_ZSCORE_FLAGS_SQL,
    "pre_failure_profile": reliability.PRE_FAILURE_PROFILE_SQL,
    "vibration_series": reliability.VIBRATION_SERIES_SQL,
    "monitored_pumps": reliability.MONITORED_PUMPS_SQL,
    "flow_features": flow_model.FLOW_FEATURES_SQL,
    "telemetry_gaps": upkeep.TELEMETRY_GAPS_SQL,
    "pump_failure_rate_by_model": upkeep.PUMP_FAILURE_RATE_BY_MODEL_SQL,
    "failure_oil_loss": upkeep.FAILURE_OIL_LOSS_SQL,
    "integrity_check": quality.INTEGRITY_CHECK_SQL,
}
ORDERED = {"first_trimmed_days", "vibration_series", "best_wells", "worst_wells", "best_routes"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, sf001, name):
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck_for(sf001).execute(CASES[name]).df()
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, name):
    actual = getattr(jobs, name)(spark, odd_dir).toPandas()
    expected = duck_for(odd_dir).execute(CASES[name]).df()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
