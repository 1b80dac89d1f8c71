"""Physical plans: filters reach the scan, joins use keys, Python stays out
of the JVM-only jobs, and no window runs over a whole table unpartitioned."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from petrolake.operators import cleaning, production
from petrolake.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
JVM_ONLY = [
    "production_detail", "well_kpi", "daily_oil", "well_kpi_view", "production_correlation", "pressure_bins",
    "oil_heatmap", "plan_vs_actual", "logistics_enriched", "driver_kpi", "delay_boxplot",
    "clean_production", "trim_production", "oil_iqr_fences", "standardized_sensors",
    "sensor_zscore_flags", "pre_failure_profile", "flow_features", "integrity_check",
]


def daily_rollups(spark, sf001):
    """The rollups themselves; their jobs return the dataset that they wrote."""
    telemetry, wells = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("well_telemetry", "production"))
    return {
        "telemetry_daily": production.telemetry_daily(telemetry),
        "daily_production": cleaning.daily_production(cleaning.clean_production(wells)),
    }


@pytest.mark.parametrize("name", [*JVM_ONLY, "telemetry_daily", "daily_production"])
def test_no_python_and_no_unkeyed_window(spark, sf001, name):
    text = plan_text(daily_rollups(spark, sf001).get(name) or getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    # A window needs a partitioning key unless it only numbers a top-k result.
    for line in text.splitlines():
        if re.match(r"^\(\d+\) Window", line):
            pytest.fail(f"window in {name}: {line}")


def test_active_filter_and_projection_reach_the_scan(spark, sf001):
    text = plan_text(jobs.production_detail(spark, sf001))
    assert "GreaterThan(oil_ton,0.00)" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "oil_ton" in line][0]
    assert "gas_m3" not in scan and "water_m3" not in scan


def test_interval_join_is_keyed_by_pump_and_day(spark, sf001):
    text = plan_text(jobs.pre_failure_profile(spark, sf001))
    keys = [line for line in text.splitlines() if line.startswith("Left keys")]
    assert keys and "f_day" in keys[0] and "f_pump_id" in keys[0]
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["clean_production", "trim_production", "oil_iqr_fences", "oil_heatmap",
                                  "pressure_bins", "cost_per_km_summary"])
def test_statistics_are_scalar_subqueries_not_joins(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "Subquery" in text
    for join in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert join not in text


@pytest.mark.parametrize("name", ["clean_production", "trim_production", "oil_iqr_fences", "active_medians",
                                  "cost_per_km_summary", "delay_boxplot"])
def test_exact_quantiles_read_value_counts(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    calls = re.findall(r"partial_(?:percentile|median)\(.*", text)
    assert calls and all("times#" in call for call in calls)
