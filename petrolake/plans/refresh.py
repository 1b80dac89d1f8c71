"""The nightly jobs: export the source to the lake, then refresh the marts.

``export_lake`` snapshots every source table into the raw zone and writes
cleaned production, daily telemetry and daily production as date-partitioned
datasets. ``refresh_marts`` builds the nine reporting marts from the source
tables (never from the lake), publishes them as one committed version, writes
five of them as plain files, and saves the chosen flow model with its
metrics. ``nightly_refresh`` runs both in order and stops at the first error.

Every write either replaces a whole dataset or exactly the dates it holds,
and marts become visible only through a commit record, so rerunning after a
failure at any point converges to the outputs of one clean run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.operators import cleaning, logistics, production, reliability
from petrolake.plans import flow
from petrolake.schemas import SOURCE_TABLES
from petrolake.session import at_once, flow_model_dir, materialize
from petrolake.sources import lake
from petrolake.sources.tables import read_checked_tables, read_tables

PROCESSED = ("production", "telemetry_daily", "daily_production")
MART_FILES = (
    "mart_production",
    "mart_production_daily",
    "mart_ml_predictions",
    "mart_pump_risk",
    "mart_logistics",
)
CLEAN_COLUMNS = [
    "prod_id", "well_id", "date", "oil_ton", "gas_m3", "water_m3", "energy_kwh",
    "downtime_hours", "temperature", "pressure", "downtime_ratio", "avg_pressure", "avg_temperature",
]


def raw_snapshot(spark: SparkSession, source_dir: str, lake_root: str) -> list[tuple[str, int]]:
    """Snapshot all source tables to ``raw/<table>``; returns (table, rows).

    Every table's stored schema is checked against its declaration before
    anything is written, so a missing table or mistyped column fails the
    job without a partial export.
    """
    tables = read_checked_tables(spark, source_dir, SOURCE_TABLES)
    return [(name, lake.write_snapshot(df, f"{lake_root}/raw/{name}")) for name, df in tables.items()]


def processed_datasets(production_rows: DataFrame, telemetry: DataFrame) -> dict[str, DataFrame]:
    """The three processed datasets by name."""
    clean = materialize(cleaning.clean_production(production_rows), "clean-production")
    return {
        "production": clean,
        "telemetry_daily": production.telemetry_daily(telemetry),
        "daily_production": cleaning.daily_production(clean),
    }


def export_changes(production_rows: DataFrame, telemetry: DataFrame, lake_root: str) -> DataFrame:
    """Bring the processed datasets up to all rows given, leaving unchanged dates alone.

    Returns (dataset, date, rows, action). A later entry can shift a median
    and thereby change old dates; those are rewritten too.
    """
    done = [
        lake.write_changed_dates(df, f"{lake_root}/processed/{name}").select(F.lit(name).alias("dataset"), "date", "rows", "action")
        for name, df in processed_datasets(production_rows, telemetry).items()
    ]
    return done[0].union(done[1]).union(done[2])


def write_processed(production_rows: DataFrame, telemetry: DataFrame, lake_root: str) -> list[tuple[str, int, int]]:
    """Clean and write the three processed datasets; returns (name, rows, dates)."""
    out = []
    for name, df in processed_datasets(production_rows, telemetry).items():
        rows, parts = lake.write_date_partitioned(df, f"{lake_root}/processed/{name}")
        out.append((name, rows, parts))
    return out


def export_lake(spark: SparkSession, source_dir: str, lake_root: str) -> DataFrame:
    """Raw snapshots, then the processed datasets: (zone, dataset, rows, partitions)."""
    results = [("raw", name, rows, None) for name, rows in raw_snapshot(spark, source_dir, lake_root)]
    tables = read_tables(spark, source_dir, ["production", "well_telemetry"])
    for name, rows, parts in write_processed(tables["production"], tables["well_telemetry"], lake_root):
        results.append(("processed", name, rows, parts))
    return spark.createDataFrame(results, "zone string, dataset string, rows long, partitions long")


def rewrite_production_days(batch: DataFrame, lake_root: str) -> tuple[int, int]:
    """Clean one batch of production entries with its own statistics and
    replace the dates it holds in ``processed/production``."""
    clean = cleaning.clean_production(batch)
    return lake.write_date_partitioned(clean, f"{lake_root}/processed/production")


def read_processed_production(spark: SparkSession, lake_root: str) -> DataFrame:
    return lake.read_date_partitioned(spark, f"{lake_root}/processed/production", CLEAN_COLUMNS)


def build_marts(spark: SparkSession, source_dir: str) -> tuple[dict[str, DataFrame], flow.FlowRun, str]:
    """The nine marts, computed from the source tables."""
    t = read_tables(spark, source_dir, SOURCE_TABLES)
    detail = production.production_detail(t["production"], t["wells"])

    def flow_run() -> tuple[flow.FlowRun, str]:
        run = flow.prepare(spark, source_dir)
        return run, run.chosen_name()

    def pump_flags() -> tuple[DataFrame, DataFrame]:
        flags = reliability.scored_readings(t["pump_sensors"])
        return flags, materialize(reliability.pump_risk(flags), "pump-risk")

    (run, chosen), (flags, risk) = at_once(spark, flow_run, pump_flags)
    marts = {
        "mart_production": production.well_kpi(detail),
        "mart_production_daily": production.daily_oil(detail),
        "mart_production_detail": production.detail_output(detail),
        "mart_ml_predictions": flow.predictions(run, chosen),
        "mart_pump_sensors": reliability.attach_risk(flags, risk),
        "mart_pump_risk": risk,
        "mart_pre_failure": reliability.pre_failure_profile(t["pump_failures"], t["pump_sensors"]),
        "mart_failures": t["pump_failures"],
        "mart_logistics": logistics.logistics_enriched(t["deliveries"], t["drivers"], t["vehicles"]),
    }
    return marts, run, chosen


def refresh_marts(spark: SparkSession, source_dir: str, lake_root: str) -> DataFrame:
    """Build, publish and register the marts; returns (mart, rows)."""
    marts, run, chosen = build_marts(spark, source_dir)
    root = f"{lake_root}/marts"
    _, rows = lake.publish_marts(spark, marts, root)
    # Only marts that are published get their model: after a failure, the old ones stay in use together.
    flow.save_model(run, chosen, flow_model_dir(spark))
    committed = {name: lake.read_mart(spark, root, name) for name in marts}
    for name, mart in committed.items():
        mart.createOrReplaceTempView(name)
    at_once(spark, *[partial(lake.write_snapshot, committed[name], f"{lake_root}/files/{name}") for name in MART_FILES])
    return spark.createDataFrame(list(rows.items()), "mart string, rows long")


def nightly_refresh(spark: SparkSession, source_dir: str, lake_root: str) -> DataFrame:
    """export_lake, then refresh_marts; an export failure stops the run."""
    exported = export_lake(spark, source_dir, lake_root).collect()
    rows = [("export", f"{r['zone']}/{r['dataset']}", r["rows"]) for r in exported]
    marts = refresh_marts(spark, source_dir, lake_root).collect()
    rows += [("marts", r["mart"], r["rows"]) for r in marts]
    return spark.createDataFrame(rows, "stage string, dataset string, rows long")
