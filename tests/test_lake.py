"""Sinks: date-partitioned rewrites, snapshots, atomic mart publishing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from petrolake.plans import refresh
from petrolake.sources import lake
from petrolake.sources.tables import SchemaMismatch, read_checked_tables


def _days(spark, rows):
    return spark.createDataFrame(rows, "id long, date date, v double")


def test_date_partitioned_rerun_replaces_only_its_dates(spark, tmp_dir):
    d1, d2, d3 = dt.date(2025, 7, 1), dt.date(2025, 7, 2), dt.date(2025, 7, 3)
    path = f"{tmp_dir}/processed"
    first = _days(spark, [(1, d1, 1.0), (2, d2, 2.0), (3, None, 3.0)])
    assert lake.write_date_partitioned(first, path) == (2, 2)
    second = _days(spark, [(4, d2, 4.0), (5, d3, 5.0)])
    assert lake.write_date_partitioned(second, path) == (2, 2)
    back = lake.read_date_partitioned(spark, path, ["id", "date", "v"]).orderBy("id").collect()
    assert [(r["id"], r["date"]) for r in back] == [(1, d1), (4, d2), (5, d3)]
    # Rerunning the same batch changes nothing.
    lake.write_date_partitioned(second, path)
    assert lake.read_date_partitioned(spark, path, ["id", "date", "v"]).count() == 3


def test_empty_input_writes_nothing(spark, tmp_dir):
    path = f"{tmp_dir}/empty"
    assert lake.write_date_partitioned(_days(spark, [(1, None, 1.0)]), path) == (0, 0)
    with pytest.raises(Exception):
        spark.read.parquet(path).count()


def test_marts_publish_together_or_not_at_all(spark, tmp_dir):
    root = f"{tmp_dir}/marts"
    good = {"a": spark.range(3), "b": spark.range(5)}
    _, rows = lake.publish_marts(spark, good, root)
    assert rows == {"a": 3, "b": 5}
    first = lake.current_version(spark, root)
    failing = {
        "a": spark.range(10),
        "b": spark.range(1).select((F.col("id") / F.lit(0)).cast("int").alias("id")),  # fails at run time
    }
    with pytest.raises(Exception):
        lake.publish_marts(spark, failing, root)
    assert lake.current_version(spark, root) == first
    assert lake.read_mart(spark, root, "a").count() == 3


def test_snapshot_rejects_a_mistyped_column_before_writing(spark, tmp_dir, sf001):
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    shutil.copyfile(f"{sf001}/production.parquet", f"{src}/production.parquet")
    spark.createDataFrame([(1, "W", None, None, None, None, "active")],
                          "well_id int, name string, field_name string, region string, start_date date, "
                          "operator string, status string").write.parquet(f"{src}/wells.parquet")
    with pytest.raises(SchemaMismatch):
        read_checked_tables(spark, src, ["production", "wells"])
    with pytest.raises(SchemaMismatch):
        read_checked_tables(spark, f"{tmp_dir}/nowhere", ["wells"])


def _files(path):
    return {f: os.stat(f).st_mtime_ns for folder, _, names in os.walk(path) for f in (os.path.join(folder, n) for n in names if n.endswith(".parquet"))}


def test_only_changed_dates_are_rewritten(spark, tmp_dir):
    days = [dt.date(2025, 7, d) for d in range(1, 5)]
    path = f"{tmp_dir}/processed"
    rows = [(i, days[i % 3], i / 3) for i in range(30)] + [(99, None, 1.0)]
    first = lake.write_changed_dates(_days(spark, rows), path)
    assert {tuple(r) for r in first.collect()} == {(d, 10, "added") for d in days[:3]}
    before = _files(path)
    # Day 1 differs only in the last digits, day 2 in one value, day 3 in one repeated row; day 4 is new.
    noise = [(i, d, v * (1 + 1e-14) if d == days[0] else v + (i == 1)) for i, d, v in rows]
    changed = [*noise, next(r for r in rows if r[1] == days[2]), (50, days[3], None)]
    second = {r["date"]: (r["rows"], r["action"]) for r in lake.write_changed_dates(_days(spark, changed), path).collect()}
    assert second == {days[0]: (10, "kept"), days[1]: (10, "rewritten"), days[2]: (11, "rewritten"), days[3]: (1, "added")}
    after = _files(path)
    assert {f: t for f, t in after.items() if str(days[0]) in f} == {f: t for f, t in before.items() if str(days[0]) in f}
    third = lake.write_changed_dates(_days(spark, changed), path).select("action").distinct().collect()
    assert [r[0] for r in third] == ["kept"] and _files(path) == after


def test_incremental_export_equals_a_full_one(spark, sf001, tmp_dir):
    production, telemetry = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("production", "well_telemetry"))
    middle = production.approxQuantile("prod_id", [0.99], 0.001)[0]
    refresh.export_changes(production.filter(F.col("prod_id") < middle), telemetry, f"{tmp_dir}/steps")
    done = refresh.export_changes(production, telemetry, f"{tmp_dir}/steps")
    actions = {(r["dataset"], r["action"]) for r in done.collect()}
    assert ("telemetry_daily", "kept") in actions and ("telemetry_daily", "rewritten") not in actions
    refresh.write_processed(production, telemetry, f"{tmp_dir}/whole")
    for name in refresh.PROCESSED:
        steps, whole = (spark.read.parquet(f"{tmp_dir}/{run}/processed/{name}") for run in ("steps", "whole"))
        assert steps.count() == whole.count() and steps.exceptAll(whole.select(*steps.columns)).isEmpty()
    again = refresh.export_changes(production, telemetry, f"{tmp_dir}/steps")
    assert again.filter("action != 'kept'").isEmpty()


def test_marts_are_written_at_the_same_time(spark, tmp_dir, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(lake, "write_snapshot", lambda df, path: both.wait() >= 0 and df)
    assert lake.publish_marts(spark, {"a": 3, "b": 5}, tmp_dir)[1] == {"a": 3, "b": 5}
