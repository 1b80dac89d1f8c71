"""The nightly jobs on the smallest tables: export, rerun, failure handling."""

from __future__ import annotations

import os
import shutil

import pytest

from petrolake.plans import refresh
from petrolake.sources import lake
from petrolake.sources.tables import SchemaMismatch
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


def _content(spark, root):
    out = {}
    for zone in ("raw", "processed"):
        for name in sorted(os.listdir(f"{root}/{zone}")):
            df = spark.read.parquet(f"{root}/{zone}/{name}")
            out[(zone, name)] = sorted(map(tuple, df.collect()), key=repr)
    return out


def test_export_rerun_converges(spark, sf0001, tmp_dir):
    first = sorted(map(tuple, refresh.export_lake(spark, sf0001, tmp_dir).collect()))
    before = _content(spark, tmp_dir)
    second = sorted(map(tuple, refresh.export_lake(spark, sf0001, tmp_dir).collect()))
    assert first == second
    assert _content(spark, tmp_dir) == before
    zones = {(z, d) for z, d, _, _ in first}
    assert len(zones) == 14
    processed = {d: (rows, parts) for z, d, rows, parts in first if z == "processed"}
    assert processed["production"][0] == spark.read.parquet(f"{sf0001}/production.parquet").count()


def test_export_failure_stops_before_marts(spark, sf0001, tmp_dir):
    src = f"{tmp_dir}/src"
    shutil.copytree(sf0001, src, ignore=shutil.ignore_patterns("pump_failures.parquet"))
    lake_root = f"{tmp_dir}/lake"
    with pytest.raises(SchemaMismatch):
        refresh.nightly_refresh(spark, src, lake_root)
    assert lake.current_version(spark, f"{lake_root}/marts") is None
    assert not os.path.exists(f"{lake_root}/raw")  # schemas are checked before any write


def test_refresh_marts_publishes_nine_marts_and_files(spark, sf0001, tmp_dir):
    rows = dict(map(tuple, refresh.refresh_marts(spark, sf0001, tmp_dir).collect()))
    assert len(rows) == 9
    root = f"{tmp_dir}/marts"
    for name, n in rows.items():
        assert lake.read_mart(spark, root, name).count() == n
    for name in refresh.MART_FILES:
        assert spark.read.parquet(f"{tmp_dir}/files/{name}").count() == rows[name]
    assert rows["mart_failures"] == spark.read.parquet(f"{sf0001}/pump_failures.parquet").count()
