"""One flow-model run on the regular tables: comparison laws, the
prediction mart, and rescoring with the saved model."""

from __future__ import annotations

import math
import os
import threading

import pytest
from pyspark.sql import functions as F

from petrolake.operators import flow_model as fm
from petrolake.plans import flow


@pytest.fixture(scope="module")
def run(spark, sf001):
    return flow.prepare(spark, sf001)


def test_comparison_laws(run):
    rows = {r["model"]: r for r in run.comparison().collect()}
    assert set(rows) == {fm.LINEAR, fm.FOREST}
    assert sum(r["chosen"] for r in rows.values()) == 1
    for r in rows.values():
        assert r["rmse"] >= r["mae"] >= 0


def test_split_size(run):
    n = run.features.count()
    assert run.split.filter(F.col("split") == "test").count() == math.ceil(0.25 * n)


def test_predictions_cover_every_feature_row_and_rescore_reproduces_them(spark, sf001, run, tmp_dir):
    name = run.chosen_name()
    preds = flow.predictions(run, name)
    assert preds.count() == run.features.count()
    assert preds.filter(F.col(fm.FLOW_LABEL).isNull() & F.col("error").isNotNull()).count() == 0
    flow.save_model(run, name, tmp_dir)
    metrics = flow.read_metrics(spark, tmp_dir).first()
    assert metrics["model"] == name
    again = flow.rescore(spark, sf001, tmp_dir)
    joined = preds.alias("a").join(
        again.alias("b"), F.expr("a.well_id <=> b.well_id AND a.date <=> b.date AND a.daily_oil_ton <=> b.daily_oil_ton")
    )
    assert joined.count() == preds.count()
    diff = joined.agg(F.max(F.abs(F.col("a.predicted_oil_ton") - F.col("b.predicted_oil_ton")))).first()[0]
    assert diff == pytest.approx(0.0, abs=1e-9)


def test_rescore_without_a_saved_model_fails(spark, sf001, tmp_dir):
    with pytest.raises(Exception):
        flow.rescore(spark, sf001, f"{tmp_dir}/none").count()


def test_rescore_with_an_incomplete_model_fails(spark, sf001, run, tmp_dir):
    flow.save_model(run, fm.FOREST, tmp_dir)
    os.rename(f"{tmp_dir}/{fm.FOREST}/part-3", f"{tmp_dir}/part-3")
    with pytest.raises(Exception, match="part-3"):
        flow.rescore(spark, sf001, tmp_dir)


def test_both_models_are_fitted_at_the_same_time(spark, sf001, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(fm, "fit_linear", lambda train: both.wait() >= 0 and "linear")
    monkeypatch.setattr(fm, "fit_forest", lambda train: both.wait() >= 0 and "forest")
    assert flow.prepare(spark, sf001).models == {fm.LINEAR: "linear", fm.FOREST: "forest"}
