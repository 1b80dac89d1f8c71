"""Model invariants: isolation forest, hashed split, least squares, forest."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from petrolake.operators import flow_forest, reliability
from petrolake.operators import flow_model as fm
from petrolake.operators.iforest import average_path_length, grow_tree, isolation_forest_flags, pack_forest, path_lengths


def _points(spark, n=1500, planted=15, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[:planted] += 12.0  # far outside the cloud in every feature
    rows = [(i, *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "record_id long, a double, b double, c double")


def test_average_path_length():
    assert list(average_path_length(np.array([0, 1, 2]))) == [0.0, 0.0, 1.0]
    c256 = average_path_length(np.array([256.0]))[0]
    assert c256 == pytest.approx(2 * (math.log(255) + 0.5772156649015329) - 2 * 255 / 256)


def test_path_lengths_follow_every_tree_to_its_leaf():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    trees = [grow_tree(x[rng.permutation(300)[:size]], rng, 5) for size in (32, 20, 1)]
    x[0, 1], x[1] = math.nan, math.inf

    def walk(row, tree, node=0):
        if tree["feature"][node] < 0:
            return tree["depth"][node] + average_path_length(np.array([float(tree["size"][node])]))[0]
        less = row[tree["feature"][node]] < tree["threshold"][node]
        return walk(row, tree, tree["left" if less else "right"][node])

    nodes = [pd.DataFrame({"tree": i, "node": range(len(t["feature"])), **t}) for i, t in enumerate(trees)]
    expected = [sum(walk(row, tree) for tree in trees) / 3 for row in x]
    assert path_lengths(x, pack_forest(pd.concat(nodes))) == pytest.approx(expected, abs=1e-12)


def test_isolation_forest_flags_planted_outliers_repeatably(spark):
    df = _points(spark)
    flags = isolation_forest_flags(df, ["a", "b", "c"]).orderBy("record_id").collect()
    flagged = {r["record_id"] for r in flags if r["iso_anomaly"] == 1}
    assert len(flags) == 1500
    assert len(flagged) <= 150
    assert len(flagged) >= 140
    assert set(range(15)) <= flagged
    again = isolation_forest_flags(df.repartition(5), ["a", "b", "c"]).collect()
    assert {r["record_id"] for r in again if r["iso_anomaly"] == 1} == flagged


def _features(spark, n=101):
    base = dt.date(2025, 7, 1)
    rows = [(i % 7, base + dt.timedelta(days=i // 7), float(i)) for i in range(n)]
    rows.append((None, None, None))  # NULL key fields still get a split
    return spark.createDataFrame(rows, "well_id long, date date, daily_oil_ton double")


def test_split_has_exact_size_and_ignores_layout(spark):
    df = _features(spark)
    n = df.count()
    split = fm.assign_split(df)
    test = {(r["well_id"], r["date"]) for r in split.filter(F.col("split") == "test").collect()}
    assert len(test) == math.ceil(0.25 * n)
    shuffled = fm.assign_split(df.repartition(4).orderBy(F.rand(3)))
    assert {(r["well_id"], r["date"]) for r in shuffled.filter(F.col("split") == "test").collect()} == test
    # The split depends on the key, not on the label.
    relabeled = fm.assign_split(df.withColumn("daily_oil_ton", F.col("daily_oil_ton") * 3))
    assert {(r["well_id"], r["date"]) for r in relabeled.filter(F.col("split") == "test").collect()} == test


def _flow_rows(spark, n=240, nonlinear=False, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 10, size=(n, 4))
    if nonlinear:
        y = 100 + 40 * np.sin(x[:, 0]) + 5 * (x[:, 1] > 5)
    else:
        y = 3 + 2 * x[:, 0] - x[:, 1] + 0.5 * x[:, 2] + 0.1 * x[:, 3] + rng.normal(0, 0.1, n)
    base = dt.date(2025, 7, 1)
    rows = [(i, base, float(y[i]), *map(float, x[i]), "test" if i % 4 == 0 else "train") for i in range(n)]
    df = spark.createDataFrame(
        rows,
        "well_id long, date date, daily_oil_ton double, avg_pressure double, avg_temperature double, "
        "power_kw double, pump_hours double, split string",
    )
    return fm.impute(df, {f: 0.0 for f in fm.FEATURES}), x, y


def test_linear_model_matches_least_squares(spark):
    imputed, x, y = _flow_rows(spark)
    model = fm.fit_linear(fm.training_rows(imputed))
    train = np.array([i % 4 != 0 for i in range(len(y))])
    design = np.column_stack([np.ones(train.sum()), x[train]])
    coef, *_ = np.linalg.lstsq(design, y[train], rcond=None)
    got = dict(fm.linear_coefficients(model))
    assert got["intercept"] == pytest.approx(coef[0], abs=1e-6)
    for i, f in enumerate(fm.FEATURES):
        assert got[f] == pytest.approx(coef[i + 1], abs=1e-6)


def test_forest_beats_the_mean_and_stays_in_label_range(spark):
    imputed, x, y = _flow_rows(spark, nonlinear=True)
    model = fm.fit_forest(fm.training_rows(imputed), trees=30)
    scored = fm.predict(model, imputed).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert scored.predicted_oil_ton.between(train.daily_oil_ton.min(), train.daily_oil_ton.max()).all()
    mean_mae = (test.daily_oil_ton - train.daily_oil_ton.mean()).abs().mean()
    assert test.abs_error.mean() < mean_mae


def test_medians_of_all_features_are_found_together(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(20_001, 2)).tolist()
    rows = spark.createDataFrame([(a, b, None, i % 5) for i, (a, b) in enumerate(x)], "a double, b double, c double, d long")
    features = rows.toDF(*fm.FEATURES).localCheckpoint()
    context = spark.sparkContext
    context.setJobGroup("medians", "medians of all features")
    medians = fm.feature_medians(features)
    jobs = context.statusTracker().getJobIdsForGroup("medians")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert [medians[f] for f in fm.FEATURES] == [*np.median(x, axis=0), None, 2.0]
    # A few passes over the rows in all, not a few for every feature.
    assert len(jobs) <= 12


def test_equal_keys_keep_their_order():
    keys = np.random.default_rng(5).integers(0, 50, 4000)
    order, ordered = flow_forest.stable_order(keys)
    assert (order == np.argsort(keys, kind="stable")).all() and (ordered == keys[order]).all()


def test_rows_are_summed_by_cell_before_they_leave_a_task():
    cuts = [[1.5], [0.5, 2.5]]
    columns = {
        "label": pa.array([10, 20, 30, 40]),
        # Per row, one hash for each of two trees.
        "draws": pa.array([[5, 0], [15, 15], [25, 0], [0, 5]]),
        "a": pa.array([1.0, 1.0, 2.0, -np.inf]),
        "b": pa.array([0.0, 0.0, 3.0, np.nan]),
    }
    rows = pa.RecordBatch.from_pydict(columns)
    sums = flow_forest.draw_rows(iter([rows[:3], rows[3:]]), [7, 8], np.array([1, 11, 21]), cuts)
    assert [row for batch in sums for row in zip(*batch.to_pydict().values())] == [
        (7, 0, 3, 10 + 2 * 20), (7, 5, 3, 3 * 30), (8, 0, 2, 2 * 20), (8, 2, 1, 40)
    ]
    held = [pa.RecordBatch.from_pydict({"cell": [c, 4], "n": [1, 2], "total": [5, c]}) for c in (9, 4)]
    assert [x.tolist() for x in flow_forest.joined_cells(iter(held))] == [[4, 9], [5, 1], [18, 5]]


def test_a_tree_on_all_cells_fits_every_cell():
    rng = np.random.default_rng(1)
    bins = rng.permutation(np.stack(np.meshgrid(*[range(6)] * 3), -1).reshape(-1, 3)).astype(np.int16)
    rows = rng.integers(1, 5, len(bins))
    values = rng.integers(0, 10**9, len(bins))
    nodes = flow_forest.grow_tree(bins, rows, rows * values, 30)
    tree = pd.Series(nodes)
    assert (flow_forest.leaf_values(tree, bins) == values).all()
    assert len(nodes["value"]) == 2 * len(bins) - 1
    # The first split lowers the squared error the most.
    def error(part):
        mean = np.average(values[part], weights=rows[part])
        return (rows[part] * (values[part] - mean) ** 2).sum()

    errors = {(f, b): error(bins[:, f] <= b) + error(bins[:, f] > b) for f in range(3) for b in range(5)}
    assert min(errors, key=errors.get) == (nodes["feature"][0], nodes["bin"][0])


def test_trees_grow_from_cells_however_many_rows_there_are(spark):
    rows = spark.range(60_000).select(
        F.col("id").alias("well_id"), F.lit(dt.date(2025, 7, 1)).alias("date"), (F.col("id") % 7 + F.col("id") % 3).alias(fm.FLOW_LABEL),
        (F.col("id") % 7).alias("avg_pressure"), (F.col("id") % 3).alias("avg_temperature"), F.lit(1.0).alias("power_kw"),
        F.lit(24).alias("pump_hours"), F.lit("train").alias("split"),
    )
    imputed = fm.impute(rows, {f: 0.0 for f in fm.FEATURES})
    forest = fm.fit_forest(fm.training_rows(imputed))
    trees = spark.read.parquet(*forest.parts)
    assert trees.count() == 100 and trees.agg(F.max(F.size("value"))).first()[0] <= 2 * 21 - 1
    assert fm.predict(forest, imputed).agg(F.max("abs_error")).first()[0] < 1e-9


def test_choose_prefers_forest_on_tie_or_null(spark):
    rows = [("linear_regression", 1.0, 1.0, 0.5), ("random_forest", 1.0, 1.0, 0.5)]
    df = spark.createDataFrame(rows, "model string, mae double, rmse double, r2 double")
    chosen = {r["model"]: r["chosen"] for r in fm.choose(df).collect()}
    assert chosen == {"linear_regression": False, "random_forest": True}
    rows = [("linear_regression", 1.0, 1.0, 0.9), ("random_forest", 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "model string, mae double, rmse double, r2 double")
    assert {r["model"]: r["chosen"] for r in fm.choose(df).collect()}["random_forest"] is True


def test_no_readings_give_no_flags(spark, sf001):
    none = spark.read.parquet(f"{sf001}/pump_sensors.parquet").limit(0)
    assert reliability.scored_readings(none).count() == 0
    assert isolation_forest_flags(none, ["temperature", "vibration"]).count() == 0
