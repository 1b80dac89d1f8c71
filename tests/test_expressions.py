"""Expression semantics: rounding, exact medians, NULL/NaN handling, bins."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petrolake.functions.exprs import (
    clip,
    clipped_downtime_ratio,
    cost_per_km,
    equal_width_bin,
    guarded_corr,
    is_active,
    round_half_even,
    to_number,
)
from petrolake.functions.stats import exact_quantile, spread_quantiles, value_at_rank, value_counts


def test_round_half_even_scales_first(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (0.545,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 0.12, 0.55, 2.5, None]
    assert df.select(round_half_even("x", 0)).collect()[3][0] == 2.0


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert df.agg(F.median("x")).first()[0] == 3.0
    assert exact_quantile(df, "x", 0.5) == 3.0


def test_to_number_turns_text_and_nan_into_null(spark):
    df = spark.createDataFrame([("1.5",), ("abc",), ("NaN",), (None,)], "x string")
    assert [r[0] for r in df.select(to_number("x")).collect()] == [1.5, None, None, None]


def test_active_treats_null_and_negative_as_idle(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("0.00"),), (Decimal("-2.00"),), (None,)],
                               "oil decimal(10,2)")
    assert [r[0] for r in df.select(is_active("oil")).collect()] == [True, False, False, False]


def test_clip_keeps_null_and_downtime_ratio_fills_zero(spark):
    df = spark.createDataFrame([(30.0,), (-3.0,), (12.0,), (None,)], "h double")
    assert [r[0] for r in df.select(clip("h", 0.0, 24.0)).collect()] == [24.0, 0.0, 12.0, None]
    assert [r[0] for r in df.select(clipped_downtime_ratio("h")).collect()] == [1.0, 0.0, 0.5, 0.0]


def test_cost_per_km_is_exact_decimal_half_away_from_zero(spark):
    rows = [(Decimal("1.00"), Decimal("0.80")), (Decimal("10.05"), Decimal("10.00")),
            (Decimal("5.00"), Decimal("0.00")), (None, Decimal("1.00"))]
    df = spark.createDataFrame(rows, "c decimal(10,2), d decimal(8,2)")
    # 1/0.8 = 1.25 exactly; 10.05/10 = 1.005 rounds up to 1.01 (a double
    # division would give 1.0049999... and round down).
    assert [r[0] for r in df.select(cost_per_km("c", "d")).collect()] == [1.25, 1.01, None, None]


def test_guarded_corr_is_null_when_undefined(spark):
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    with_null = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None)], "x double, y double")
    assert const.agg(guarded_corr("x", "y")).first()[0] is None
    assert single.agg(guarded_corr("x", "y")).first()[0] is None
    assert with_null.agg(guarded_corr("x", "y")).first()[0] == pytest.approx(1.0)


def _bins_by_definition(values, n=5):
    vals = [v for v in values if v is not None]
    m, mx = min(vals), max(vals)
    w = (mx - m) / n
    out = []
    for v in values:
        if v is None:
            out.append(None)
        elif m == mx:
            out.append(n // 2)
        else:
            out.append(sum(1 for i in range(1, n) if v > m + i * w))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 40).map(lambda i: i / 4)), min_size=1, max_size=30).filter(
    lambda xs: any(x is not None for x in xs)))
def test_equal_width_bins_are_right_closed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    stats = df.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    got = [r[0] for r in df.crossJoin(stats).select(equal_width_bin("x", "lo", "hi", 5)).collect()]
    assert got == _bins_by_definition(values)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60), st.floats(0, 1))
def test_exact_quantile_matches_numpy_under_refinement(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    # A tiny collect limit forces the bucket refinement path.
    got = exact_quantile(df, "x", p, buckets=4, collect_limit=3)
    assert got == pytest.approx(float(np.quantile(np.array(values), p)), rel=1e-9, abs=1e-9)


def test_value_at_rank_handles_ties_and_longs(spark):
    values = [5, 5, 5, 1, 9, 9, -3, 2**62, -(2**62)]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    ordered = sorted(values)
    for r in range(len(values)):
        assert value_at_rank(df, "x", r, buckets=2, collect_limit=2) == ordered[r]


def test_day_bucket_ignores_session_zone(spark):
    from petrolake.functions.exprs import day_number

    df = spark.createDataFrame([(dt.datetime(2025, 7, 1, 23, 59),)], "ts timestamp_ntz")
    assert df.select(day_number("ts")).first()[0] == (dt.date(2025, 7, 1) - dt.date(1970, 1, 1)).days


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-50, 50)), st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False))),
                min_size=1, max_size=40), st.floats(0, 1))
def test_exact_quantiles_both_paths_agree_with_numpy(spark, rows, p):
    from petrolake.functions.stats import exact_quantiles

    df = spark.createDataFrame(rows, "a long, b double")
    small = exact_quantiles(df, ["a", "b"], p)
    large = exact_quantiles(df, ["a", "b"], p, collect_limit=0, buckets=3)
    for i, c in enumerate(["a", "b"]):
        vals = [r[i] for r in rows if r[i] is not None]
        want = None if not vals else float(np.quantile(np.array(vals, dtype=float), p))
        for got in (small[c], large[c]):
            assert (got is None and want is None) or got == pytest.approx(want, rel=1e-9, abs=1e-9)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-20, 20), min_size=2, max_size=40), st.data())
def test_value_at_rank_returns_the_next_value_from_the_same_passes(spark, values, data):
    rank = data.draw(st.integers(0, len(values) - 1))
    df = spark.createDataFrame([(v,) for v in values], "x long")
    ordered = sorted(values)
    got = value_at_rank(df, "x", rank, buckets=3, collect_limit=2, with_next=True)
    assert got[0] == ordered[rank]
    assert got[1] == (ordered[rank + 1] if rank + 1 < len(values) else None)


def test_quantiles_are_found_in_narrowing_ranges(spark):
    rng = np.random.default_rng(2)
    a = np.r_[rng.normal(size=500).round(1), 1e9 + rng.normal(size=501)]  # far apart, with repeats
    df = spark.createDataFrame([(float(x), float(-x), None) for x in a], "a double, b double, none double")
    counts = value_counts(df, {c: F.col(c) for c in df.columns}).cache()
    for p in (0.5, 0.25):
        got = spread_quantiles(counts, df.columns, p, buckets=8, most=20)
        assert got["a"] == pytest.approx(np.quantile(a, p)) and got["b"] == pytest.approx(np.quantile(-a, p))
        assert got["none"] is None


def test_both_values_around_a_quantile_are_found_in_the_same_passes(spark):
    counts = spark.range(1000).selectExpr("'x' AS measure", "double(id * id) AS value", "1L AS times").localCheckpoint()
    context = spark.sparkContext
    context.setJobGroup("quantile", "one quantile")
    found = spread_quantiles(counts, ["x"], 0.5, buckets=50, most=30)
    jobs = context.statusTracker().getJobIdsForGroup("quantile")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert found == {"x": (499**2 + 500**2) / 2}
    # The range, the bucket and the values, each with one shuffle.
    assert len(jobs) <= 6
