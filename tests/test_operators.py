"""Operators on small hand-built tables, including the awkward rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from petrolake.operators import cleaning, logistics, production, reliability
from petrolake.schemas import DELIVERIES, DRIVERS, PRODUCTION, PUMP_FAILURES, PUMP_SENSORS, WELLS


def _prod(spark, rows):
    full = [(i + 1, w, d, o, None, None, None, h, t, p) for i, (w, d, o, h, t, p) in enumerate(rows)]
    return spark.createDataFrame(full, PRODUCTION)


DAY = dt.date(2025, 7, 1)


def test_clean_production_fills_from_active_medians_and_replaces_outliers(spark):
    oils = [D("10"), D("11"), D("12"), D("13"), D("14"), D("200"), D("0"), None, D("-5")]
    rows = [(1, DAY, o, D("30.00"), None if i % 3 == 0 else D(f"{50 + i}.00"), D("100.00"))
            for i, o in enumerate(oils)]
    out = {r["prod_id"]: r for r in cleaning.clean_production(_prod(spark, rows)).collect()}
    assert len(out) == len(rows)
    # Active oil: 10..14 and 200 -> q1 11.25, q3 13.75, high fence 17.5; the
    # 200 outlier becomes the active median 12.5. Idle rows keep their value.
    assert out[6]["oil_ton"] == 12.5
    assert out[1]["oil_ton"] == 10.0 and out[7]["oil_ton"] == 0.0 and out[8]["oil_ton"] is None
    # Temperature NULLs (rows 1, 4, 7) filled with the median over active rows
    # with a value: rows 2, 3, 5, 6 -> 51, 52, 54, 55 -> 53.
    assert out[1]["temperature"] == 53.0 and out[7]["temperature"] == 53.0
    assert out[9]["downtime_ratio"] == 1.0  # 30 h clipped to one day


def test_clean_production_without_active_rows_only_fills_zero(spark):
    rows = [(1, DAY, D("0"), None, None, None), (1, DAY, None, D("-2.00"), D("50.00"), None)]
    out = cleaning.clean_production(_prod(spark, rows)).orderBy("prod_id").collect()
    assert [r["oil_ton"] for r in out] == [0.0, None]
    assert [r["temperature"] for r in out] == [0.0, 50.0]
    assert [r["pressure"] for r in out] == [0.0, 0.0]
    assert [r["downtime_ratio"] for r in out] == [0.0, 0.0]


def test_value_on_fence_is_not_an_outlier(spark):
    # q1 = 2, q3 = 4 -> fences -1 and 7; 7 stays, 7.01 is an outlier.
    rows = [(1, DAY, D(v), None, None, None) for v in ["1", "2", "3", "4", "5", "7"]]
    fences = cleaning.oil_iqr_fences(_prod(spark, rows)).first()
    assert (fences["q1"], fences["q3"], fences["high"], fences["n_outliers"]) == (2.25, 4.75, 8.5, 0)
    rows.append((1, DAY, D("100"), None, None, None))
    assert cleaning.oil_iqr_fences(_prod(spark, rows)).first()["n_outliers"] == 1


def test_oil_fences_without_active_rows(spark):
    rows = [(1, DAY, D("0"), None, None, None)]
    r = cleaning.oil_iqr_fences(_prod(spark, rows)).first()
    assert (r["n_active"], r["n_outliers"], r["q1"], r["low"]) == (0, 0, None, None)


def test_trim_drops_active_outliers_but_keeps_idle_rows(spark):
    wells = spark.createDataFrame([(1, "W-1", None, None, None, None, "active")], WELLS)
    rows = [(1, DAY, D(v), None, None, None) for v in ["10", "11", "12", "13", "500"]]
    rows += [(1, DAY, None, None, None, None), (2, DAY, D("11"), None, None, None)]
    kept = cleaning.trim_production(_prod(spark, rows), wells)
    oils = sorted((r["oil_ton"] for r in kept.collect()), key=lambda v: (v is None, v))
    assert oils == [D("10.00"), D("11.00"), D("12.00"), D("13.00"), None]


def test_well_kpi_rounds_half_to_even_and_skips_idle_wells(spark):
    wells = spark.createDataFrame(
        [(1, "W-1", None, None, None, None, "active"), (2, "W-2", None, None, None, None, "suspended")], WELLS
    )
    rows = [(1, DAY, D("10"), D("1.00"), None, None), (1, DAY, D("20"), None, None, None),
            (2, DAY, D("0"), D("24.00"), None, None), (None, DAY, D("5"), None, None, None)]
    kpi = production.well_kpi(production.production_detail(_prod(spark, rows), wells)).collect()
    assert len(kpi) == 1
    k = kpi[0]
    assert (k["well_id"], k["avg_oil_ton"], k["total_oil_ton"]) == (1, 15.0, 30.0)
    assert k["avg_downtime_pct"] == 0.0417  # round(1/24, 4), NULL skipped
    assert k["downtime_pct"] == 4.17
    daily_view = production.daily_oil_view(_prod(spark, rows)).first()
    assert daily_view["total_oil_ton"] == D("35.00")  # the NULL well counts in the view


def test_top_k_breaks_ties_by_id_and_allows_fewer_rows(spark):
    df = spark.createDataFrame([(3, "c", 5.0), (1, "a", 5.0), (2, "b", None)], "well_id long, name string, avg_oil_ton double")
    best = production.top_k(df, "avg_oil_ton", 2, ascending=False, tie_col="well_id").collect()
    assert [(r["rank"], r["well_id"]) for r in best] == [(1, 1), (2, 3)]
    worst = production.top_k(df, "avg_oil_ton", 5, ascending=True, tie_col="well_id").collect()
    assert [r["well_id"] for r in worst] == [1, 3, 2]  # NULL ranks last


def test_logistics_keeps_orphans_and_merges_namesakes(spark):
    deliveries = spark.createDataFrame(
        [
            (1, DAY, "A", "S1", "oil", None, D("100.00"), D("0.00"), D("50.00"), "Snow", 1, 7),
            (2, DAY, "A", "S1", "oil", None, D("100.00"), D("2.00"), D("0.00"), "SNOW", 2, None),
            (3, DAY, "A", "S2", "oil", None, D("90.00"), None, D("30.00"), "Snow", 99, 7),
            (4, DAY, "A", "S2", "oil", None, D("90.00"), D("-1.00"), D("45.00"), None, 3, 7),
        ],
        DELIVERIES,
    )
    # Made-up drivers for the test: 1 and 2 share a name, 3 has none.
    drivers = spark.createDataFrame([(1, "Ann Lee", 5, None), (2, "Ann Lee", 3, None), (3, None, 1, None)], DRIVERS)
    vehicles = spark.createDataFrame([(7, "AB-123", None, None)], "vehicle_id long, plate_number string, capacity_ton decimal(8,2), fuel_type string")
    mart = {r["delivery_id"]: r for r in logistics.logistics_enriched(deliveries, drivers, vehicles).collect()}
    assert len(mart) == 4
    assert mart[3]["driver_name"] is None and mart[3]["plate_number"] == "AB-123"
    assert mart[2]["cost_per_km"] is None and mart[2]["is_delayed"] == 1
    assert mart[3]["is_delayed"] == 0 and mart[4]["is_delayed"] == 0
    by_driver = {r["driver_name"]: r for r in logistics.driver_kpi(deliveries, drivers).collect()}
    assert set(by_driver) == {"Ann Lee"}
    assert by_driver["Ann Lee"]["deliveries"] == 2 and by_driver["Ann Lee"]["avg_delay"] == 1.0
    weather = [r["weather_conditions"] for r in logistics.delay_by_weather(deliveries).collect()]
    assert weather == ["SNOW", "Snow"]  # exact text makes distinct groups
    routes = logistics.best_routes(deliveries).collect()
    assert [(r["rank"], r["delivery_id"], r["cost_per_km"]) for r in routes] == [(1, 1, 2.0)]


def test_pre_failure_window_bounds(spark):
    t0 = dt.datetime(2025, 8, 2, 6, 0)
    readings = [
        (1, 10, t0 - dt.timedelta(hours=24), D("50.00"), D("1.00"), None, None, None),  # on the lower bound
        (2, 10, t0 - dt.timedelta(hours=1), D("60.00"), D("3.00"), None, None, None),
        (3, 10, t0, D("70.00"), D("9.00"), None, None, None),  # at the failure instant
        (4, 10, t0 - dt.timedelta(hours=25), D("80.00"), D("9.00"), None, None, None),  # too early
        (5, 11, t0 - dt.timedelta(hours=2), D("90.00"), D("9.00"), None, None, None),  # other pump
        (6, 10, t0 - dt.timedelta(hours=2), None, None, None, None, None),  # NULL measures still count
    ]
    failures = [
        (100, 10, t0, "Overheat", None),
        (101, 10, t0, "Overheat", None),  # recorded twice
        (102, 10, t0 - dt.timedelta(hours=23), "Seal", None),  # overlapping window
        (103, 12, t0, "Seal", None),  # no readings
        (104, None, t0, "Seal", None),
    ]
    sensors = spark.createDataFrame(readings, PUMP_SENSORS)
    fails = spark.createDataFrame(failures, PUMP_FAILURES)
    out = reliability.pre_failure_with_id(fails, sensors).orderBy("failure_id").collect()
    assert [r["failure_id"] for r in out] == [100, 101, 102]
    assert (out[0]["avg_vibration"], out[0]["max_vibration"], out[0]["avg_temperature"]) == (2.0, 3.0, 55.0)
    assert out[0][1:] == out[1][1:]
    # Window [t0 - 47h, t0 - 23h) holds readings 1 and 4.
    assert (out[2]["avg_vibration"], out[2]["max_vibration"]) == (5.0, 9.0)


def test_pump_risk_formula(spark):
    flags = spark.createDataFrame(
        [(1, D("2.00"), D("80.00"), 1), (1, D("4.00"), D("80.00"), 0), (2, D("8.00"), D("40.00"), 0),
         (None, D("99.00"), D("99.00"), 1)],
        "pump_id long, vibration decimal(5,2), temperature decimal(5,2), is_anomaly int",
    )
    risk = {r["pump_id"]: r for r in reliability.pump_risk(flags).collect()}
    assert set(risk) == {1, 2}
    expected = 0.5 * 0.5 + 0.3 * 4 / (8 + 1e-6) + 0.2 * 80 / (80 + 1e-6)
    assert risk[1]["risk_score"] == round(expected, 4)
    simple = reliability.pump_risk_simple(flags).collect()
    assert [r["pump_id"] for r in simple] == [1, 2]
    assert simple[0]["risk_score"] == round(0.6 * 0.5 + 0.4 * 0.5, 3)


def test_pump_hours_default_and_downtime_fallback(spark):
    from petrolake.operators import flow_model as fm
    from petrolake.schemas import WELL_TARGETS, WELL_TELEMETRY

    d1, d2 = DAY, DAY + dt.timedelta(days=1)
    targets = spark.createDataFrame([(1, d1, D("10.00")), (1, d1, D("10.00")), (1, d2, D("12.00"))], WELL_TARGETS)
    ts = dt.datetime(2025, 7, 1, 5, 0)
    telemetry = spark.createDataFrame(
        [(1, 1, ts, None, D("10.00"), None, D("100.00"), None, None, None),
         (2, 1, ts, None, None, None, D("120.00"), None, None, None)], WELL_TELEMETRY)
    prod = _prod(spark, [(1, d1, D("9"), D("2.00"), None, D("90.00")),
                         (1, d2, D("9"), D("6.00"), None, D("95.00"))])
    rows = {r["date"]: r for r in fm.flow_features(targets, telemetry, prod).collect()}
    # d1: 2 readings x 1 production row x 2 identical plan rows; d2: no telemetry.
    assert rows[d1]["pump_hours"] == 4 and rows[d2]["pump_hours"] == 0
    assert rows[d1]["avg_pressure"] == 110.0 and rows[d2]["avg_pressure"] == 95.0
    assert rows[d1]["power_kw"] == 1.0  # mean of 10 x 100 / 1000 over readings with both values
    fallback = {r["date"]: r for r in fm.flow_features(targets, telemetry, prod, hours_from_downtime=True).collect()}
    assert fallback[d1]["pump_hours"] == 4 and fallback[d2]["pump_hours"] == 18


def test_typed_loading_and_source_views(spark, sf001):
    from petrolake.sources.tables import cast_to_schema, load_typed, register_sources

    wells = load_typed(spark, [(1, "W-1", None, None, None, None, "active")], "wells")
    assert wells.schema["well_id"].dataType.simpleString() == "bigint"
    text = spark.createDataFrame(
        [("7", "3", "2025-07-02", "12.5", None, None, None, "x", None, None)],
        "prod_id string, well_id string, date string, oil_ton string, gas_m3 string, water_m3 string, "
        "energy_kwh string, downtime_hours string, temperature string, pressure string",
    )
    row = cast_to_schema(text, "production").first()
    assert (row["prod_id"], row["date"], row["oil_ton"], row["downtime_hours"]) == (7, DAY + dt.timedelta(days=1), D("12.50"), None)
    register_sources(spark, sf001, ["wells"])
    assert spark.sql("SELECT count(*) FROM wells").first()[0] > 0


def test_integrity_report_counts_planted_violations(spark):
    from petrolake.operators.quality import integrity_check
    from petrolake.schemas import SOURCE_SCHEMAS

    empty = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    wells = spark.createDataFrame(
        [(1, "W-1", None, None, None, None, None), (1, "W-1b", None, None, None, None, None),
         (2, "W-2", None, None, None, None, None)], WELLS)
    prod = _prod(spark, [(1, DAY, D("1"), None, None, None), (9, DAY, D("1"), None, None, None),
                         (None, DAY, D("1"), None, None, None)])
    report = {(r["table_name"], r["rule"], r["column_name"]): r["violations"]
              for r in integrity_check({**empty, "wells": wells, "production": prod}).collect()}
    assert len(report) == 18
    assert report[("wells", "primary_key", "well_id")] == 2  # both rows of the repeated key
    assert report[("production", "foreign_key", "well_id")] == 1  # well 9; NULL is not checked
    assert report[("production", "primary_key", "prod_id")] == 0
    assert report[("pumps", "foreign_key", "well_id")] == 0


def test_daily_rollups_skip_null_dates_and_sum_all_null_to_zero(spark):
    rows = [(1, DAY, None, None, None, None), (1, DAY, None, D("12.00"), None, None)]
    clean = cleaning.clean_production(_prod(spark, rows))
    daily = cleaning.daily_production(clean.unionByName(clean.limit(1).withColumn("date", F.lit(None).cast("date"))))
    out = daily.collect()
    assert len(out) == 1
    assert (out[0]["total_oil_ton"], out[0]["total_gas_m3"], out[0]["avg_downtime_ratio"]) == (0.0, 0.0, 0.25)
