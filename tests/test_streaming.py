"""Streaming jobs fed in chunks, stopped half-way and resumed from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from petrolake.schemas import PRODUCTION, PUMP_FAILURES, PUMP_SENSORS
from petrolake.streaming import aggregates, pre_failure, upsert
from petrolake.operators import reliability

TRIGGER = {"processingTime": "0 seconds"}


def _feed(spark, chunks, schema, start, landing):
    spark.createDataFrame([], schema).write.parquet(landing)
    query = start()
    for i, rows in enumerate(chunks):
        if i == len(chunks) // 2:
            query.stop()
            query = start()
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        query.processAllAvailable()
    query.stop()


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_production_upsert_keeps_latest_entry_per_well_day(spark, tmp_dir):
    d1, d2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    def row(pid, well, day, oil):
        return (pid, well, day, D(oil), None, None, None, None, None, None)

    chunks = [
        [row(1, 1, d1, "10"), row(2, 2, d1, "20")],
        [row(3, 1, d1, "11"), row(4, None, d1, "99")],
        [row(5, 1, d2, "12")],
        [row(6, 2, d1, "21"), row(7, 1, d1, "13")],
    ]
    table, ckpt, landing = f"{tmp_dir}/t", f"{tmp_dir}/c", f"{tmp_dir}/in"
    _feed(spark, chunks, PRODUCTION,
          lambda: aggregates.start_production_upsert(_stream(spark, PRODUCTION, landing), table, ckpt, TRIGGER),
          landing)
    got = {(r["well_id"], r["date"]): (r["prod_id"], r["oil_ton"])
           for r in aggregates.read_production_upsert(spark, table).collect()}
    assert got == {(1, d1): (7, D("13.00")), (2, d1): (6, D("21.00")), (1, d2): (5, D("12.00"))}


def test_pre_failure_stream_matches_batch_whatever_arrives_first(spark, tmp_dir):
    t0 = dt.datetime(2025, 8, 2, 6, 0)
    def reading(rid, hours, vib):
        return (rid, 10, t0 - dt.timedelta(hours=hours), D("50.00"), D(vib), None, None, None)

    readings = [reading(1, 24, "1.00"), reading(2, 3, "2.00"), reading(3, 0, "9.00"), reading(4, 30, "7.00"),
                reading(5, 1, "4.00")]
    failures = [(100, 10, t0, "Overheat", None), (101, 10, t0 - dt.timedelta(hours=20), "Seal", None)]
    # The second failure arrives first; reading 5 arrives after both failures.
    f_chunks = [[failures[1]], [], [failures[0]], []]
    s_chunks = [[readings[0]], [readings[1], readings[3]], [readings[2]], [readings[4]]]
    state, ckpt = f"{tmp_dir}/state", f"{tmp_dir}/ckpt"
    f_in, s_in = f"{tmp_dir}/f_in", f"{tmp_dir}/s_in"
    spark.createDataFrame([], PUMP_FAILURES).write.parquet(f_in)
    spark.createDataFrame([], PUMP_SENSORS).write.parquet(s_in)

    def start():
        return pre_failure.start_pre_failure(
            _stream(spark, PUMP_FAILURES, f_in), _stream(spark, PUMP_SENSORS, s_in), state, ckpt, TRIGGER
        )

    query = start()
    for i in range(4):
        if i == 2:
            query.stop()
            query = start()
        if f_chunks[i]:
            spark.createDataFrame(f_chunks[i], PUMP_FAILURES).write.mode("append").parquet(f_in)
        spark.createDataFrame(s_chunks[i], PUMP_SENSORS).write.mode("append").parquet(s_in)
        query.processAllAvailable()
    query.stop()

    streamed = sorted(tuple(r) for r in pre_failure.read_pre_failure(spark, state).collect())
    batch = reliability.pre_failure_with_id(
        spark.createDataFrame(failures, PUMP_FAILURES), spark.createDataFrame(readings, PUMP_SENSORS)
    )
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert len(streamed) == 2


def test_zscore_stream_uses_a_fixed_baseline(spark, tmp_dir):
    base = dt.datetime(2025, 9, 1)
    rows = [(i, 1, base + dt.timedelta(hours=i), D("50.00"), D(str(1 + (i % 3))), None, None, None)
            for i in range(30)]
    rows.append((100, 1, dt.datetime(2025, 11, 1), D("50.00"), D("40.00"), None, None, None))
    static = spark.createDataFrame(rows, PUMP_SENSORS)
    baseline = aggregates.zscore_baseline(static)
    out, ckpt, landing = f"{tmp_dir}/out", f"{tmp_dir}/ckpt", f"{tmp_dir}/in"
    _feed(spark, [rows[:10], rows[10:20], rows[20:]], PUMP_SENSORS,
          lambda: aggregates.start_pump_zscore(_stream(spark, PUMP_SENSORS, landing), baseline, out, ckpt, TRIGGER),
          landing)
    got = {r["record_id"]: r["zscore_anomaly"] for r in spark.read.parquet(out).collect()}
    assert len(got) == 31
    assert got[100] == 1 and sum(got.values()) == 1


def test_late_telemetry_updates_its_day_and_compaction_keeps_the_result(spark, tmp_dir):
    from petrolake.operators.production import telemetry_daily
    from petrolake.schemas import WELL_TELEMETRY
    from petrolake.streaming import upsert

    day1 = dt.datetime(2025, 7, 1, 23, 0)
    day2 = dt.datetime(2025, 7, 2, 1, 0)

    def reading(rid, ts, current, p_out):
        return (rid, 5, ts, None, D(current), D("10.00"), D(p_out), None, None, None)

    chunks = [
        [reading(1, day1, "10.00", "100.00")],
        [reading(2, day2, "12.00", "110.00")],
        [reading(3, day1 - dt.timedelta(hours=3), "20.00", "200.00")],  # late, for day 1
        [reading(4, day1, "10.00", "100.00")],  # sent twice, counts twice
    ]
    table, ckpt, landing = f"{tmp_dir}/t", f"{tmp_dir}/c", f"{tmp_dir}/in"
    _feed(spark, chunks, WELL_TELEMETRY,
          lambda: aggregates.start_telemetry_daily(_stream(spark, WELL_TELEMETRY, landing), table, ckpt, TRIGGER),
          landing)
    streamed = sorted(map(tuple, aggregates.read_telemetry_daily(spark, table).collect()))
    everything = spark.createDataFrame([r for c in chunks for r in c], WELL_TELEMETRY)
    assert streamed == sorted(map(tuple, telemetry_daily(everything).collect()))
    day_one = [r for r in streamed if r[1] == dt.date(2025, 7, 1)][0]
    assert day_one[7] == 3  # pump_hours

    upsert.compact(spark, table, aggregates.TELEMETRY_DAILY_SCHEMA, ["well_id", "date"], None, 0, f"{tmp_dir}/compact")
    compacted = aggregates.read_telemetry_daily(spark, f"{tmp_dir}/compact")
    assert sorted(map(tuple, compacted.collect())) == streamed


def test_delivery_delay_stream_counts_each_delivery_once(spark, tmp_dir):
    from petrolake.schemas import DELIVERIES

    def delivery(i, delay, weather):
        return (i, None, None, None, None, None, None, None if delay is None else D(delay), None, weather, None, None)

    chunks = [[delivery(1, "0.00", "Rain"), delivery(2, "2.00", "Rain")],
              [delivery(3, None, "Rain"), delivery(4, "1.00", None)],
              [delivery(5, "-1.00", "Fog")]]
    table, ckpt, landing = f"{tmp_dir}/t", f"{tmp_dir}/c", f"{tmp_dir}/in"
    _feed(spark, chunks, DELIVERIES,
          lambda: aggregates.start_delivery_delay(_stream(spark, DELIVERIES, landing), table, ckpt, TRIGGER),
          landing)
    got = {r["weather_conditions"]: tuple(r)[1:] for r in aggregates.read_delivery_delay(spark, table).collect()}
    assert got == {"Rain": (3, 1, 1.0), "Fog": (1, 0, -1.0)}


def _events(spark, failures, readings):
    return pre_failure.as_events(spark.createDataFrame(failures, PUMP_FAILURES), spark.createDataFrame(readings, PUMP_SENSORS))


def test_state_folded_while_running_gives_the_same_profiles(spark, tmp_dir):
    t0 = dt.datetime(2025, 8, 2, 6, 0)
    readings = [(i, 10 + i % 2, t0 - dt.timedelta(hours=i), D("50.00"), D(i % 7), None, None, None) for i in range(40)]
    failures = [(100 + i, 10 + i % 2, t0 - dt.timedelta(hours=9 * i), "Seal", None) for i in range(4)]
    folded, plain = f"{tmp_dir}/folded", f"{tmp_dir}/plain"
    for epoch in range(5):
        batch = _events(spark, failures[epoch : epoch + 1], readings[epoch::5])
        pre_failure.batch_processor(plain, every=1000)(batch, epoch)
        pre_failure.batch_processor(folded, every=2)(batch, epoch)
        if epoch == 4:
            # As after a restart: the batch that folded is run again.
            pre_failure.batch_processor(folded, every=2)(batch, epoch)
    assert os.listdir(f"{folded}/readings_snapshots") and not os.path.exists(f"{plain}/readings_snapshots")
    expected = reliability.pre_failure_with_id(spark.createDataFrame(failures, PUMP_FAILURES), spark.createDataFrame(readings, PUMP_SENSORS))
    expected = sorted(map(tuple, expected.collect()))
    assert len(expected) == 4
    assert all(sorted(map(tuple, pre_failure.read_pre_failure(spark, s).collect())) == expected for s in (folded, plain))
    # Batches that a snapshot covers aren't read any more; a damaged later one is an error, not a gap.
    os.replace(f"{folded}/partials/epoch=0", f"{tmp_dir}/away")
    assert sorted(map(tuple, pre_failure.read_pre_failure(spark, folded).collect())) == expected
    for name in os.listdir(f"{folded}/partials/epoch=4"):
        if name.endswith(".parquet"):
            with open(f"{folded}/partials/epoch=4/{name}", "wb") as file:
                file.write(b"damaged")
    with pytest.raises(Exception):
        pre_failure.read_pre_failure(spark, folded).collect()


def test_readings_of_a_day_are_stored_in_one_file_however_many_tasks_a_batch_has(spark, tmp_dir):
    readings = [(i, i % 4, dt.datetime(2025, 9, 1 + i % 3), D(1), D(2), None, None, None) for i in range(120)]
    pre_failure.batch_processor(tmp_dir)(_events(spark, [], readings).repartition(8), 0)
    stored = spark.read.parquet(f"{tmp_dir}/readings/epoch=0")
    assert stored.count() == 120 and len(stored.inputFiles()) == 3


def test_upsert_table_folded_while_running_keeps_newest_rows(spark, tmp_dir):
    schema = "k long, v long"
    write = upsert.batch_writer(f"{tmp_dir}/t", schema, ["k"], every=2)
    for epoch in [0, 1, 2, 3, 4, 4, 5]:
        write(spark.createDataFrame([(k, 10 * epoch + k) for k in range(epoch, 7)], schema), epoch)
    assert sorted(map(tuple, upsert.read_latest(spark, f"{tmp_dir}/t", schema, ["k"]).collect())) == [(k, 10 * min(k, 5) + k) for k in range(7)]
