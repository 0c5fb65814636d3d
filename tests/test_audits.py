"""Hand-worked cases of the audits, the forecast, backfills and rollup repairs."""

from __future__ import annotations

import os

from meterflow.operators import audits, rollups
from meterflow.plans import jobs
from meterflow.plans.warehouse import Warehouse, read_history_export, read_messages
from meterflow.sources import store
from helpers import naive, readings_df, utc

A, B = "10000000000", "20000000001"


def _power(spark, rows):
    return readings_df(spark, [(m, t, p, None, None, None, e) for m, t, p, e in rows])


def test_spikes_exceed_the_meters_own_band_median(spark):
    rows = _power(spark, [(A, "2024-01-01 11:00", 10.0, None), (A, "2024-01-01 12:00", 20.0, None),
                          (A, "2024-01-01 13:00", 30.0, None), (A, "2024-01-01 14:00", 130.0, None),
                          (A, "2024-01-01 02:00", 130.0, None), (A, "2024-01-01 15:00", None, None),
                          (B, "2024-01-01 11:00", 0.0, None), (B, "2024-01-01 12:00", 0.0, None),
                          (B, "2024-01-01 13:00", 9.0, None)])
    got = audits.power_spikes(rows).collect()
    assert [(r.meter_id, r.timestamp, r.band, r.band_median, r.times_median) for r in got] == [
        (A, naive("2024-01-01 14:00"), "day", 25.0, 5.2)]
    assert audits.power_spikes(rows, multiple=6).count() == 0


def test_forecast_is_the_mean_of_the_same_hour_in_earlier_weeks(spark):
    rows = _power(spark, [(A, "2024-01-01 10:00", 100.0, None), (A, "2024-01-08 10:00", 300.0, None),
                          (A, "2024-01-15 10:00", None, None), (B, "2024-01-14 09:00", 50.0, None)])
    got = {(r.meter_id, str(r.hour)): (r.forecast_w, r.weeks, r.actual_w)
           for r in audits.load_forecast(rollups.rollup_hourly(rows), "2024-01-21T23:00:00+00:00").collect()}
    assert got == {(A, "2024-01-08 10:00:00"): (100.0, 1, 300.0), (A, "2024-01-15 10:00:00"): (200.0, 2, None),
                   (A, "2024-01-22 10:00:00"): (200.0, 2, None), (B, "2024-01-21 09:00:00"): (50.0, 1, None)}


def test_register_against_power_across_months_and_blocks(spark):
    rows = _power(spark, [(A, "2024-01-31 22:00", 1000.0, 5.0), (A, "2024-01-31 23:00", 1000.0, 6.0),
                          (A, "2024-02-01 01:00", 1000.0, None), (A, "2024-02-02 01:00", 0.0, 4.0),
                          (A, "2024-02-02 02:00", 500.0, 3.5), (B, "2024-01-05 00:00", 100.0, None)])
    got = {(r.meter_id, str(r.month)): tuple(r)[2:] for r in audits.register_reconciliation(rows).collect()}
    assert got == {(A, "2024-01-01 00:00:00"): (1.0, 1.0, 0, 2), (A, "2024-02-01 00:00:00"): (-2.5, 2.5, 2, 3),
                   (B, "2024-01-01 00:00:00"): (None, 0.0, 0, 1)}
    # In a zone two hours ahead, 22:00 UTC already starts February.
    shifted = audits.register_reconciliation(rows, tz="Africa/Kigali").where(f"meter_id = '{A}'").collect()
    assert [(str(r.month), r.register_kwh, r.falls, r.readings) for r in shifted] == [("2024-01-31 22:00:00", -1.5, 2, 5)]


def test_delays_are_exact_percentiles_and_count_what_misses_a_refresh(spark):
    arrivals = [(utc("2024-01-10 12:00:00"), utc(f"2024-01-10 12:00:0{s}")) for s in (1, 2, 3)]
    arrivals += [(utc("2024-01-10 12:00:05"), utc("2024-01-10 12:00:04.500000")),
                 (utc("2024-01-02 12:00:00"), utc("2024-01-10 12:00:00")), (None, utc("2024-01-10 12:00:00"))]
    got = audits.feed_delay_report(spark.createDataFrame(arrivals, "timestamp timestamp, received_at timestamp")).collect()
    assert [tuple(r)[1:] for r in got] == [(5, 1, 2.0, 691200.0, 691200.0, 1, 1, 0)]


def test_backfill_adds_only_new_keys(spark, scratch):
    path = f"{scratch}/live"
    store.append_readings(_power(spark, [(A, "2024-01-01 10:00", None, 1.0)]), path)
    batch = _power(spark, [(A, "2024-01-01 10:00", 7.0, 9.0), (A, "2024-01-02 10:00", 1.0, 2.0), (A, "2024-01-02 10:00", 1.0, 2.0)])
    first = store.backfill_readings(spark, batch, path, f"{scratch}/first").collect()
    assert sorted((str(r.timestamp), r.power, r.added) for r in first) == [
        ("2024-01-01 10:00:00", None, False), ("2024-01-02 10:00:00", 1.0, True)]
    again = store.backfill_readings(spark, batch, path, f"{scratch}/again")
    assert again.count() == 2 and again.where("added").count() == 0


def test_repair_corrects_missing_and_changed_buckets_once(spark, scratch):
    path = f"{scratch}/hourly"
    early = _power(spark, [(A, "2024-01-01 10:00", 10.0, 1.0), (B, "2024-01-01 10:00", 10.0, None)])
    rollups.rebuild_rollup(spark, early, path, "1 hour")
    rows = early.unionByName(_power(spark, [(A, "2024-01-01 10:30", 30.0, 1.0), (A, "2024-01-03 10:00", 5.0, None)]))
    found = rollups.repair_rollup(spark, rows, path, "1 hour", f"{scratch}/found").collect()
    assert sorted((r.problem, str(r.bucket), r.avg_power) for r in found) == [
        ("changed", "2024-01-01 10:00:00", 20.0), ("missing", "2024-01-03 10:00:00", 5.0)]
    stored = rollups.read_rollup(spark, path).select(*rollups.ROLLUP_COLUMNS).collect()
    assert sorted(map(str, stored)) == sorted(map(str, rollups.rollup_hourly(rows).collect()))
    assert rollups.repair_rollup(spark, rows, path, "1 hour", f"{scratch}/again").count() == 0


def test_row_orders_hold_the_same_series(spark, scratch):
    rows = _power(spark, [(A, "2024-01-01 10:00", 10.0, 1.0), (B, "2024-01-01 10:00", 10.0, None)])
    store.append_readings(rows, f"{scratch}/table")
    table = store.read_stored(spark, f"{scratch}/table")
    got = jobs.compaction_order_benchmark(spark, table, f"{scratch}/orders", A, "2024-01-01T12:00:00+00:00").collect()
    assert [(r.row_order, r.rows_returned) for r in got] == [("newest_first", 1)] * 3 + [("by_meter", 1)] * 3
    assert all(r.total_bytes > 0 and r.execution_time_ms > 0 for r in got)


def test_rebuilding_over_an_earlier_run_gives_the_same_tables(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    inputs = read_history_export(spark, f"{folder}/readings.parquet"), read_messages(spark, f"{folder}/meter_messages.parquet")
    runs = [sorted(map(tuple, jobs.full_rebuild(Warehouse(spark, scratch), *inputs, jobs.SERIES_METER, jobs.AS_OF).collect()))
            for _ in range(2)]
    assert runs[0] == runs[1] and all(rows > 0 for _, rows in runs[0])
