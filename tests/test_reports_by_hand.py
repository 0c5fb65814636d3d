"""Reports and per-meter figures against results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from helpers import naive, readings_df, utc
from meterflow.operators import benchmark, dashboard, energy, reports, rollups
from meterflow.operators.rollups import POLICIES

TIMINGS = "query_name string, layout string, compressed boolean, execution_time_ms double"
SIZES = "snapshot_id long, hypertable_name string, phase string, taken_at timestamp, total_bytes long"


def rows(df):
    return [tuple(r) for r in df.collect()]


def timings(spark):
    return spark.createDataFrame([
        ("Query 1: hourly", "1d", False, 100.0), (" query 1", "1d", False, 300.0), ("QUERY 1", "1d", True, 150.0), ("Query 1", "1d", True, None),
        ("Query 1", "3h", False, 8.0), ("Query 1", "3h", True, 9.0),
        ("Query 2", "1d", False, 0.0), ("Query 2", "1d", True, 5.0),      # nothing to compare with
        ("Query 2", "1w", False, 40.0),                                   # never run compressed
        ("warm-up", "1d", False, 1.0), (None, "1d", True, 1.0)], TIMINGS)


def test_timing_change(spark):
    assert rows(reports.timing_change_report(timings(spark))) == [(1, "1d", 200.0, 150.0, -25.0), (1, "3h", 8.0, 9.0, 12.5)]


def test_timing_pivot(spark):
    assert rows(reports.timing_pivot(timings(spark))) == [(1, 8.0, 200.0, None), (2, None, 0.0, 40.0)]
    assert rows(reports.timing_pivot(timings(spark), compressed=True)) == [(1, 9.0, 150.0, None), (2, None, 5.0, None)]


def test_storage_efficiency_takes_the_latest_capture(spark):
    mib = 1_048_576
    sizes = spark.createDataFrame([
        (1, "a", "before", utc("2025-01-01 00:00"), 900 * mib), (2, "a", "before", utc("2025-01-02 00:00"), 100 * mib),
        (3, "a", "before", utc("2025-01-02 00:00"), 200 * mib),           # same instant: the later snapshot counts
        (4, "a", "after", utc("2025-01-03 00:00"), 30 * mib),
        (5, "b", "before", utc("2025-01-01 00:00"), mib), (6, "c", "before", utc("2025-01-01 00:00"), mib),
        (7, "c", "after", utc("2025-01-01 00:00"), 0)], SIZES)
    assert [tuple(map(float, r[1:])) for r in rows(reports.storage_efficiency(sizes))] == [(200.0, 30.0, 6.67, 85.0)]


def test_monthly_totals_follow_the_zone(spark):
    readings = readings_df(spark, [
        ("m", "2025-01-31 21:59", 1.0, 1.0, 1.0, 1.0, 1.0), ("m", "2025-01-31 22:00", 1.0, 1.0, 1.0, 1.0, 10.0),
        ("m", "2025-02-10 00:00", 1.0, 1.0, 1.0, 1.0, 100.0), ("n", "2025-02-10 00:00", 1.0, 1.0, 1.0, 1.0, None)])
    january, february = naive("2025-01-01"), naive("2025-02-01")
    assert rows(benchmark.monthly_per_meter(readings)) == [("m", january, 11.0), ("n", february, None), ("m", february, 100.0)]
    # Midnight in Kigali is 22:00 UTC of the day before.
    assert rows(benchmark.monthly_per_meter(readings, "Africa/Kigali")) == [
        ("m", naive("2024-12-31 22:00"), 1.0), ("n", naive("2025-01-31 22:00"), None), ("m", naive("2025-01-31 22:00"), 110.0)]


def test_meter_load_change(spark):
    def at(meter, time, power):
        return meter, f"2025-03-{time}", power, 1.0, 1.0, 1.0, 1.0

    readings = readings_df(spark, [
        at("up", "01 00:00", 100.0), at("up", "07 23:59", 200.0), at("up", "08 00:00", 200.0), at("up", "14 23:59", None),
        at("up", "15 00:00", 9999.0),                                     # at the end: outside
        at("new", "09 00:00", 5.0), at("idle", "02 00:00", 0.0), at("idle", "09 00:00", 5.0)])
    found = rows(energy.meter_load_change(readings, "2025-03-15T00:00:00+00:00"))
    assert [(m, b, a, float(c)) for m, b, a, c in found] == [("up", 150.0, 200.0, 33.33)]


def test_daily_consumption_adds_power_over_time(spark):
    # 1 kW for half an hour up to each reading; the step over midnight counts on the later day.
    readings = readings_df(spark, [("m", f"2025-03-{t}", 1000.0, 1.0, 1.0, 1.0, 0.0) for t in ("01 23:00", "01 23:30", "02 00:00", "02 00:30")])
    found = sorted(rows(energy.daily_consumption(energy.integrate_energy(readings))), key=lambda r: r[1])
    assert [(m, d, round(Decimal(str(k)), 4), n) for m, d, k, n in found] == [
        ("m", date(2025, 3, 1), Decimal("0.5"), 2), ("m", date(2025, 3, 2), Decimal("1"), 2)]


def test_region_key_is_one_row_a_meter(spark):
    readings = readings_df(spark, [(m, f"2025-03-01 0{h}:00", 1.0, 1.0, 1.0, 1.0, 1.0) for m in ("30417000001", "10000000002") for h in (1, 2)])
    found = {r[0]: r[1:] for r in rows(dashboard.region_key(readings))}
    assert set(found) == {"30417000001", "10000000002"} and len(set(found.values())) == 2


def test_refresh_policies_cover_their_windows_only(spark, scratch):
    old = readings_df(spark, [("m", f"2025-03-{d:02} 10:00", 1.0, 1.0, 1.0, 1.0, 1.0) for d in (1, 20, 27, 30)])
    new = readings_df(spark, [("m", f"2025-03-{d:02} 10:00", 2.0, 1.0, 1.0, 1.0, 1.0) for d in (1, 20, 27, 30)])
    expected = {"15 minutes": {30}, "1 hour": {27, 30}, "1 day": {1, 20, 27}}
    assert set(expected) == set(POLICIES)
    for width, days in expected.items():
        path = f"{scratch}/{width.replace(' ', '')}"
        rollups.rebuild_rollup(spark, old, path, width)
        rows_after = rollups.refresh_rollup(spark, new, path, width, "2025-03-30T12:00:00+00:00").collect()
        assert {r.bucket.day for r in rows_after if r.avg_power == 2.0} == days and len(rows_after) == 4
