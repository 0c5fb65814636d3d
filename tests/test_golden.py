"""Hand-worked golden case: two meters around one instant in a UTC+2 dashboard zone."""

from __future__ import annotations

import pytest

from meterflow.operators import benchmark, dashboard, energy, rollups
from helpers import naive, readings_df

AS_OF = "2024-01-10T10:20:00+00:00"
TZ = "Africa/Kigali"
A, B = "10000000000", "20000000001"


@pytest.fixture(scope="module")
def golden(spark):
    return readings_df(spark, [
        (A, "2024-01-09 09:00", 400.0, 230.0, None, None, 1000.0),
        (A, "2024-01-09 22:30", 100.0, 230.0, None, None, 1001.35),
        (A, "2024-01-10 10:00", 600.0, 230.0, None, None, 1008.25),
        (A, "2024-01-10 10:05", 300.0, 230.0, None, None, 1008.275),
        (A, "2024-01-10 10:15", 900.0, None, None, None, 1008.425),
        (B, "2024-01-10 09:20", 200.0, 225.0, None, None, 2000.0),
        (B, "2024-01-10 10:10", None, 235.0, None, None, 2000.0),
    ])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hourly_avg_today(golden):
    assert rows(benchmark.hourly_avg_today(golden, AS_OF)) == [
        (naive("2024-01-10 09:00"), 200.0), (naive("2024-01-10 10:00"), 600.0)]


def test_global_stats(golden):
    (count, avg, mx, mn), = rows(benchmark.global_stats(golden))
    assert (count, mx, mn) == (7, 900.0, 100.0)
    assert avg == pytest.approx(2500 / 6, rel=1e-12)


def test_live_kpis(golden):
    assert rows(dashboard.live_kpis(golden, AS_OF)) == [(2, 500.0, 900.0)]


def test_live_kpis_without_rows(golden):
    assert rows(dashboard.live_kpis(golden, "2024-02-01T00:00:00+00:00")) == [(0, None, None)]


def test_peak_periods_top3(golden):
    assert rows(benchmark.peak_periods(golden, AS_OF, k=3)) == [
        (naive("2024-01-10 10:15"), 900.0), (naive("2024-01-10 10:00"), 450.0), (naive("2024-01-09 09:00"), 400.0)]


def test_latest_snapshot(golden):
    trace = dashboard.sampled_meter_trace(golden, AS_OF)
    assert rows(dashboard.latest_snapshot(trace)) == [
        (A, naive("2024-01-10 10:15"), 900.0, 230.0, 1008.425),
        (B, naive("2024-01-10 10:10"), 200.0, 235.0, 2000.0)]


def test_integrate_energy_rebuilds_register(golden):
    a = golden.where("meter_id = '%s'" % A)
    got = [r["energy"] for r in energy.integrate_energy(a, baseline=1000.0).orderBy("timestamp").collect()]
    assert got == [1000.0, 1001.35, 1008.25, 1008.275, 1008.425]
    b = golden.where("meter_id = '%s'" % B)
    assert [r["energy"] for r in energy.integrate_energy(b, baseline=2000.0).collect()] == [2000.0, 2000.0]


def test_today_vs_yesterday_and_day_over_day(golden):
    hourly = rollups.rollup_hourly(golden)
    tvy = dashboard.today_vs_yesterday(hourly, AS_OF, TZ)
    got = rows(tvy)
    assert [g[0] for g in got] == [0, 11, 12]
    assert got[0][1:] == pytest.approx((1001.35, 0.0))
    assert got[1][1:] == pytest.approx((2000.0, 1000.0))
    assert got[2][1:] == pytest.approx((5024.95, 0.0))
    (today, yesterday, change), = rows(dashboard.day_over_day(tvy))
    assert today == pytest.approx(8.0263) and yesterday == pytest.approx(1.0)
    assert change == pytest.approx(702.63)


def test_daily_energy_raw_and_rollup_differ_by_design(golden):
    raw = rows(rollups.daily_energy_raw(golden, AS_OF, TZ))
    assert [(str(d), round(v, 6)) for d, v in raw] == [("2024-01-09", 1000.0), ("2024-01-10", 8026.3)]
    daily = rows(rollups.daily_energy_rollup(rollups.rollup_daily(golden), AS_OF, TZ))
    assert [(str(d), round(v, 6)) for d, v in daily] == [("2024-01-09", 2001.35), ("2024-01-10", 7024.95)]


def test_weekly_trend_is_mean_of_means(golden):
    got = rows(dashboard.weekly_trend(rollups.rollup_daily(golden), AS_OF, TZ))
    assert [str(g[0]) for g in got] == ["2024-01-09", "2024-01-10"]
    assert got[0][1:] == pytest.approx((2.00135, 250.0, 400.0))
    assert got[1][1:] == pytest.approx((7.02495, 400.0, 900.0))


def test_monthly_by_region(golden):
    regions = dashboard.monthly_by_region(rollups.rollup_daily(golden), AS_OF, TZ)
    got = rows(regions)
    assert [g[:2] for g in got] == [("1", 1), ("2", 1)]
    assert got[0][2:] == pytest.approx((5.0263, 425.0, 900.0))
    assert got[1][2:] == pytest.approx((4.0, 200.0, 200.0))
    (n, mwh), = rows(dashboard.region_summary(regions))
    assert n == 2 and mwh == pytest.approx(0.0090263)
    shares = rows(dashboard.region_share(regions))
    assert sum(s for _, _, s in shares) == pytest.approx(1.0, abs=1e-9)
    assert rows(dashboard.top_region(regions))[0][:2] == ("1", "Region 1")


def test_rollup_freshness(golden):
    got = rows(dashboard.rollup_freshness(rollups.rollup_hourly(golden), rollups.rollup_daily(golden), AS_OF))
    assert got == [("hourly", naive("2024-01-10 10:00"), 0.3, "ok"),
                   ("daily", naive("2024-01-10 00:00"), 10.3, "danger")]


def test_rollup_freshness_empty(golden, spark):
    empty = rollups.rollup_hourly(golden.limit(0))
    got = rows(dashboard.rollup_freshness(empty, empty, AS_OF))
    assert got == [("hourly", None, None, "danger"), ("daily", None, None, "danger")]
