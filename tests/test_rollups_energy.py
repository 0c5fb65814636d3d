"""Rollup refresh windows and the energy register laws."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from meterflow.operators import energy, rollups
from helpers import readings_df

A, B = "10000000000", "20000000001"


def _rows(spark):
    return readings_df(spark, [
        (A, "2024-01-01 00:05", 100.0, 230.0, None, None, 1.0),
        (A, "2024-01-08 00:05", 200.0, 230.0, None, None, 2.0),
        (A, "2024-01-09 23:59", 300.0, 230.0, None, None, 3.0),
        (B, "2024-01-09 12:00", None, 230.0, None, None, None),
    ])


def test_refresh_only_rewrites_buckets_inside_the_window(spark, scratch):
    old = _rows(spark)
    path = f"{scratch}/hourly"
    rollups.rebuild_rollup(spark, old, path, "1 hour")
    late = readings_df(spark, [
        (A, "2024-01-01 00:10", 900.0, 230.0, None, None, 9.0),   # outside the 7-day window
        (A, "2024-01-09 23:58", 500.0, 230.0, None, None, 5.0),   # inside it
    ])
    now = old.unionByName(late)
    out = rollups.refresh_rollup(spark, now, path, "1 hour", "2024-01-10T00:30:00+00:00")
    got = {(r["meter_id"], str(r["bucket"])): r["avg_power"] for r in out.collect()}
    assert got[(A, "2024-01-01 00:00:00")] == 100.0
    assert got[(A, "2024-01-09 23:00:00")] == 400.0
    assert got[(B, "2024-01-09 12:00:00")] is None
    full = rollups.refresh_rollup(spark, now, path, "1 hour", "2024-01-10T00:30:00+00:00",
                                  timedelta(days=3650), timedelta(days=-3650))
    exact = rollups.rollup_hourly(now)
    assert full.exceptAll(exact).count() == 0 and exact.exceptAll(full).count() == 0


def test_series_raw_equals_rollup_on_an_aligned_bound(spark):
    rows = _rows(spark)
    as_of = "2024-01-10T00:00:00+00:00"
    raw = rollups.meter_series_raw(rows, A, "1 hour", timedelta(days=7), as_of)
    ru = rollups.meter_series_rollup(rollups.rollup_hourly(rows), A, timedelta(days=7), as_of)
    assert raw.exceptAll(ru).count() == 0 and ru.exceptAll(raw).count() == 0


def test_resuming_a_split_register_gives_the_same_values(spark):
    rows = readings_df(spark, [
        (A, f"2024-01-0{d} {h:02d}:{m:02d}", float(100 + 7 * h + m), 230.0, None, None, None)
        for d in (1, 2, 3) for h in (0, 7, 13, 22) for m in (0, 17)
    ] + [(A, "2024-01-02 05:00", None, 230.0, None, None, None)])
    whole = {r["timestamp"]: r["energy"] for r in energy.integrate_energy(rows, baseline=5.0, block="6 hours")
             .collect()}
    cut = "2024-01-02T07:17:00+00:00"
    head = rows.where(F.col("timestamp") <= F.lit(cut).cast("timestamp"))
    seeds = energy.latest_energy(energy.integrate_energy(head, baseline=5.0).select("meter_id", "timestamp",
                                                                                  "energy"))
    tail = rows.where(F.col("timestamp") > F.lit(cut).cast("timestamp"))
    # The seed is the register rounded to 4 decimals, so resumed values may differ by one unit there.
    resumed = energy.resume_energy(tail, seeds, cut, block="1 day").collect()
    assert resumed and all(abs(whole[r["timestamp"]] - r["energy"]) <= 1.5e-4 for r in resumed)
    deltas = energy.integrate_energy(rows, baseline=5.0).agg(F.sum("energy_delta")).first()[0]
    assert abs(max(whole.values()) - 5.0 - deltas) < 1e-4


def test_block_size_does_not_change_the_register(spark):
    rows = _rows(spark).unionByName(readings_df(spark, [
        (A, "2024-01-09 23:00", 50.0, 230.0, None, None, None), (B, "2024-01-09 13:00", 70.0, 230.0, None, None, None)]))
    a = energy.integrate_energy(rows, block="1 hour")
    b = energy.integrate_energy(rows, block="30 days")
    assert a.exceptAll(b).count() == 0


def test_a_busy_meter_is_cut_into_many_runs(spark):
    # Made-up readings: one meter sends 4900 of 5000 in a day.
    at = F.timestamp_seconds(1_740_009_600 + 17 * F.col("id"))
    rows = spark.range(5000).select(F.when(F.col("id") % 50 == 0, "quiet").otherwise("busy").alias("meter_id"), at.alias("timestamp"),
                                    (F.col("id") % 300).cast("double").alias("power"))
    sizes = {(r.meter_id, r.run): r["count"] for r in energy.in_runs(rows, busy_readings=1000).groupBy("meter_id", "run").count().collect()}
    assert sum(sizes.values()) == 5000 and len([k for k in sizes if k[0] == "quiet"]) <= 2
    assert max(n for (meter, _), n in sizes.items() if meter == "busy") < 10
    whole = energy._register(energy.in_runs(rows), "timestamp", 0.0)
    cut = energy._register(energy.in_runs(rows, busy_readings=1000), "timestamp", 0.0)
    columns = ["meter_id", "timestamp", "_delta_num", "_energy_num"]
    assert whole.select(columns).exceptAll(cut.select(columns)).count() == 0


def test_arrival_order_register_ignores_backward_gaps(spark):
    rows = spark.createDataFrame(
        [(1, A, "2024-01-01 00:00:00", 1000.0), (2, A, "2024-01-01 01:00:00", 1000.0),
         (3, A, "2024-01-01 00:30:00", 1000.0), (4, A, "2024-01-01 01:30:00", 1000.0)],
        "seq long, meter_id string, ts string, power double").selectExpr(
        "seq", "meter_id", "cast(ts as timestamp) as timestamp", "power")
    seeds = spark.createDataFrame([(A, 10.0)], "meter_id string, energy double")
    got = [r["energy"] for r in energy.register_in_arrival_order(rows, seeds, "2023-12-31T23:00:00+00:00")
           .orderBy("seq").collect()]
    assert got == [11.0, 12.0, 12.0, 13.0]


def test_derive_current_and_bands(spark):
    rows = readings_df(spark, [
        (A, "2024-01-01 04:59", 1.01, 2.0, None, None, None),
        (A, "2024-01-01 05:00", 600.0, 0.0, None, None, None),
        (A, "2024-01-01 22:00", None, 230.0, None, None, None),
        (A, "2024-01-01 12:00", -2.5, 2.0, None, None, None),
    ])
    cur = {str(r["timestamp"]): r["current"] for r in energy.derive_current(rows).collect()}
    assert cur == {"2024-01-01 04:59:00": 0.51, "2024-01-01 05:00:00": None, "2024-01-01 22:00:00": None,
                   "2024-01-01 12:00:00": -1.25}
    bands = {str(r["timestamp"]): r["band"] for r in energy.load_band(rows).collect()}
    assert bands == {"2024-01-01 04:59:00": "night", "2024-01-01 05:00:00": "morning",
                     "2024-01-01 22:00:00": "late", "2024-01-01 12:00:00": "day"}
    wide = energy.load_band_pivot(rows).collect()[0]
    assert wide["avg_night"] == 1.01 and wide["avg_late"] is None and wide["avg_evening"] is None


def test_meter_gaps_cross_block_boundaries(spark):
    rows = readings_df(spark, [
        (A, "2024-01-01 22:00", 1.0, 230.0, None, None, None),
        (A, "2024-01-02 01:30", 1.0, 230.0, None, None, None),   # 3.5 h gap across midnight
        (A, "2024-01-02 01:35", 1.0, 230.0, None, None, None),
        (A, "2024-01-02 02:35", 1.0, 230.0, None, None, None),   # exactly 1 h: not a gap
        (B, "2024-01-05 00:00", None, None, None, None, None),
        (B, "2024-01-06 00:00:01", None, None, None, None, None),
    ])
    got = [tuple(r) for r in energy.meter_gaps(rows, block="1 hour").collect()]
    assert [(g[0], str(g[1]), str(g[2]), g[3], g[4]) for g in got] == [
        (A, "2024-01-01 22:00:00", "2024-01-02 01:30:00", 3.5, 41),
        (B, "2024-01-05 00:00:00", "2024-01-06 00:00:01", 24.0, 288)]


def test_refresh_removes_buckets_of_a_day_without_readings(spark, scratch):
    rows = readings_df(spark, [("10000000000", f"2024-01-{day} 09:00", 400.0, 230.0, 1.7, 50.0, 1.0)
                               for day in ("08", "09", "10")])
    rollups.rebuild_rollup(spark, rows, scratch, "1 hour")
    left = rows.where("day(timestamp) <> 9")
    got = rollups.refresh_rollup(spark, left, scratch, "1 hour", "2024-01-11T00:00:00+00:00")
    assert sorted(r["bucket"].day for r in got.collect()) == [8, 10]
