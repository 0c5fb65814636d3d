"""Stored readings tables: keyed loads, message merges, layouts, compaction and partition audits."""

from __future__ import annotations

import pytest

from meterflow.plans.warehouse import Warehouse
from meterflow.sources import store
from helpers import body, messages_df, readings_df

A = "10000000000"


def _hist(spark):
    return readings_df(spark, [
        (A, "2024-01-09 09:00", 400.0, 230.0, 1.74, 50.0, 1000.0),
        (A, "2024-01-09 09:00", 400.0, 230.0, 1.74, 50.0, 1000.0),       # exact repeat
        (A, "2024-01-09 09:05", 410.0, 230.0, 1.78, 50.0, 1000.1),
        (A, "2024-01-09 09:05", 420.0, 230.0, 1.83, 50.0, 1000.1),       # same key, other power
        (None, "2024-01-09 09:10", 1.0, 1.0, 1.0, 1.0, 1.0),             # null key
        ("20000000001", "2024-01-10 00:00", None, None, None, None, None),
    ])


def test_load_history_collapses_keys_and_is_repeatable(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = sorted(map(tuple, wh.load_history(_hist(spark)).collect()))
    assert len(first) == 3
    assert {r[2] for r in first if r[0] == A} == {400.0, 410.0}
    again = sorted(map(tuple, wh.load_history(_hist(spark)).collect()))
    assert again == first
    parts = store.list_partitions(spark, wh.readings_path).collect()
    assert [p["rows"] for p in parts] == [2, 1]


def test_ingest_keeps_stored_rows_and_quarantines_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_history(_hist(spark))
    t = "energy/meters/" + A
    feed = messages_df(spark, [
        (1, t, body(meter_id=A, timestamp="2024-01-09T09:00:00+00:00", power=999.0), "2024-01-10 00:00:00"),
        (2, t, body(meter_id=A, timestamp="2024-01-10T12:00:00+02:00", power=500.0), "2024-01-10 00:00:01"),
        (3, t, body(meter_id=A, timestamp="2024-01-10T10:00:00+00:00", power=501.0), "2024-01-10 00:00:02"),
        (4, t, b"{broken", "2024-01-10 00:00:03"),
        (5, "energy/metersX/1", body(), "2024-01-10 00:00:04"),
    ])
    out = {(r["meter_id"], str(r["timestamp"])): r["power"] for r in wh.ingest(feed).collect()}
    assert out[(A, "2024-01-09 09:00:00")] == 400.0            # stored row wins
    assert out[(A, "2024-01-10 10:00:00")] == 500.0            # lowest seq of one instant
    assert len(out) == 4
    wh.ingest(feed)
    assert wh.readings().count() == 4
    q = store.read_quarantine(spark, wh.quarantine_path).collect()
    assert [(r["seq"], r["reason"]) for r in q] == [(4, "bad_json")]


def test_layouts_hold_the_same_rows_and_counts_match(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_history(_hist(spark))
    wh.copy_layouts()
    wh.copy_layouts()
    base = wh.readings().drop("chunk")
    for layout in ("3h", "1w"):
        copy = wh.layout(layout).drop("chunk")
        assert copy.exceptAll(base).count() == 0 and base.exceptAll(copy).count() == 0
    counts = {r["table_name"]: r["chunk_count"] for r in store.partition_counts(spark, wh.layout_tables()).collect()}
    assert counts == {"energy_readings": 2, "energy_readings_3h": 2, "energy_readings_week": 1}
    only = store.partition_counts(spark, wh.layout_tables(), prefix="energy_readings_").collect()
    assert {r["table_name"] for r in only} == {"energy_readings_3h", "energy_readings_week"}


def test_scan_ranges_tile_the_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_history(_hist(spark))
    cut = "2024-01-09T09:05:00+00:00"
    left = store.scan_readings(spark, wh.readings_path, end=cut)
    right = store.scan_readings(spark, wh.readings_path, start=cut)
    whole = store.scan_readings(spark, wh.readings_path)
    assert left.count() + right.count() == whole.count() == 3
    assert left.unionByName(right).exceptAll(whole).count() == 0


def test_compaction_is_lossless_repeatable_and_reopens_on_append(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_history(_hist(spark))
    before = wh.readings().collect()
    first = store.compact_partitions(spark, wh.readings_path)
    assert all(r["compacted"] for r in first.collect())
    assert sorted(map(tuple, wh.readings().collect())) == sorted(map(tuple, before))
    assert not any(r["compacted"] for r in store.compact_partitions(spark, wh.readings_path).collect())
    sizes = store.table_sizes(spark, {"t": wh.readings_path}).collect()[0]
    assert sizes["compacted"] and sizes["chunk_count"] == 2 and sizes["total_bytes"] > 0
    late = readings_df(spark, [(A, "2024-01-09 23:00", 1.0, 230.0, 0.0, 50.0, 1001.0)])
    store.append_new_keys(spark, late, wh.readings_path)
    again = {r["chunk"]: r["compacted"] for r in store.compact_partitions(spark, wh.readings_path).collect()}
    assert sorted(again.values()) == [False, True]
    assert wh.readings().count() == 4


def test_compaction_cutoff(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_history(_hist(spark))
    got = store.compact_partitions(spark, wh.readings_path, older_than="1 day",
                                   as_of="2024-01-11T00:00:00+00:00").collect()
    assert [r["compacted"] for r in got] == [True, False]


def test_plain_writers_and_filters(spark, scratch):
    from datetime import timedelta

    from meterflow.functions.filters import calendar_period, meter_filter, trailing_window
    rows = _hist(spark).where("meter_id IS NOT NULL").dropDuplicates()
    path = f"{scratch}/plain"
    store.append_readings(rows.limit(0), path)
    store.append_readings(rows, path, "3 hours")
    table = store.read_stored(spark, path, "3 hours")
    assert table.count() == rows.count()
    recent = trailing_window(table, "2024-01-09T09:05:00+00:00", timedelta(0))
    assert "PartitionFilters: [isnotnull(chunk" in recent._jdf.queryExecution().executedPlan().toString()
    assert recent.count() == 3
    assert calendar_period(table, "2024-01-09T12:00:00+00:00", "day", 0, "UTC").count() == 3
    assert calendar_period(table, "2024-01-10T12:00:00+00:00", "day", -1, "UTC").count() == 3
    assert calendar_period(table, "2024-01-31T23:00:00+00:00", "month", 0, "Africa/Kigali").count() == 0
    assert meter_filter(table, A).count() == 3


def test_insert_if_absent_stores_one_row_for_each_new_key(spark, scratch):
    rows = _hist(spark).where("meter_id IS NOT NULL")
    keys = rows.select("meter_id", "timestamp").distinct().count()
    path = f"{scratch}/inserted"
    store.insert_if_absent(spark, rows.unionByName(rows), path)
    store.insert_if_absent(spark, rows, path)
    assert store.read_stored(spark, path).count() == keys


def _rows_of(wh):
    return sorted(map(tuple, wh.readings().collect()))


@pytest.mark.parametrize("moves_before", [0, 1, 2, 3])
def test_rows_appended_during_the_swap_are_kept(spark, scratch, monkeypatch, moves_before):
    wh = Warehouse(spark, scratch)
    wh.load_history(_hist(spark))
    late = readings_df(spark, [(A, "2024-01-09 23:00", 1.0, 230.0, 0.0, 50.0, 1001.0)])
    before, move = _rows_of(wh), store._move_files

    def append_in_between(session, path, moves):
        move(session, path, moves[:moves_before])
        store.append_new_keys(session, late.unionByName(_hist(spark).where("meter_id is not null").dropDuplicates(["meter_id", "timestamp"])), path)
        move(session, path, moves)

    monkeypatch.setattr(store, "_move_files", append_in_between)
    store.compact_partitions(spark, wh.readings_path)
    monkeypatch.undo()
    assert len(_rows_of(wh)) == len(before) + 1 and set(before) < set(_rows_of(wh))
    # The partition with the late row is open for the next run.
    assert [r["compacted"] for r in store.compact_partitions(spark, wh.readings_path).collect()] == [True, False]


@pytest.mark.parametrize("moves_done", [0, 1, 2, 3, 4])
def test_the_next_run_finishes_an_interrupted_swap(spark, scratch, monkeypatch, moves_done):
    wh = Warehouse(spark, scratch)
    wh.load_history(_hist(spark))
    before, move = _rows_of(wh), store._move_files

    def stop_midway(session, path, moves):
        move(session, path, moves[:moves_done])
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_move_files", stop_midway)
    with pytest.raises(KeyboardInterrupt):
        store.compact_partitions(spark, wh.readings_path)
    monkeypatch.undo()
    assert set(_rows_of(wh)) == set(before)
    assert not any(r["compacted"] for r in store.compact_partitions(spark, wh.readings_path).collect())
    assert _rows_of(wh) == before
