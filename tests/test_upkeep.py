"""A warehouse kept current in runs equals one built at once, also after runs that broke off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.operators import rollups
from meterflow.plans import jobs
from meterflow.plans.warehouse import ROLLUP_TABLES, Warehouse
from meterflow.sources import store
from helpers import body, messages_df, readings_df, utc

A, B = "10000000000", "20000000001"


@pytest.fixture
def history(spark):
    return readings_df(spark, [(A, "2024-01-01 10:00", 10.0, 230.0, 1.0, 50.0, 1.0), (B, "2024-01-02 10:00", 20.0, 230.0, 1.0, 50.0, 5.0)])


@pytest.fixture
def feed(spark):
    """Made-up messages of two weeks: a stored key, a bad body, new readings, and one that is a week late."""
    def message(seq, at, meter, stamp, power):
        return seq, f"energy/meters/{meter}", body(meter, f"{stamp}+00:00", power=power), at

    return messages_df(spark, [
        message(1, "2024-01-03 10:00", A, "2024-01-01T10:00:00", 99.0), (2, f"energy/meters/{A}", b"{", "2024-01-03 10:01"),
        message(3, "2024-01-03 10:02", A, "2024-01-03T10:02:00", 30.0), message(4, "2024-01-03 10:03", A, "2024-01-03T10:03:00", 50.0),
        message(5, "2024-01-08 10:00", B, "2024-01-01T10:05:00", 70.0), message(6, "2024-01-09 10:00", B, "2024-01-09T10:00:00", 80.0)])


def started(spark, root, history):
    wh = Warehouse(spark, root)
    wh.load_history(history)
    assert wh.roll_up_changes() == (2, 6)
    return wh


def tables(wh):
    rows = {w: sorted(map(str, wh.rollup(w).select(*rollups.ROLLUP_COLUMNS).collect())) for w in ROLLUP_TABLES}
    return rows | {"readings": sorted(map(str, wh.readings().collect())), "rejected": wh.spark.read.parquet(wh.quarantine_path).count()}


def test_runs_of_a_week(spark, scratch, history, feed):
    wh = started(spark, f"{scratch}/runs", history)
    got = [tuple(r) for r in jobs.warehouse_upkeep(wh, feed).collect()]
    # The first week adds two readings of one quarter of an hour, the second one to a compacted day.
    assert [r[1:] for r in got] == [(2, 1, 3, 3), (2, 0, 6, 2)]
    whole = Warehouse(spark, f"{scratch}/whole")
    whole.load_history(history)
    whole.ingest(feed)
    whole.build_rollups()
    assert tables(wh) == tables(whole)


@pytest.mark.parametrize("step", ["upsert_buckets", "_write_rollup", "_move_files"])
def test_a_run_that_broke_off_is_run_again(spark, scratch, history, feed, monkeypatch, step):
    wh = started(spark, f"{scratch}/broken", history)
    right = started(spark, f"{scratch}/right", history)
    end = utc("2024-01-15")
    jobs.upkeep_run(right, feed, end)
    module = store if step == "_move_files" else rollups
    run, calls = getattr(module, step), []

    def stop_at_the_second_call(*args, **kwargs):
        calls.append(step)
        if len(calls) == 2 or step == "_move_files":
            raise KeyboardInterrupt
        return run(*args, **kwargs)

    monkeypatch.setattr(module, step, stop_at_the_second_call)
    with pytest.raises(KeyboardInterrupt):
        jobs.upkeep_run(wh, feed, end)
    monkeypatch.undo()
    jobs.upkeep_run(wh, feed, end)
    assert tables(wh) == tables(right)
    assert wh.roll_up_changes() == (0, 0)


def test_only_changed_buckets_are_computed_again(spark, scratch, history):
    wh = started(spark, scratch, history)
    # A figure that no reading explains shows which buckets a later call leaves alone.
    odd = spark.createDataFrame([(B, utc("2024-01-02 10:00"), -1.0, -1.0, -1.0)], "meter_id string, bucket timestamp, avg_power double, max_power double, total_energy double")
    rollups.upsert_buckets(spark, odd, wh.rollup_path("1 hour"))
    store.append_new_keys(spark, readings_df(spark, [(A, "2024-01-02 10:30", 1.0, 1.0, 1.0, 50.0, 1.0)]), wh.readings_path)
    store.compact_partitions(spark, wh.readings_path)
    # The compacted day holds the new reading, so all its buckets are looked at; the other day is left alone.
    assert wh.roll_up_changes() == (2, 6)
    store.compact_partitions(spark, wh.readings_path)
    assert wh.roll_up_changes() == (0, 0)


def test_a_week_of_the_feed_is_decoded_by_many_tasks(spark, scratch, monkeypatch):
    # Made-up bodies in one partition, as a week of a feed lies in few files.
    feed = spark.range(0, 800, 1, 1).selectExpr("id seq", "'energy/meters/7' topic", "cast('{}' as binary) payload", "timestamp'2024-01-10' received_at")
    tasks = []
    monkeypatch.setattr(Warehouse, "ingest", lambda wh, lot: tasks.extend(lot.groupBy(F.spark_partition_id()).count().collect()))
    monkeypatch.setattr(Warehouse, "roll_up_changes", lambda wh: (0, 0))
    monkeypatch.setattr(store, "compact_partitions", lambda *args: spark.createDataFrame([], "compacted boolean"))
    wh = Warehouse(spark, scratch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.upkeep_run(wh, feed, "2024-01-15T00:00:00+00:00")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) == 8 and sum(r["count"] for r in tasks) == 800
