"""Streams equal their batch counterparts, across micro-batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import body, messages_df, readings_df
from meterflow.operators import energy, rollups
from meterflow.plans.warehouse import Warehouse, read_history_export, read_messages
from meterflow.schema import READING_COLUMNS
from meterflow.sources import messages as msg
from meterflow.sources import store
from meterflow.streaming import energy as stream_energy
from meterflow.streaming import ingest, kpis
from meterflow.streaming import rollup as stream_rollup


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_with_restart_equals_batch(spark, scratch, sf001):
    history = read_history_export(spark, f"{sf001}/readings.parquet")
    feed = read_messages(spark, f"{sf001}/meter_messages.parquet")
    batch = Warehouse(spark, f"{scratch}/batch")
    batch.load_history(history)
    batch.ingest(feed)
    streamed = Warehouse(spark, f"{scratch}/stream")
    streamed.load_history(history)
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    for first, last in ((0, 3), (3, 6)):
        ingest.replay_capture(spark, feed, landing, 6, first, last)
        q = ingest.ingest_message_stream(spark, ingest.read_landing(spark, landing, 1), streamed.readings_path,
                                         streamed.quarantine_path, ckpt, "available_now")
        q.awaitTermination()
    assert _same(streamed.readings(), batch.readings())
    assert _same(store.read_quarantine(spark, streamed.quarantine_path), msg.reject_messages(feed))


def test_dedup_kpis_and_register_streams(spark, scratch, sf001):
    feed = read_messages(spark, f"{sf001}/meter_messages.parquet")
    landing, sink = f"{scratch}/landing", f"{scratch}/first_seen"
    ingest.replay_capture(spark, feed, landing, 5)
    ingest.dedup_stream(spark, ingest.read_landing(spark, landing, 2), sink, f"{scratch}/c1",
                        "available_now").awaitTermination()
    first_seen = ingest.read_first_seen(spark, sink)
    assert _same(first_seen, store.lowest_seq_per_key(msg.decode_messages(feed)))

    out = f"{scratch}/kpis"
    kpis.hourly_kpis_stream(spark, sink, out, f"{scratch}/c2", "available_now").awaitTermination()
    exact = (first_seen.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(F.count_distinct("meter_id").alias("n"), F.avg("power").alias("a"), F.max("power").alias("p")))
    joined = spark.read.parquet(out).join(exact, "hour", "full_outer").collect()
    assert joined
    for r in joined:
        assert abs(r["active_meters"] - r["n"]) <= 0.05 * r["n"]
        assert (r["avg_power"] is None and r["a"] is None) or abs(r["avg_power"] - r["a"]) <= 1e-9 * abs(r["a"])
        assert r["peak_power"] == r["p"]

    history = read_history_export(spark, f"{sf001}/readings.parquet")
    hist_table = Warehouse(spark, f"{scratch}/hist")
    stored_hist = hist_table.load_history(history)
    seeds = energy.latest_energy(stored_hist)
    resume = "2025-02-01T00:00:00+00:00"
    reg_out = f"{scratch}/register"
    # One summary file per micro-batch of the register stream: the result must not depend on it.
    stream_energy.stream_energy(spark, sink, stored_hist, seeds, reg_out, f"{scratch}/c3", resume,
                                trigger="available_now", files_per_batch=1).awaitTermination()
    streamed = stream_energy.read_register(spark, reg_out)
    fresh = first_seen.join(stored_hist.select("meter_id", "timestamp"), ["meter_id", "timestamp"], "left_anti")
    batch = energy.register_in_arrival_order(fresh, seeds, resume)
    assert _same(streamed.select("seq", "meter_id", "timestamp", "energy"), batch)


def busy_feed(spark, first, last):
    """Made-up first-seen readings: one meter sends nine of ten, some stamped earlier than the one before."""
    seq = F.col("id")
    values = {"seq": seq, "meter_id": F.when(seq % 10 == 0, F.concat(F.lit("m"), seq % 70)).otherwise(F.lit("busy")),
              "timestamp": F.timestamp_seconds(1_740_000_000 + 60 * seq - F.when(seq % 13 == 0, 500).otherwise(0)),
              "power": F.when(seq % 17 != 0, (seq % 700).cast("double")), "chunk": F.lit(0)}
    return spark.range(first, last, 1, 2).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ingest.FIRST_SEEN))


def test_register_state_gets_one_row_for_each_run_of_a_busy_meter(spark, scratch):
    sink, resume = f"{scratch}/first_seen", "2025-02-01T00:00:00+00:00"
    seeds = spark.createDataFrame([("busy", 12.5), ("m10", None)], "meter_id string, energy double")
    taken = 0
    for first, last in ((0, 3000), (3000, 5000)):
        # The second round starts both streams again from their checkpoints.
        busy_feed(spark, first, last).write.mode("append").parquet(sink)
        streams = stream_energy.stream_energy(spark, sink, busy_feed(spark, 0, 0).drop("chunk"), seeds, f"{scratch}/out", f"{scratch}/ckpt",
                                              resume, trigger="available_now", run_rows=1000)
        streams.awaitTermination()
        taken += sum(p["numInputRows"] for p in streams.second.recentProgress)
    # Five runs of up to eight meters, instead of 5000 readings.
    assert taken == 5 * 8
    want = energy.register_in_arrival_order(busy_feed(spark, 0, 5000), seeds, resume)
    assert _same(stream_energy.read_register(spark, f"{scratch}/out"), want)


def test_a_batch_landed_again_at_any_point_adds_no_readings(spark, scratch):
    sink, resume, out = f"{scratch}/first_seen", "2025-02-01T00:00:00+00:00", f"{scratch}/out"
    seeds = spark.createDataFrame([("busy", 12.5)], "meter_id string, energy double")
    rows = busy_feed(spark, 0, 2000)
    rows.write.parquet(sink)

    def run():
        stream_energy.stream_energy(spark, sink, rows.limit(0).drop("chunk"), seeds, out, f"{scratch}/ckpt", resume,
                                    trigger="available_now", run_rows=300).awaitTermination()

    # The job dies while batch 0 lands: only some meters' summaries are there, then only readings.
    stream_energy.land_runs(spark, rows.where("meter_id <> 'busy'"), 0, out, 300)
    run()
    want = energy.register_in_arrival_order(rows, seeds, resume)
    assert _same(stream_energy.read_register(spark, out), want)
    # A later restart repeats the whole batch after the register has taken it.
    stream_energy.land_runs(spark, rows, 0, out, 300)
    run()
    assert _same(stream_energy.read_register(spark, out), want)


def test_rollup_stream_equals_batch_rollup_when_nothing_is_late(spark, scratch, sf001):
    feed = read_messages(spark, f"{sf001}/meter_messages.parquet")
    landing, sink, out = f"{scratch}/landing", f"{scratch}/first_seen", f"{scratch}/partials"
    assert stream_rollup.read_streamed_rollup(spark, out, "1 hour").count() == 0
    for part in range(3):
        ingest.replay_capture(spark, feed, landing, 3, part, part + 1)
        ingest.dedup_stream(spark, ingest.read_landing(spark, landing), sink, f"{scratch}/c1", "available_now").awaitTermination()
        stream_rollup.stream_rollup(spark, sink, out, "36500 days", f"{scratch}/c2", "available_now").awaitTermination()
    for width in ("15 minutes", "1 day"):
        streamed = stream_rollup.read_streamed_rollup(spark, out, width)
        batch = rollups.rollup(ingest.read_first_seen(spark, sink), width)
        joined = streamed.alias("s").join(batch.alias("b"), ["meter_id", "bucket"])
        bad = joined.where(
            ~F.col("s.max_power").eqNullSafe(F.col("b.max_power"))
            | (F.abs(F.col("s.avg_power") - F.col("b.avg_power")) > 1e-9 * F.abs(F.col("b.avg_power")))
            | (F.abs(F.col("s.total_energy") - F.col("b.total_energy")) > 1e-9 * F.abs(F.col("b.total_energy"))))
        assert streamed.count() == joined.count() == batch.count() and bad.count() == 0


def test_rollup_stream_leaves_out_late_readings_and_repeats_nothing(spark, scratch, monkeypatch):
    def batch(number, *rows):
        readings = readings_df(spark, [("m", f"2025-03-{time}", power, 1.0, 1.0, 1.0, 10.0) for time, power in rows])
        stream_rollup.add_partials(spark, readings, number, scratch, "1 day")

    def hours():
        return {(r.bucket.day, r.bucket.hour): (r.avg_power, r.max_power, r.total_energy)
                for r in stream_rollup.read_streamed_rollup(spark, scratch, "1 hour").collect()}

    # Nothing is late for the first micro-batch, whatever its readings span.
    batch(0, ("01 08:00", 5.0), ("10 12:00", 100.0), ("10 12:20", None))
    # Within a day of 10 March 12:20: added to its hour.  One minute more: left out.
    late = [("10 12:40", 300.0), ("09 12:20", 7.0), ("09 12:19", 9.0)]
    # A run that dies before the micro-batch is recorded leaves figures that nothing reads.
    with monkeypatch.context() as broken:
        broken.setattr(stream_rollup.F, "greatest", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            batch(1, *late)
    assert len(hours()) == 2
    batch(1, *late)
    batch(1, *late)
    batch(2)
    batch(3, ("09 12:40", 1.0), ("09 12:30", 2.0))
    assert hours() == {(1, 8): (5.0, 5.0, 10.0), (10, 12): (200.0, 300.0, 30.0), (9, 12): (4.0, 7.0, 20.0)}


def test_stored_key_check_reads_touched_partitions(spark, scratch, sf001):
    feed = read_messages(spark, f"{sf001}/meter_messages.parquet")
    first_seen = store.lowest_seq_per_key(msg.decode_messages(feed))
    hist = Warehouse(spark, f"{scratch}/hist")
    hist.load_history(read_history_export(spark, f"{sf001}/readings.parquet"))
    stored = hist.readings()
    assert "chunk" in stored.columns
    got = stream_energy.unseen_readings(first_seen, stored).select("seq", *READING_COLUMNS)
    want = first_seen.join(stored.select("meter_id", "timestamp"), ["meter_id", "timestamp"], "left_anti")
    assert got.count() == want.count() > 0
    assert _same(got, want.select(*got.columns))


def test_a_slice_is_taken_whole_however_many_files_it_has(spark, scratch):
    # Made-up messages: every key comes twice, the later copy with another value and in another file of its slice.
    rows = [(i, "energy/meters/m", body(f"{i % 60}", power=float(i)), "2025-02-01T00:00:00") for i in range(120)]
    results = []
    for files in (1, 8):
        feed = messages_df(spark, rows).repartitionByRange(files, F.desc("seq"))
        landing, sink = f"{scratch}/{files}", f"{scratch}/{files}-sink"
        ingest.replay_capture(spark, feed, landing, 2)
        landed = spark.read.parquet(f"{landing}/slices/*").groupBy("slice").agg(F.count_distinct("_metadata.file_path"), F.min("seq"), F.max("seq"))
        assert {tuple(r) for r in landed.collect()} == {(0, max(1, files // 2), 0, 59), (1, max(1, files // 2), 60, 119)}
        ingest.dedup_stream(spark, ingest.read_landing(spark, landing, 1), sink, f"{landing}-ckpt", "available_now").awaitTermination()
        results.append(ingest.read_first_seen(spark, sink))
    assert _same(*results)
    assert {r.seq for r in results[0].collect()} == set(range(60))


def test_a_batch_lists_only_the_partitions_it_touches(spark, scratch):
    schema = ingest.FIRST_SEEN
    busy_feed(spark, 0, 10).withColumn("chunk", F.col("seq") % 5).write.partitionBy("chunk").parquet(scratch)
    part = store.read_partitions(spark, scratch, schema, "chunk", [1, 3, 99])
    assert {r.chunk for r in part.collect()} == {1, 3} and all("chunk=1" in f or "chunk=3" in f for f in part.inputFiles())
    assert store.read_partitions(spark, scratch, schema, "chunk", [99]).count() == 0


def test_exact_kpis_do_not_depend_on_batches_or_restarts(spark, scratch):
    # Made-up readings of two hours; the history holds every third one, and one that the feed lacks.
    at = F.timestamp_seconds(1_740_000_000 + 60 * F.col("seq"))
    rows = busy_feed(spark, 0, 100).withColumn("timestamp", at)
    stray = rows.limit(1).withColumn("meter_id", F.lit("stray"))
    history = rows.where("seq % 3 = 0").union(stray).select(*READING_COLUMNS)
    whole = rows.union(stray).groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count_if((F.col("seq") % 3 == 0)).alias("h"), F.count_distinct("meter_id").alias("m"), F.max("power").alias("p"))
    want = {r.hour: (r.m, r.p) for r in whole.collect()}
    results = []
    for files in (None, 1):
        sink, out, ckpt = (f"{scratch}/{files}-{name}" for name in ("sink", "out", "ckpt"))
        for first, last in ((0, 50), (50, 100)):
            rows.where(f"seq >= {first} and seq < {last}").write.mode("append").parquet(sink)
            kpis.exact_kpis_stream(spark, sink, history, out, ckpt, "available_now", files).awaitTermination()
        got = kpis.read_exact_kpis(spark, out, history).collect()
        assert {r.hour: (r.active_meters, r.peak_power) for r in got} == want
        assert sum(r.history_rows for r in got) == 35 and sum(r.new_rows for r in got) == 66
        results.append([(r.hour, r.history_rows, r.new_rows, round(r.avg_power, 9)) for r in got])
        # A batch that is repeated after its part was complete counts once.
        first_mark = spark.read.schema(kpis.MARKS).parquet(f"{out}/marks").where("batch = 0")
        first_mark.select("batch", F.concat("part", F.lit("z")).alias("part")).write.mode("append").parquet(f"{out}/marks")
        assert sum(r.new_rows for r in kpis.read_exact_kpis(spark, out, history).collect()) == 66
    assert results[0] == results[1]


def test_a_slice_in_one_file_is_decoded_by_many_tasks(spark, scratch):
    # Made-up bodies, landed by a single task.
    feed = spark.range(0, 800, 1, 1).selectExpr("id seq", "'energy/meters/7' topic", "cast('{}' as binary) payload", "timestamp'2024-01-10' received_at")
    ingest.replay_capture(spark, feed, f"{scratch}/landing", 1)
    marks = spark.read.schema(ingest.MARKS).parquet(f"{scratch}/landing/marks")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = ingest.landed_messages(spark, marks).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["count"] for r in spread) == 800
    assert len(spread) == 8 and max(r["count"] for r in spread) < 200


def test_a_micro_batch_is_decoded_once(spark, scratch):
    decoded_rows = spark.sparkContext.accumulator(0)

    def count(meter):
        decoded_rows.add(1)
        return meter

    readings = readings_df(spark, [(str(i), "2024-01-10 10:00", 1.0, 230.0, 1.0, 50.0, 1.0) for i in range(20)])
    decoded = readings.select(F.monotonically_increasing_id().alias("seq"), F.udf(count, "string")("meter_id").alias("meter_id"), *READING_COLUMNS[1:])
    for _ in range(2):
        ingest.append_first_seen(spark, decoded, f"{scratch}/sink")
    assert decoded_rows.value == 40
    assert ingest.read_first_seen(spark, f"{scratch}/sink").count() == 20
