"""Benchmark jobs: every configuration runs, results agree, timings are written."""

from __future__ import annotations

import os

from meterflow.plans import jobs


def test_layout_benchmark_covers_every_configuration(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = jobs.run_layout_benchmark(spark, data_dir).collect()
    assert {(r["query_no"], r["layout"], r["compressed"]) for r in rows} == {
        (q, lay, c) for q in (1, 2, 3, 4) for lay in ("3h", "1d", "1w") for c in (False, True)}
    assert all(r["execution_time_ms"] > 0 for r in rows)
    per_query = {}
    for r in rows:
        per_query.setdefault(r["query_no"], set()).add(r["rows_returned"])
    assert all(len(v) == 1 for v in per_query.values())


def test_result_digest_sees_a_changed_row(spark):
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k int, v double")
    b = spark.createDataFrame([(2, 2.0), (1, 1.0)], "k int, v double").repartition(3)
    c = spark.createDataFrame([(1, 1.0), (2, 2.5)], "k int, v double")
    assert jobs.same_result(jobs.result_digest(a), jobs.result_digest(b))
    assert not jobs.same_result(jobs.result_digest(a), jobs.result_digest(c))


def test_raw_vs_rollup_benchmark_counts(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r["series"]: r for r in jobs.run_raw_vs_rollup_benchmark(spark, data_dir).collect()}
    assert set(rows) == {"15 minutes", "1 hour", "1 day"}
    for width, r in rows.items():
        raw = jobs.run_meter_series_raw(spark, data_dir, width=width).count()
        ru = jobs.run_meter_series_rollup(spark, data_dir, width=width).count()
        assert (r["raw_rows"], r["rollup_rows"]) == (raw, ru)
        assert r["speedup"] is None or r["speedup"] > 0


def test_dashboard_snapshot_writes_every_panel(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r["panel"]: r["rows"] for r in jobs.run_dashboard_snapshot(spark, data_dir).collect()}
    assert len(got) == 15 and got["live_kpis"] == 1 and got["day_over_day"] == 1
