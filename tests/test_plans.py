"""Physical plans: time filters reach the Parquet scan and no Python runs in batch queries."""

from __future__ import annotations

import os

from meterflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_windows_prune_partitions_and_push_filters(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for run in (jobs.run_peak_periods, jobs.run_live_kpis, jobs.run_hourly_avg_today, jobs.run_meter_series_raw):
        plan = _plan(run(spark, data_dir))
        assert "PartitionFilters: [isnotnull(chunk" in plan, plan
        assert "GreaterThanOrEqual(timestamp" in plan, plan


def test_batch_jobs_stay_in_the_jvm(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for run in (jobs.run_decode_messages, jobs.run_integrate_energy, jobs.run_monthly_by_region,
                jobs.run_load_band_pivot, jobs.run_ingest_message_batch):
        plan = _plan(run(spark, data_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_partition_counts_come_from_footers(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = jobs.run_list_partitions(spark, data_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedAggregation: [COUNT(*)]" in plan and "PushedGroupBy: [chunk]" in plan, plan


def test_only_the_rollup_that_is_read_is_built(spark, scratch):
    from meterflow.schema import MESSAGES, READINGS
    from meterflow.sources.store import folder_exists
    spark.sql("select 'm1' meter_id, timestamp'2025-02-01 10:00:00' timestamp, 1D power, 2D voltage, 3D current, 50D frequency, 4D energy"
              ).to(READINGS).write.parquet(f"{scratch}/readings.parquet")
    spark.createDataFrame([], MESSAGES).write.parquet(f"{scratch}/meter_messages.parquet")
    ws = jobs.Workspace(spark, scratch)
    assert ws.frame("1 day").count() == 1
    assert [w for w in ("15 minutes", "1 hour", "1 day") if folder_exists(spark, ws.stored().rollup_path(w))] == ["1 day"]
