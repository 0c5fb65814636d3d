"""Runnable jobs over a data folder holding the raw inputs.

A data folder holds the bulk history export ``readings.parquet``, the broker
capture ``meter_messages.parquet`` and the benchmark records
``query_timings.parquet`` and ``size_snapshots.parquet``.  Each ``run_*``
function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that need
stored tables first build a warehouse (history load, message ingest, rollups)
under the session's checkpoint directory, once per session and data folder.
Jobs that change tables (refresh, compaction, copies, benchmarks) work on
their own fresh folders so they can be repeated.
"""

from __future__ import annotations

import math
import threading
import time
import uuid
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.ordering import small_sorted
from meterflow.operators import audits, benchmark, dashboard, energy, reports, rollups
from meterflow.plans.warehouse import (
    LAYOUT_TABLES, LAYOUT_WIDTHS, ROLLUP_TABLES, Warehouse, read_history_export, read_messages,
)
from meterflow.schema import READING_COLUMNS
from meterflow.session import checkpoint_root, configure
from meterflow.sources import messages as msg
from meterflow.sources import store
from meterflow.streaming import energy as stream_energy_mod
from meterflow.streaming import ingest as stream_ingest
from meterflow.streaming import kpis as stream_kpis
from meterflow.streaming import rollup as stream_rollup_mod

# Defaults of the reports: the instant the dashboard renders, the meter whose
# series are charted, and the instant the live feed resumed after the history.
AS_OF = "2025-03-02T10:20:00+00:00"
SERIES_METER = "30417000001"
RESUME_AT = "2025-02-01T00:00:00+00:00"


class Workspace:
    """Warehouses built from one data folder within one Spark session."""

    _cache: dict = {}
    _cache_lock = threading.Lock()

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir.rstrip("/")
        self.base = f"{checkpoint_root(spark)}/meterflow-{uuid.uuid4().hex[:12]}"
        self._built: set = set()
        self._frames: dict = {}
        self.lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        key = (id(spark.sparkContext), checkpoint_root(spark), data_dir.rstrip("/"))
        with cls._cache_lock:
            if key not in cls._cache:
                cls._cache[key] = cls(spark, data_dir)
            ws = cls._cache[key]
        configure(spark)
        return ws

    # ------------------------------------------------------------ inputs
    def history_export(self) -> DataFrame:
        return read_history_export(self.spark, f"{self.data_dir}/readings.parquet")

    def messages(self) -> DataFrame:
        """The broker capture."""
        return read_messages(self.spark, f"{self.data_dir}/meter_messages.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def fresh(self, name: str) -> str:
        return f"{self.base}/scratch/{name}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------ warehouses
    def _once(self, step: str, build) -> None:
        """Run ``build`` the first time ``step`` is needed; concurrent callers wait for it."""
        with self.lock:
            if step not in self._built:
                build()
                self._built.add(step)

    def history(self) -> Warehouse:
        """Warehouse holding the history load only."""
        wh = Warehouse(self.spark, f"{self.base}/history")
        self._once("history", lambda: wh.load_history(self.history_export()))
        return wh

    def history_rollups(self) -> Warehouse:
        wh = self.history()
        self._once("history_rollups", wh.build_rollups)
        return wh

    def stored(self) -> Warehouse:
        """Warehouse after the history load and the message ingest."""
        wh = Warehouse(self.spark, f"{self.base}/stored")

        def build():
            wh.load_history(self.history_export())
            wh.ingest(self.messages())
        self._once("stored", build)
        return wh

    def rolled(self) -> Warehouse:
        for width in ROLLUP_TABLES:
            self.rolled_to(width)
        return self.stored()

    def rolled_to(self, width: str) -> Warehouse:
        """Warehouse with the rollup of one width; the others are built when a query needs them."""
        wh = self.stored()
        self._once(f"rollup {width}", lambda: rollups.build_rollups(self.spark, wh.readings(), {width: wh.rollup_path(width)}))
        return wh

    def frame(self, name: str) -> DataFrame:
        """A read of a finished warehouse table, kept for reuse.

        These tables do not change once built, so one DataFrame (and its file
        listing) serves every query of the session.
        """
        with self.lock:
            return self._frame(name)

    def _frame(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name == "readings":
                self._frames[name] = self.stored().readings()
            elif name == "history":
                self._frames[name] = self.history().readings()
            else:
                self._frames[name] = self.rolled_to(name).rollup(name)
        return self._frames[name]


def _ws(spark, data_dir) -> Workspace:
    return Workspace.of(spark, data_dir)


def _readings(spark, data_dir) -> DataFrame:
    return _ws(spark, data_dir).frame("readings")


# ---------------------------------------------------------------- ingest and tables


def run_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history export into a fresh table twice; the second run must change nothing."""
    ws = _ws(spark, data_dir)
    wh = Warehouse(spark, ws.fresh("load_history"))
    wh.load_history(ws.history_export())
    return wh.load_history(ws.history_export())


def run_ingest_message_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).stored().readings().select(*READING_COLUMNS)


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode_messages(_ws(spark, data_dir).messages())


def run_reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.reject_messages(_ws(spark, data_dir).messages())


def run_message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.message_quality_report(_ws(spark, data_dir).messages())


def run_feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    arrivals = ws.fresh("arrivals")
    msg.first_arrivals(ws.messages()).write.parquet(arrivals)
    return audits.feed_delay_report(spark.read.parquet(arrivals))


def run_backfill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the history export into a table that the live feed has already filled."""
    ws = _ws(spark, data_dir)
    live = ws.fresh("live_readings")
    store.append_readings(store.lowest_seq_per_key(msg.decode_messages(ws.messages())), live)
    return store.backfill_readings(spark, ws.history_export(), live, ws.fresh("backfilled"))


def run_encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.encode_messages(_readings(spark, data_dir))


def run_scan_readings_range(spark: SparkSession, data_dir: str, start="2025-02-10T00:00:00+00:00",
                            end="2025-02-17T00:00:00+00:00") -> DataFrame:
    wh = _ws(spark, data_dir).stored()
    return store.scan_readings(spark, wh.readings_path, start, end)


def run_copy_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    src = ws.stored().readings_path
    out = None
    for layout in ("3h", "1w"):
        dst = ws.fresh(f"copy_{layout}")
        store.copy_with_layout(spark, src, dst, LAYOUT_WIDTHS[layout])
        store.copy_with_layout(spark, src, dst, LAYOUT_WIDTHS[layout])
        part = store.read_stored(spark, dst).select(F.lit(layout).alias("layout"), "chunk", *READING_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def _fresh_day_table(ws: Workspace) -> str:
    dst = ws.fresh("day_table")
    store.copy_with_layout(ws.spark, ws.stored().readings_path, dst, "1 day")
    return dst


def run_compact_partitions(spark: SparkSession, data_dir: str, as_of=AS_OF, older_than="1 day") -> DataFrame:
    ws = _ws(spark, data_dir)
    return store.compact_partitions(spark, _fresh_day_table(ws), "1 day", older_than, as_of)


def run_list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.list_partitions(spark, _ws(spark, data_dir).stored().readings_path, "1 day")


def _layout_tables(ws: Workspace) -> dict:
    wh = ws.stored()
    ws._once("layouts", wh.copy_layouts)
    return wh.layout_tables()


def run_partition_counts(spark: SparkSession, data_dir: str, prefix=None) -> DataFrame:
    return store.partition_counts(spark, _layout_tables(_ws(spark, data_dir)), prefix)


def run_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.table_sizes(spark, _layout_tables(_ws(spark, data_dir)))


def run_storage_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.storage_efficiency(_ws(spark, data_dir).table("size_snapshots"))


def run_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    result = reports.storage_efficiency(ws.table("size_snapshots"))
    path = ws.fresh("export_csv")
    reports.export_csv(result, path)
    return small_sorted(reports.import_csv(spark, path, result.schema), "hypertable")


def run_timing_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.timing_change_report(_ws(spark, data_dir).table("query_timings"))


def run_timing_pivot(spark: SparkSession, data_dir: str, compressed: bool = False) -> DataFrame:
    return reports.timing_pivot(_ws(spark, data_dir).table("query_timings"), compressed)


# ---------------------------------------------------------------- benchmark queries


def run_hourly_avg_today(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return benchmark.hourly_avg_today(_readings(spark, data_dir), as_of)


def run_peak_periods(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 10) -> DataFrame:
    return benchmark.peak_periods(_readings(spark, data_dir), as_of, k)


def run_monthly_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark.monthly_per_meter(_readings(spark, data_dir))


def run_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark.global_stats(_readings(spark, data_dir))


# ---------------------------------------------------------------- rollups


def run_rollup_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rollup_15min(_readings(spark, data_dir))


def run_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rollup_hourly(_readings(spark, data_dir))


def run_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rollup_daily(_readings(spark, data_dir))


def run_build_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    readings = ws.stored().readings()
    paths = {w: ws.fresh(name) for w, name in ROLLUP_TABLES.items()}
    rollups.build_rollups(spark, readings, paths)
    return rollups.build_rollups(spark, readings, paths)


def _refresh(ws: Workspace, width: str, as_of) -> DataFrame:
    """Copy the history-only rollup of ``width`` and refresh the copy with the current readings."""
    history = ws.history_rollups()
    path = ws.fresh(f"refresh_{ROLLUP_TABLES[width]}")
    rollups._write_rollup(history.rollup(width), path, "overwrite")
    return rollups.refresh_rollup(ws.spark, ws.stored().readings(), path, width, as_of)


def run_refresh_rollup(spark: SparkSession, data_dir: str, as_of=AS_OF, width: str = "15 minutes") -> DataFrame:
    return _refresh(_ws(spark, data_dir), width, as_of)


def run_refresh_rollups_by_policy(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ws = _ws(spark, data_dir)
    out = None
    for width in ROLLUP_TABLES:
        part = _refresh(ws, width, as_of).select(F.lit(width).alias("width"), *rollups.ROLLUP_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def run_meter_series_raw(spark: SparkSession, data_dir: str, as_of=AS_OF, meter_id=SERIES_METER,
                         width: str = "15 minutes") -> DataFrame:
    return rollups.meter_series_raw(_readings(spark, data_dir), meter_id, width,
                                    rollups.SERIES_PRESETS[width], as_of)


def run_meter_series_rollup(spark: SparkSession, data_dir: str, as_of=AS_OF, meter_id=SERIES_METER,
                            width: str = "15 minutes") -> DataFrame:
    ru = _ws(spark, data_dir).frame(width)
    return rollups.meter_series_rollup(ru, meter_id, rollups.SERIES_PRESETS[width], as_of)


def run_daily_energy_raw(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return rollups.daily_energy_raw(_readings(spark, data_dir), as_of, tz)


def run_daily_energy_rollup(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ,
                            preset: str = "daily") -> DataFrame:
    ru = _ws(spark, data_dir).frame("1 day" if preset == "daily" else "1 hour")
    return rollups.daily_energy_rollup(ru, as_of, tz)


# ---------------------------------------------------------------- dashboard


def run_live_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return dashboard.live_kpis(_readings(spark, data_dir), as_of)


def run_first_active_meters(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 5) -> DataFrame:
    return dashboard.first_active_meters(_readings(spark, data_dir), as_of, n)


def run_sampled_meter_trace(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 5) -> DataFrame:
    return dashboard.sampled_meter_trace(_readings(spark, data_dir), as_of, n)


def run_latest_snapshot(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 5) -> DataFrame:
    return dashboard.latest_snapshot(dashboard.sampled_meter_trace(_readings(spark, data_dir), as_of, n))


def _hourly(spark, data_dir):
    return _ws(spark, data_dir).frame("1 hour")


def _daily(spark, data_dir):
    return _ws(spark, data_dir).frame("1 day")


def run_today_vs_yesterday(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return dashboard.today_vs_yesterday(_hourly(spark, data_dir), as_of, tz)


def run_day_over_day(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return dashboard.day_over_day(dashboard.today_vs_yesterday(_hourly(spark, data_dir), as_of, tz))


def run_weekly_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return dashboard.weekly_trend(_daily(spark, data_dir), as_of, tz)


def run_monthly_by_region(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return dashboard.monthly_by_region(_daily(spark, data_dir), as_of, tz)


def run_region_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return dashboard.region_summary(dashboard.monthly_by_region(_daily(spark, data_dir), as_of, tz))


def run_region_share(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return dashboard.region_share(dashboard.monthly_by_region(_daily(spark, data_dir), as_of, tz))


def run_top_region(spark: SparkSession, data_dir: str, as_of=AS_OF, tz=dashboard.DASHBOARD_TZ) -> DataFrame:
    return dashboard.top_region(dashboard.monthly_by_region(_daily(spark, data_dir), as_of, tz))


def run_rollup_freshness(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return dashboard.rollup_freshness(_hourly(spark, data_dir), _daily(spark, data_dir), as_of)


def run_region_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.region_key(_readings(spark, data_dir))


def dashboard_panels(readings: DataFrame, hourly: DataFrame, daily: DataFrame, as_of,
                     tz: str = dashboard.DASHBOARD_TZ, n: int = 5) -> dict:
    """Every dashboard panel at one ``as_of``, by name."""
    trace = dashboard.sampled_meter_trace(readings, as_of, n)
    tvy = dashboard.today_vs_yesterday(hourly, as_of, tz)
    regions = dashboard.monthly_by_region(daily, as_of, tz)
    return {
        "live_kpis": dashboard.live_kpis(readings, as_of),
        "first_active_meters": dashboard.first_active_meters(readings, as_of, n),
        "sampled_meter_trace": trace,
        "latest_snapshot": dashboard.latest_snapshot(trace),
        "today_vs_yesterday": tvy,
        "day_over_day": dashboard.day_over_day(tvy),
        "weekly_trend": dashboard.weekly_trend(daily, as_of, tz),
        "monthly_by_region": regions,
        "region_summary": dashboard.region_summary(regions),
        "region_share": dashboard.region_share(regions),
        "top_region": dashboard.top_region(regions),
        "daily_energy_raw": rollups.daily_energy_raw(readings, as_of, tz),
        "daily_energy_rollup_daily": rollups.daily_energy_rollup(daily, as_of, tz),
        "daily_energy_rollup_hourly": rollups.daily_energy_rollup(hourly, as_of, tz),
        "rollup_freshness": dashboard.rollup_freshness(hourly, daily, as_of),
    }


def write_dashboard_snapshot(spark: SparkSession, readings: DataFrame, hourly: DataFrame, daily: DataFrame,
                             as_of, out_dir: str, tz: str = dashboard.DASHBOARD_TZ) -> DataFrame:
    """Write each panel's rows to ``out_dir/<panel>`` and return ``(panel, rows)``.

    Each panel is a small aggregate; its row count is read back from what was
    written, so an empty panel reports 0.
    """
    counts = []
    for name, df in dashboard_panels(readings, hourly, daily, as_of, tz).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        counts.append((name, spark.read.parquet(f"{out_dir}/{name}").count()))
    return spark.createDataFrame(counts, "panel string, rows bigint")


def run_dashboard_snapshot(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ws = _ws(spark, data_dir)
    wh = ws.rolled()
    return write_dashboard_snapshot(spark, wh.readings(), wh.rollup("1 hour"), wh.rollup("1 day"), as_of,
                                    ws.fresh("dashboard"))


# ---------------------------------------------------------------- energy


def run_latest_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.latest_energy(_ws(spark, data_dir).frame("history"))


def run_integrate_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.integrate_energy(_readings(spark, data_dir))


def run_resume_energy(spark: SparkSession, data_dir: str, resume_at=RESUME_AT) -> DataFrame:
    ws = _ws(spark, data_dir)
    seeds = energy.latest_energy(ws.history().readings())
    return energy.resume_energy(ws.stored().readings(), seeds, resume_at)


def run_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.daily_consumption(energy.integrate_energy(_readings(spark, data_dir)))


def run_derive_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.derive_current(_readings(spark, data_dir))


def run_load_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.load_band(_readings(spark, data_dir))


def run_load_band_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.load_band_pivot(_readings(spark, data_dir))


def run_meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.meter_gaps(_readings(spark, data_dir))


def run_power_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.power_spikes(_readings(spark, data_dir))


def run_load_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return audits.load_forecast(_hourly(spark, data_dir), as_of)


def run_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.register_reconciliation(_readings(spark, data_dir))


def run_meter_load_change(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return energy.meter_load_change(_readings(spark, data_dir), as_of)


# ---------------------------------------------------------------- benchmarks


def _elapsed_ms(df: DataFrame) -> float:
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return (time.perf_counter() - start) * 1000.0


def result_digest(df: DataFrame) -> tuple:
    """Row count, an order-independent checksum of the exact columns, and the sum of each double column.

    Computing it is one aggregation, so results of any size are compared
    without collecting them.  Compare digests with :func:`same_result`.
    """
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    exact = [F.col(c) for c in df.columns if c not in doubles]
    checksum = F.sum(F.xxhash64(*exact, F.lit(0)).cast("decimal(38,0)"))
    # Each row's weight follows from its exact columns, so values swapped between rows are seen.
    weight = F.pmod(F.xxhash64(*exact, F.lit(1)), F.lit(1000)) + 1
    row = df.agg(F.count(F.lit(1)), F.coalesce(checksum, F.lit(0)),
                 *[F.coalesce(F.sum(F.col(c) * weight), F.lit(0.0)) for c in doubles]).first()
    return tuple(row)


def same_result(a: tuple, b: tuple) -> bool:
    """Whether two digests agree, doubles within the rounding that another order of summing brings."""
    return a[:2] == b[:2] and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
                                  for x, y in zip(a[2:], b[2:], strict=True))


BENCHMARK_QUERIES = {
    1: lambda r, as_of: benchmark.hourly_avg_today(r, as_of),
    2: lambda r, as_of: benchmark.peak_periods(r, as_of),
    3: lambda r, as_of: benchmark.monthly_per_meter(r),
    4: lambda r, as_of: benchmark.global_stats(r),
}


def layout_benchmark(spark: SparkSession, day_table: str, out_dir: str, as_of) -> DataFrame:
    """Time the four benchmark queries on 3-hour, 1-day and 1-week layouts, before and after compaction.

    Builds the two copies, runs every query on every layout, compacts all
    partitions, runs them again, checks that each query's rows agree across
    all six configurations (raising if not), and writes the timings and the
    tables' sizes before and after compaction as CSV.
    """
    tables = {"1d": day_table}
    for layout in ("3h", "1w"):
        tables[layout] = f"{out_dir}/{LAYOUT_TABLES[layout]}"
        store.copy_with_layout(spark, day_table, tables[layout], LAYOUT_WIDTHS[layout])
    rows, sizes, first_digest = [], [], {}
    for compressed in (False, True):
        if compressed:
            for layout, path in tables.items():
                store.compact_partitions(spark, path, LAYOUT_WIDTHS[layout])
        sizes += [(r.table_name, compressed, r.total_bytes) for r in store.table_sizes(spark, tables).collect()]
        for layout, path in tables.items():
            table = store.read_stored(spark, path, LAYOUT_WIDTHS[layout])
            for q, build in BENCHMARK_QUERIES.items():
                ms = _elapsed_ms(build(table, as_of))
                digest = result_digest(build(table, as_of))
                if not same_result(first_digest.setdefault(q, digest), digest):
                    raise AssertionError(f"query {q} differs on layout {layout} (compressed={compressed})")
                rows.append((q, layout, compressed, digest[0], max(ms, 1e-3)))
    out = spark.createDataFrame(rows, "query_no int, layout string, compressed boolean, rows_returned bigint, "
                                      "execution_time_ms double")
    reports.export_csv(out, f"{out_dir}/timings_csv")
    reports.export_csv(spark.createDataFrame(sizes, "layout string, compressed boolean, total_bytes bigint"),
                       f"{out_dir}/sizes_csv")
    return out


def run_layout_benchmark(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    ws = _ws(spark, data_dir)
    return layout_benchmark(spark, _fresh_day_table(ws), ws.fresh("layout_benchmark"), as_of)


def raw_vs_rollup_benchmark(spark: SparkSession, readings: DataFrame, rollup_tables: dict, meter_id: str,
                            as_of) -> DataFrame:
    """Time each series preset from raw rows and from its rollup; row counts and speed-up."""
    rows = []
    for width, span in rollups.SERIES_PRESETS.items():
        raw = rollups.meter_series_raw(readings, meter_id, width, span, as_of)
        ru = rollups.meter_series_rollup(rollup_tables[width], meter_id, span, as_of)
        raw_ms, ru_ms = _elapsed_ms(raw), _elapsed_ms(ru)
        rows.append((width, raw.count(), ru.count(), raw_ms, ru_ms))
    out = spark.createDataFrame(rows, "series string, raw_rows bigint, rollup_rows bigint, raw_ms double, "
                                      "rollup_ms double")
    return out.withColumn("speedup", F.round(F.try_divide(F.col("raw_ms"), F.col("rollup_ms")), 2))


def run_raw_vs_rollup_benchmark(spark: SparkSession, data_dir: str, as_of=AS_OF,
                                meter_id=SERIES_METER) -> DataFrame:
    wh = _ws(spark, data_dir).rolled()
    tables = {w: wh.rollup(w) for w in ROLLUP_TABLES}
    return raw_vs_rollup_benchmark(spark, wh.readings(), tables, meter_id, as_of)


def compaction_order_benchmark(spark: SparkSession, readings: DataFrame, out_dir: str, meter_id: str,
                               as_of) -> DataFrame:
    """Size and one-meter read times of two compacted copies: newest rows first, and meter by meter.

    Raises if the copies give different series.
    """
    rows, first_digest = [], {}
    for row_order in ("newest_first", "by_meter"):
        path = f"{out_dir}/{row_order}"
        store.write_compacted(readings.select("chunk", *READING_COLUMNS), path, row_order)
        size = store.data_files(spark, path).agg(F.sum("bytes")).first()[0]
        for width, span in rollups.SERIES_PRESETS.items():
            series = rollups.meter_series_raw(store.read_stored(spark, path), meter_id, width, span, as_of)
            ms, digest = _elapsed_ms(series), result_digest(series)
            if not same_result(first_digest.setdefault(width, digest), digest):
                raise AssertionError(f"the {width} series differs between row orders")
            rows.append((row_order, width, digest[0], size, ms))
    return spark.createDataFrame(rows, "row_order string, series string, rows_returned bigint, total_bytes bigint, "
                                       "execution_time_ms double")


def run_compaction_order_benchmark(spark: SparkSession, data_dir: str, as_of=AS_OF, meter_id=SERIES_METER) -> DataFrame:
    ws = _ws(spark, data_dir)
    return compaction_order_benchmark(spark, ws.stored().readings(), ws.fresh("row_orders"), meter_id, as_of)


def full_rebuild(wh: Warehouse, history: DataFrame, messages: DataFrame, meter_id: str, as_of) -> DataFrame:
    """Everything from the history load to the dashboard, in order; returns each stored table's row count.

    Timings, sizes and dashboard panels are written beside the tables.  A second
    run over the same folder gives the same tables.
    """
    spark = wh.spark
    wh.load_history(history)
    wh.ingest(messages)
    layout_benchmark(spark, wh.readings_path, wh.root, as_of)
    wh.build_rollups()
    tables = {w: wh.rollup(w) for w in ROLLUP_TABLES}
    reports.export_csv(raw_vs_rollup_benchmark(spark, wh.readings(), tables, meter_id, as_of),
                       wh.path("rollup_timings_csv"))
    write_dashboard_snapshot(spark, wh.readings(), tables["1 hour"], tables["1 day"], as_of, wh.path("dashboard"))
    stored = {name: wh.layout(layout) for layout, name in LAYOUT_TABLES.items()}
    stored |= {name: tables[w] for w, name in ROLLUP_TABLES.items()}
    stored["rejected_messages"] = spark.read.schema("seq bigint").parquet(wh.quarantine_path)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def run_full_rebuild(spark: SparkSession, data_dir: str, as_of=AS_OF, meter_id=SERIES_METER) -> DataFrame:
    ws = _ws(spark, data_dir)
    return full_rebuild(Warehouse(spark, ws.fresh("rebuild")), ws.history_export(), ws.messages(), meter_id, as_of)


def upkeep_run(wh: Warehouse, messages: DataFrame, as_of) -> tuple[int, int, int]:
    """Take in a lot of messages, correct the rollups they touch and compact partitions over a day old.

    Every step goes on from what is stored, so a run that broke off is simply run
    again.  Returns how many readings are new to the rollups, how many buckets they
    touch, and how many partitions were compacted.
    """
    wh.ingest(msg.spread_messages(messages))
    new_readings, buckets = wh.roll_up_changes()
    report = store.compact_partitions(wh.spark, wh.readings_path, "1 day", "1 day", as_of)
    return new_readings, buckets, report.where("compacted").count()


def warehouse_upkeep(wh: Warehouse, messages: DataFrame) -> DataFrame:
    """One :func:`upkeep_run` for each UTC week of arrival, oldest first; returns a row for each week.

    Columns: ``week`` (its first instant), ``new_readings``, ``rejected`` messages,
    ``buckets`` that hold a new reading, and ``compacted`` partitions.
    """
    week = F.date_trunc("week", "received_at")
    rows = []
    for (start,) in messages.select(week.alias("week")).where("week is not null").distinct().orderBy("week").collect():
        end = start + timedelta(days=7)
        in_week = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))
        new_readings, buckets, compacted = upkeep_run(wh, messages.where(in_week), end)
        rejected = store.read_quarantine(wh.spark, wh.quarantine_path).where(in_week).count()
        rows.append((start, new_readings, rejected, buckets, compacted))
    return wh.spark.createDataFrame(rows, "week timestamp, new_readings long, rejected long, buckets long, compacted long")


def run_warehouse_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a warehouse that starts with the history export current over the whole feed."""
    ws = _ws(spark, data_dir)
    wh = Warehouse(spark, ws.fresh("upkeep"))
    wh.load_history(ws.history_export())
    wh.roll_up_changes()
    return warehouse_upkeep(wh, ws.messages())


# ---------------------------------------------------------------- streams

# Landed slices that a stream takes per micro-batch.
SLICES_PER_BATCH = 3


def _landed(ws: Workspace) -> str:
    """The broker capture replayed into a landing folder in seq order (once per workspace)."""
    landing = f"{ws.base}/landing"

    def build():
        messages = ws.messages()
        stream_ingest.replay_capture(ws.spark, messages, landing, stream_ingest.capture_slices(messages))
    ws._once("landing", build)
    return landing


def _first_seen(ws: Workspace) -> str:
    """Sink of the de-duplication stream over the landed capture (once per workspace)."""
    sink = f"{ws.base}/first_seen"

    def build():
        feed = stream_ingest.read_landing(ws.spark, _landed(ws), SLICES_PER_BATCH)
        stream_ingest.dedup_stream(ws.spark, feed, sink, f"{ws.base}/checkpoints/first_seen",
                                   "available_now").awaitTermination()
    ws._once("first_seen", build)
    return sink


def run_ingest_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a history-loaded table, stopping halfway and restarting from the checkpoint."""
    ws = _ws(spark, data_dir)
    wh = Warehouse(spark, ws.fresh("ingest_stream"))
    wh.load_history(ws.history_export())
    landing, ckpt = ws.fresh("landing"), ws.fresh("ingest_stream_ckpt")
    slices = stream_ingest.capture_slices(ws.messages())
    for first, last in ((0, slices // 2), (slices // 2, slices)):
        stream_ingest.replay_capture(spark, ws.messages(), landing, slices, first, last)
        feed = stream_ingest.read_landing(spark, landing, SLICES_PER_BATCH)
        stream_ingest.ingest_message_stream(spark, feed, wh.readings_path, wh.quarantine_path, ckpt,
                                            "available_now").awaitTermination()
    return wh.readings().select(*READING_COLUMNS)


def run_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return stream_ingest.read_first_seen(spark, _first_seen(ws))


def run_hourly_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    out, ckpt = ws.fresh("hourly_kpis"), ws.fresh("hourly_kpis_ckpt")
    stream_kpis.hourly_kpis_stream(spark, _first_seen(ws), out, ckpt, "available_now").awaitTermination()
    return small_sorted(spark.read.parquet(out), "hour")


def run_hourly_kpis_stream_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact live figures of the feed's hours, continuing the loaded history."""
    ws = _ws(spark, data_dir)
    out, history = ws.fresh("exact_kpis"), ws.history().readings()
    stream_kpis.exact_kpis_stream(spark, _first_seen(ws), history, out, ws.fresh("exact_kpis_ckpt"), "available_now").awaitTermination()
    return stream_kpis.read_exact_kpis(spark, out, history)


def run_stream_energy(spark: SparkSession, data_dir: str, resume_at=RESUME_AT) -> DataFrame:
    ws = _ws(spark, data_dir)
    history = ws.history().readings()
    seeds_path = ws.fresh("stream_energy_seeds")
    energy.latest_energy(history).write.parquet(seeds_path)
    seeds = spark.read.parquet(seeds_path)
    out, ckpt = ws.fresh("stream_energy"), ws.fresh("stream_energy_ckpt")
    stream_energy_mod.stream_energy(spark, _first_seen(ws), history, seeds, out, ckpt, resume_at,
                                    trigger="available_now").awaitTermination()
    return stream_energy_mod.read_register(spark, out)


# Parts in which the feed reaches the rollup stream, which restarts for each.
FEED_PARTS = 4


def _streamed_rollup(ws: Workspace, lateness: str) -> str:
    """Folder of the rollup stream after the feed came in part by part (once per workspace and lateness)."""
    name = f"streamed_rollup_{lateness.replace(' ', '_')}"
    path = f"{ws.base}/{name}"

    def build():
        if ws.messages().isEmpty():
            return
        landing, sink, ckpt = ws.fresh("landing"), ws.fresh("first_seen"), ws.fresh(f"{name}_ckpt")
        slices = stream_ingest.capture_slices(ws.messages())
        cuts = [slices * i // FEED_PARTS for i in range(FEED_PARTS + 1)]
        for first, last in pairwise(cuts):
            stream_ingest.replay_capture(ws.spark, ws.messages(), landing, slices, first, last)
            stream_ingest.dedup_stream(ws.spark, stream_ingest.read_landing(ws.spark, landing), sink, f"{ckpt}/first_seen",
                                       "available_now").awaitTermination()
            stream_rollup_mod.stream_rollup(ws.spark, sink, path, lateness, f"{ckpt}/rollup", "available_now").awaitTermination()
    ws._once(name, build)
    return path


def run_stream_rollup(spark: SparkSession, data_dir: str, lateness: str = "3 days") -> DataFrame:
    """The three rollups as the stream keeps them, without readings that came later than ``lateness``."""
    path = _streamed_rollup(_ws(spark, data_dir), lateness)
    return reduce(DataFrame.unionByName, [
        stream_rollup_mod.read_streamed_rollup(spark, path, width).select(F.lit(width).alias("width"), "*")
        for width in ROLLUP_TABLES])


def run_repair_rollups(spark: SparkSession, data_dir: str, lateness: str = "3 days") -> DataFrame:
    """Store the rollup stream's three rollups, and correct what readings too late for it left wrong."""
    ws = _ws(spark, data_dir)
    streamed, repaired = _streamed_rollup(ws, lateness), []
    for width, name in ROLLUP_TABLES.items():
        path = ws.fresh(f"stream_{name}")
        rollups.store_rollup(stream_rollup_mod.read_streamed_rollup(spark, streamed, width), path)
        found = rollups.repair_rollup(spark, ws.stored().readings(), path, width, ws.fresh("repaired"))
        repaired.append(found.select(F.lit(width).alias("width"), "*"))
    return reduce(DataFrame.unionByName, repaired)


__all__ = [name for name in dir() if name.startswith("run_")] + [
    "AS_OF", "RESUME_AT", "SERIES_METER", "Workspace", "dashboard_panels", "layout_benchmark",
    "raw_vs_rollup_benchmark", "write_dashboard_snapshot",
]


# What each week's run of the upkeep does, over the views ``decoded`` (accepted messages) and ``history`` (loaded rows).
WAREHOUSE_UPKEEP_SQL = """
WITH arrivals AS (
  SELECT d.meter_id, d."timestamp", date_trunc('week', timezone('UTC', m.received_at)) AS week,
         row_number() OVER (PARTITION BY d.meter_id, d."timestamp" ORDER BY seq) AS rn
  FROM decoded d JOIN meter_messages m USING (seq)
),
added AS (
  SELECT meter_id, "timestamp", week FROM arrivals a
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM history h WHERE h.meter_id = a.meter_id AND h."timestamp" = a."timestamp")
),
runs AS (
  SELECT week, week + INTERVAL 6 DAY AS cutoff, lag(week + INTERVAL 6 DAY) OVER (ORDER BY week) AS earlier_cutoff
  FROM (SELECT DISTINCT date_trunc('week', timezone('UTC', received_at)) AS week FROM meter_messages)
),
days AS (
  SELECT DISTINCT date_trunc('day', "timestamp") + INTERVAL 1 DAY AS day_end, week FROM added
  UNION SELECT DISTINCT date_trunc('day', "timestamp") + INTERVAL 1 DAY, TIMESTAMP '1970-01-01' FROM history
),
buckets AS (
  SELECT DISTINCT week, width, meter_id, time_bucket(width, "timestamp", TIMESTAMP '1970-01-01') AS bucket
  FROM added, (VALUES (INTERVAL 15 MINUTE), (INTERVAL 1 HOUR), (INTERVAL 1 DAY)) AS widths(width)
)
SELECT week, (SELECT count(*) FROM added WHERE added.week = runs.week) AS new_readings,
       (SELECT count(*) FROM rejected JOIN meter_messages m USING (seq)
        WHERE date_trunc('week', timezone('UTC', m.received_at)) = runs.week) AS rejected,
       (SELECT count(*) FROM buckets WHERE buckets.week = runs.week) AS buckets,
       (SELECT count(DISTINCT day_end) FROM days
        WHERE day_end <= cutoff AND days.week <= runs.week
          AND (earlier_cutoff IS NULL OR day_end > earlier_cutoff OR days.week = runs.week)) AS compacted
FROM runs ORDER BY week
"""
