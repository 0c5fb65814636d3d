"""Whole DuckDB statements of the jobs in :mod:`meterflow.plans.jobs`.

Each statement reads only the raw tables of a data folder (``readings``,
``meter_messages``, ``query_timings``, ``size_snapshots``) registered as views,
and states what the matching job returns, with the same parameters.  They are
an independent second implementation used by the tests; the jobs never run
them.
"""

from __future__ import annotations

from datetime import timedelta

from meterflow.functions.timefn import DASHBOARD_TZ, local_period_start, to_instant
from meterflow.operators import audits, benchmark, dashboard, energy, reports, rollups
from meterflow.operators.rollups import POLICIES, refresh_window
from meterflow.plans.jobs import AS_OF, RESUME_AT, SERIES_METER, WAREHOUSE_UPKEEP_SQL
from meterflow.sources import messages, store
from meterflow.streaming import kpis

_INTERVALS = {"15 minutes": "15 MINUTE", "1 hour": "1 HOUR", "1 day": "1 DAY"}
_SPANS = {"15 minutes": "1 DAY", "1 hour": "7 DAY", "1 day": "30 DAY"}


def _ts(value) -> str:
    return to_instant(value).strftime("%Y-%m-%d %H:%M:%S.%f")


def with_views(sql: str, views: dict) -> str:
    """Prefix ``sql`` with common table expressions named by ``views``."""
    body = sql.strip()
    ctes = ",\n".join(f"{name} AS ({text})" for name, text in views.items())
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:]}"
    return f"WITH {ctes}\n{body}"


def _rollup(width: str) -> str:
    return rollups.ROLLUP_SQL.format(width=_INTERVALS[width])


def _stored_views(extra: dict | None = None) -> dict:
    views = {"stored_readings": store.STORED_READINGS_SQL}
    views.update(extra or {})
    return views


def _dash_params(as_of, tz=DASHBOARD_TZ) -> dict:
    return {
        "as_of": _ts(as_of), "tz": tz, "n": 5,
        "today": _ts(local_period_start(as_of, tz, "day")),
        "tomorrow": _ts(local_period_start(as_of, tz, "day", 1)),
        "yesterday": _ts(local_period_start(as_of, tz, "day", -1)),
        "month_start": _ts(local_period_start(as_of, tz, "month")),
        "month_end": _ts(local_period_start(as_of, tz, "month", 1)),
    }


def _rollup_views() -> dict:
    return _stored_views({"rollup_hourly": _rollup("1 hour"), "rollup_daily": _rollup("1 day")})


def _chunk_sql(seconds: int) -> str:
    return f'(epoch_us("timestamp") // 1000000 - (epoch_us("timestamp") // 1000000) % {seconds})'


def _refresh_sql(width: str, as_of) -> str:
    first, end = refresh_window(as_of, width, *POLICIES[width])
    inside = f"bucket >= TIMESTAMP '{_ts(first)}' AND bucket < TIMESTAMP '{_ts(end)}'"
    hist = _rollup(width).replace("stored_readings", "history_readings")
    return (f"SELECT * FROM ({hist}) WHERE NOT ({inside}) "
            f"UNION ALL SELECT * FROM ({_rollup(width)}) WHERE {inside}")


def statements(as_of=AS_OF, meter_id=SERIES_METER, resume_at=RESUME_AT) -> dict:
    """Statement per job name, for the default parameters of the jobs."""
    a = _ts(as_of)
    p = _dash_params(as_of)
    utc_midnight = _ts(local_period_start(as_of, "UTC", "day"))
    stored = _stored_views()
    out = {
        "decode_messages": messages.DECODE_MESSAGES_SQL,
        "reject_messages": messages.REJECT_MESSAGES_SQL,
        "message_quality_report": messages.MESSAGE_QUALITY_REPORT_SQL,
        "load_history": store.HISTORY_SQL,
        "ingest_message_batch": store.STORED_READINGS_SQL,
        "scan_readings_range": with_views(
            "SELECT * FROM stored_readings WHERE \"timestamp\" >= TIMESTAMP '2025-02-10 00:00:00' "
            "AND \"timestamp\" < TIMESTAMP '2025-02-17 00:00:00'", stored),
        "hourly_avg_today": with_views(benchmark.HOURLY_AVG_TODAY_SQL.format(start=utc_midnight), stored),
        "peak_periods": with_views(benchmark.PEAK_PERIODS_SQL.format(as_of=a, k=10), stored),
        "monthly_per_meter": with_views(benchmark.MONTHLY_PER_METER_SQL, stored),
        "global_stats": with_views(benchmark.GLOBAL_STATS_SQL, stored),
        "rollup_15min": with_views(_rollup("15 minutes"), stored),
        "rollup_hourly": with_views(_rollup("1 hour"), stored),
        "rollup_daily": with_views(_rollup("1 day"), stored),
        "build_rollups": with_views(
            " UNION ALL ".join(f"SELECT '{w}' AS width, * FROM ({_rollup(w)})" for w in _INTERVALS), stored),
        "meter_series_raw": with_views(rollups.METER_SERIES_RAW_SQL.format(
            width=_INTERVALS["15 minutes"], meter_id=meter_id, as_of=a, span=_SPANS["15 minutes"]), stored),
        "meter_series_rollup": with_views(rollups.METER_SERIES_ROLLUP_SQL.format(
            rollup=_rollup("15 minutes"), meter_id=meter_id, as_of=a, span=_SPANS["15 minutes"]), stored),
        "daily_energy_raw": with_views(rollups.DAILY_ENERGY_RAW_SQL.format(as_of=a, tz=DASHBOARD_TZ), stored),
        "daily_energy_rollup": with_views(rollups.DAILY_ENERGY_ROLLUP_SQL.format(
            rollup=_rollup("1 day"), as_of=a, tz=DASHBOARD_TZ), stored),
        "live_kpis": with_views(dashboard.LIVE_KPIS_SQL.format(**p), stored),
        "first_active_meters": with_views(dashboard.FIRST_ACTIVE_METERS_SQL.format(**p), stored),
        "sampled_meter_trace": with_views(dashboard.SAMPLED_METER_TRACE_SQL.format(**p), stored),
        "latest_snapshot": with_views(dashboard.LATEST_SNAPSHOT_SQL.format(**p), stored),
        "today_vs_yesterday": with_views(dashboard.TODAY_VS_YESTERDAY_SQL.format(**p), _rollup_views()),
        "day_over_day": with_views(dashboard.DAY_OVER_DAY_SQL.format(**p), _rollup_views()),
        "weekly_trend": with_views(dashboard.WEEKLY_TREND_SQL.format(**p), _rollup_views()),
        "monthly_by_region": with_views(dashboard.MONTHLY_BY_REGION_SQL.format(**p), _rollup_views()),
        "region_summary": with_views(dashboard.REGION_SUMMARY_SQL.format(**p), _rollup_views()),
        "region_share": with_views(dashboard.REGION_SHARE_SQL.format(**p), _rollup_views()),
        "top_region": with_views(dashboard.TOP_REGION_SQL.format(**p), _rollup_views()),
        "rollup_freshness": with_views(dashboard.ROLLUP_FRESHNESS_SQL.format(**p), _rollup_views()),
        "region_key": with_views(dashboard.REGION_KEY_SQL, stored),
        "latest_energy": with_views(energy.LATEST_ENERGY_SQL, {"stored_readings": store.HISTORY_SQL}),
        "integrate_energy": with_views(energy.INTEGRATE_ENERGY_SQL.format(baseline=0), stored),
        "daily_consumption": with_views(energy.DAILY_CONSUMPTION_SQL.format(baseline=0), stored),
        "derive_current": with_views(energy.DERIVE_CURRENT_SQL, stored),
        "load_band": with_views(energy.LOAD_BAND_SQL, stored),
        "load_band_pivot": with_views(energy.LOAD_BAND_PIVOT_SQL, stored),
        "meter_load_change": with_views(energy.METER_LOAD_CHANGE_SQL.format(as_of=a), stored),
        "meter_gaps": with_views(energy.METER_GAPS_SQL, stored),
        "power_spikes": with_views(audits.POWER_SPIKES_SQL, stored),
        "load_forecast": with_views(audits.LOAD_FORECAST_SQL.format(as_of=a), _rollup_views()),
        "register_reconciliation": with_views(audits.REGISTER_RECONCILIATION_SQL.format(baseline=0), stored),
        "feed_delay_report": with_views(audits.FEED_DELAY_REPORT_SQL, {"arrivals": messages.FIRST_ARRIVALS_SQL}),
        "backfill_readings": store.BACKFILL_READINGS_SQL,
        "timing_change_report": reports.TIMING_CHANGE_REPORT_SQL,
        "timing_pivot": reports.TIMING_PIVOT_SQL.format(compressed="false"),
        "storage_efficiency": reports.STORAGE_EFFICIENCY_SQL,
        "export_csv": reports.STORAGE_EFFICIENCY_SQL,
        "ingest_message_stream": store.STORED_READINGS_SQL,
        "dedup_stream": messages.FIRST_SEEN_SQL,
    }
    hist_views = {"stored_readings": store.STORED_READINGS_SQL, "history_readings": store.HISTORY_SQL}
    out["hourly_kpis_stream_exact_rows"] = with_views(kpis.EXACT_KPIS_SQL, hist_views)
    seeds = energy.LATEST_ENERGY_SQL.replace("stored_readings", "history_readings")
    out["resume_energy"] = with_views(
        energy.RESUME_ENERGY_SQL.format(order_col='"timestamp"', baseline=0, resume_at=_ts(resume_at)),
        dict(hist_views, seeds=seeds,
             new_rows=f"SELECT * FROM stored_readings WHERE \"timestamp\" >= TIMESTAMP '{_ts(resume_at)}'"))
    fresh_rows = ("SELECT f.* FROM (" + messages.FIRST_SEEN_SQL + ") f WHERE NOT EXISTS (SELECT 1 FROM "
                  "history_readings h WHERE h.meter_id = f.meter_id AND h.\"timestamp\" = f.\"timestamp\")")
    out["stream_energy"] = with_views(
        energy.RESUME_ENERGY_SQL.format(order_col="seq", baseline=0, resume_at=_ts(resume_at))
        .replace('SELECT meter_id, "timestamp",\n       sign(total)', 'SELECT seq, meter_id, "timestamp",\n       sign(total)')
        .replace('  SELECT meter_id, "timestamp",\n         start_num', '  SELECT seq, meter_id, "timestamp",\n         start_num'),
        dict(hist_views, seeds=seeds, new_rows=fresh_rows))
    out["refresh_rollup"] = with_views(_refresh_sql("15 minutes", as_of), hist_views)
    out["refresh_rollups_by_policy"] = with_views(" UNION ALL ".join(
        f"SELECT '{w}' AS width, * FROM ({_refresh_sql(w, as_of)})" for w in POLICIES), hist_views)
    layouts = {"3h": 10800, "1w": 604800}
    out["copy_layouts"] = with_views(" UNION ALL ".join(
        f"SELECT '{name}' AS layout, {_chunk_sql(sec)} AS chunk, * FROM stored_readings"
        for name, sec in layouts.items()), stored)
    parts = (f"SELECT {_chunk_sql(86400)} AS chunk, count(*) AS rows FROM stored_readings GROUP BY 1")
    out["list_partitions"] = with_views(
        "SELECT chunk, make_timestamp(chunk * 1000000) AS range_start, "
        "make_timestamp((chunk + 86400) * 1000000) AS range_end, rows FROM (" + parts + ") ORDER BY chunk", stored)
    cutoff = _ts(to_instant(as_of) - timedelta(days=1))
    out["compact_partitions"] = with_views(
        "SELECT chunk, make_timestamp((chunk + 86400) * 1000000) AS range_end, rows, "
        f"make_timestamp((chunk + 86400) * 1000000) <= TIMESTAMP '{cutoff}' AS compacted "
        "FROM (" + parts + ") ORDER BY chunk", stored)
    out["partition_counts"] = with_views(" UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(DISTINCT {_chunk_sql(sec)}) AS chunk_count FROM stored_readings"
        for name, sec in (("energy_readings", 86400), ("energy_readings_3h", 10800),
                          ("energy_readings_week", 604800))), stored)
    counts = {"energy_readings": "stored_readings", "energy_readings_3h": "stored_readings",
              "energy_readings_week": "stored_readings", "energy_readings_15min": f"({_rollup('15 minutes')})",
              "energy_readings_hourly": f"({_rollup('1 hour')})", "energy_readings_daily": f"({_rollup('1 day')})",
              "rejected_messages": f"({messages.REJECT_MESSAGES_SQL})"}
    out["full_rebuild"] = with_views(" UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows FROM {source}" for name, source in counts.items()), stored)
    out["warehouse_upkeep"] = with_views(WAREHOUSE_UPKEEP_SQL, {
        "decoded": messages.DECODE_MESSAGES_SQL, "history": store.HISTORY_SQL, "rejected": messages.REJECT_MESSAGES_SQL})
    panels = ["live_kpis", "first_active_meters", "sampled_meter_trace", "latest_snapshot", "today_vs_yesterday",
              "day_over_day", "weekly_trend", "monthly_by_region", "region_summary", "region_share", "top_region",
              "daily_energy_raw", "rollup_freshness"]
    counted = [(name, out[name]) for name in panels]
    counted.append(("daily_energy_rollup_daily", out["daily_energy_rollup"]))
    counted.append(("daily_energy_rollup_hourly", with_views(rollups.DAILY_ENERGY_ROLLUP_SQL.format(
        rollup=_rollup("1 hour"), as_of=a, tz=DASHBOARD_TZ), stored)))
    out["dashboard_snapshot"] = " UNION ALL ".join(
        f"SELECT '{name}' AS panel, (SELECT count(*) FROM ({sql})) AS rows" for name, sql in counted)
    return out
