"""Dashboard panels: live figures, today against yesterday, weekly and monthly views.

All panels of one render share one ``as_of`` instant.  Raw-reading panels read
only the last hour or week of the stored table (pruned by partition); the
day, week and month panels read the hourly and daily rollups.  Calendar bounds
are local to ``tz`` (Africa/Kigali by default) and computed once on the driver.
Post-processing that a UI would do on a handful of rows (totals, shares, the
top region) is expressed on the small aggregated DataFrames, not collected.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import cents, round_ratio
from meterflow.functions.ordering import small_sorted
from meterflow.functions.timefn import (
    DASHBOARD_TZ, chunk_for_instant, local_date, local_hour, local_period_start, micros, to_instant, ts_lit,
)
from meterflow.sources.store import since


def _last_hour(readings: DataFrame, as_of) -> DataFrame:
    return since(readings, to_instant(as_of) - timedelta(hours=1))


def _rollup_since(rollup_rows: DataFrame, start, end=None) -> DataFrame:
    cond = F.col("bucket") >= ts_lit(start)
    if end is not None:
        cond = cond & (F.col("bucket") < ts_lit(end))
    if "chunk" in rollup_rows.columns:
        cond = cond & (F.col("chunk") >= F.lit(chunk_for_instant(start, "1 day")))
        if end is not None:
            cond = cond & (F.col("chunk") <= F.lit(chunk_for_instant(end, "1 day")))
    return rollup_rows.where(cond)


def live_kpis(readings: DataFrame, as_of) -> DataFrame:
    """Last hour: exact distinct meters, mean and peak power rounded half away to 2 decimals.

    The mean is rounded from its exact value (sum of whole centiwatts over the
    count).  With no rows in the last hour the single row is ``(0, null, null)``.
    """
    agg = _last_hour(readings, as_of).agg(
        F.count_distinct("meter_id").alias("active_meters"),
        F.sum(cents("power")).alias("_sum"),
        F.count("power").alias("_n"),
        F.max("power").alias("_peak"),
    )
    return agg.select(
        F.col("active_meters").cast("long").alias("active_meters"),
        round_ratio(F.col("_sum"), F.col("_n") * F.lit(100), 2).alias("avg_power"),
        round_ratio(cents("_peak"), F.lit(100), 2).alias("peak_power"),
    )


def first_active_meters(readings: DataFrame, as_of, n: int = 5) -> DataFrame:
    """The ``n`` smallest meter IDs (binary text order) with a reading in the last hour."""
    return (_last_hour(readings, as_of).select("meter_id").distinct()
            .orderBy("meter_id").limit(n))


def sampled_meter_trace(readings: DataFrame, as_of, n: int = 5) -> DataFrame:
    """Last-hour readings of the sampled meters, oldest first.

    The sample holds at most ``n`` IDs, so it is broadcast into a semi-join.
    """
    ids = first_active_meters(readings, as_of, n)
    return (_last_hour(readings, as_of).join(F.broadcast(ids), "meter_id", "left_semi")
            .select("timestamp", "meter_id", "power", "voltage", "energy")
            .transform(lambda df: small_sorted(df, "timestamp", "meter_id")))


def latest_snapshot(trace: DataFrame) -> DataFrame:
    """Per meter: newest timestamp and, column by column, the newest non-null value."""
    def newest(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(c)
    return (trace.groupBy("meter_id")
            .agg(F.max("timestamp").alias("last_seen"), newest("power"), newest("voltage"), newest("energy"))
            .transform(lambda df: small_sorted(df, "meter_id")))


def today_vs_yesterday(hourly: DataFrame, as_of, tz: str = DASHBOARD_TZ) -> DataFrame:
    """Summed energy per local hour: today up to ``as_of`` against all of yesterday.

    One conditional aggregation over the two local days of the hourly rollup;
    a missing side is 0 and an hour present on neither side has no row.
    """
    today = local_period_start(as_of, tz, "day")
    tomorrow = local_period_start(as_of, tz, "day", 1)
    yesterday = local_period_start(as_of, tz, "day", -1)
    is_today = (F.col("bucket") >= ts_lit(today)) & (F.col("bucket") < ts_lit(tomorrow)) & (
        F.col("bucket") <= ts_lit(as_of))
    is_yesterday = (F.col("bucket") >= ts_lit(yesterday)) & (F.col("bucket") < ts_lit(today))
    rows = _rollup_since(hourly, yesterday, tomorrow).where(is_today | is_yesterday)
    return (rows.groupBy(local_hour("bucket", tz).alias("hour"))
            .agg(F.coalesce(F.sum(F.when(is_today, F.col("total_energy"))), F.lit(0.0)).alias("today_energy"),
                 F.coalesce(F.sum(F.when(is_yesterday, F.col("total_energy"))), F.lit(0.0))
                 .alias("yesterday_energy"))
            .select(F.col("hour").cast("int").alias("hour"), "today_energy", "yesterday_energy")
            .transform(lambda df: small_sorted(df, "hour")))


def day_over_day(hours: DataFrame) -> DataFrame:
    """Today's and yesterday's totals (divided by 1000) and the percent change; 0 when yesterday is 0."""
    tot = hours.agg(
        (F.coalesce(F.sum("today_energy"), F.lit(0.0)) / 1000).alias("today_total"),
        (F.coalesce(F.sum("yesterday_energy"), F.lit(0.0)) / 1000).alias("yesterday_total"),
    )
    change = F.when(F.col("yesterday_total") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("today_total") - F.col("yesterday_total"), F.col("yesterday_total")) * 100)
    return tot.select("today_total", "yesterday_total", change.alias("change_pct"))


def weekly_trend(daily: DataFrame, as_of, tz: str = DASHBOARD_TZ) -> DataFrame:
    """Per local date over 7 days: energy / 1000, mean of the daily means, and peak power."""
    start = to_instant(as_of) - timedelta(days=7)
    return (_rollup_since(daily, start).groupBy(local_date("bucket", tz).alias("day"))
            .agg((F.sum("total_energy") / 1000).alias("total_kwh"),
                 F.avg("avg_power").alias("avg_power_w"),
                 F.max("max_power").alias("peak_power_w"))
            .transform(lambda df: small_sorted(df, "day")))


def region_of(meter_id) -> F.Column:
    """Region of a meter: the first character of its ID."""
    return F.substring(F.col(meter_id) if isinstance(meter_id, str) else meter_id, 1, 1)


def region_label(region) -> F.Column:
    return F.concat(F.lit("Region "), F.col(region) if isinstance(region, str) else region)


def monthly_by_region(daily: DataFrame, as_of, tz: str = DASHBOARD_TZ) -> DataFrame:
    """Current local month per region: exact meter count, energy / 1000, mean of means, peak."""
    start = local_period_start(as_of, tz, "month")
    end = local_period_start(as_of, tz, "month", 1)
    return (_rollup_since(daily, start, end).groupBy(region_of("meter_id").alias("region"))
            .agg(F.count_distinct("meter_id").cast("long").alias("meter_count"),
                 (F.sum("total_energy") / 1000).alias("total_kwh"),
                 F.avg("avg_power").alias("avg_power_w"),
                 F.max("max_power").alias("peak_power_w"))
            .transform(lambda df: small_sorted(df, "region")))


def region_summary(regions: DataFrame) -> DataFrame:
    """Number of regions and their total energy in MWh (0 when there are none)."""
    return regions.agg(F.count(F.lit(1)).alias("regions"),
                       (F.coalesce(F.sum("total_kwh"), F.lit(0.0)) / 1000).alias("total_mwh"))


def region_share(regions: DataFrame) -> DataFrame:
    """Each region's fraction of the month's energy.

    The input holds one row per region (a handful), so the total is a window
    over the whole, small frame.
    """
    total = F.sum("total_kwh").over(Window.partitionBy())
    share = F.when((total != 0) & F.col("total_kwh").isNotNull(), F.try_divide(F.col("total_kwh"), total))
    return small_sorted(regions.select("region", "total_kwh", share.alias("share")), "region")


def top_region(regions: DataFrame) -> DataFrame:
    """The region with the largest non-null energy; the smallest region wins a tie."""
    return (regions.where(F.col("total_kwh").isNotNull())
            .orderBy(F.desc("total_kwh"), F.asc("region")).limit(1)
            .select("region", region_label("region").alias("region_label"), "total_kwh"))


def rollup_freshness(hourly: DataFrame, daily: DataFrame, as_of,
                     ok_below: float = 2.0, warn_below: float = 6.0) -> DataFrame:
    """Lag of each rollup's newest bucket start behind ``as_of``, with a status.

    ``lag_hours`` is rounded half away from zero to 1 decimal from the exact
    microsecond difference; the status is judged on the rounded value.  An
    empty rollup gives null lag and 'danger'.
    """
    def one(name, df):
        last = df.agg(F.max("bucket").alias("last_bucket"))
        lag = round_ratio(micros(ts_lit(as_of)) - micros("last_bucket"), F.lit(3_600_000_000), 1)
        return last.select(F.lit(name).alias("view"), "last_bucket", lag.alias("lag_hours"))
    both = one("hourly", hourly).unionByName(one("daily", daily))
    status = (F.when(F.col("lag_hours") < ok_below, "ok")
              .when(F.col("lag_hours") < warn_below, "warn").otherwise("danger"))
    return both.select("view", "last_bucket", "lag_hours", status.alias("status"))


def region_key(readings: DataFrame) -> DataFrame:
    """One row per distinct meter: its region and display label."""
    return (readings.select("meter_id").distinct()
            .select("meter_id", region_of("meter_id").alias("region"),
                    region_label(region_of("meter_id")).alias("region_label")))


# DuckDB statements over views ``stored_readings``, ``rollup_hourly`` and
# ``rollup_daily``.  Placeholders: {as_of} UTC instant, {tz} zone, and
# precomputed local bounds {today}, {tomorrow}, {yesterday}, {month_start},
# {month_end} as UTC timestamps.
LIVE_KPIS_SQL = """
SELECT count(DISTINCT meter_id) AS active_meters,
       CASE WHEN count(power) > 0 THEN
         sign(sum(round(power * 100)::HUGEINT)) *
         ((2 * abs(sum(round(power * 100)::HUGEINT)) + count(power)) // (2 * count(power))) / 100.0
       END AS avg_power,
       round(max(power), 2) AS peak_power
FROM stored_readings WHERE "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 1 HOUR
"""

FIRST_ACTIVE_METERS_SQL = """
SELECT DISTINCT meter_id FROM stored_readings
WHERE "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 1 HOUR ORDER BY meter_id LIMIT {n}
"""

SAMPLED_METER_TRACE_SQL = """
SELECT "timestamp", meter_id, power, voltage, energy FROM stored_readings
WHERE "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 1 HOUR
  AND meter_id IN (""" + FIRST_ACTIVE_METERS_SQL + """)
ORDER BY "timestamp", meter_id
"""

LATEST_SNAPSHOT_SQL = """
SELECT meter_id, max("timestamp") AS last_seen,
       arg_max(power, "timestamp") FILTER (WHERE power IS NOT NULL) AS power,
       arg_max(voltage, "timestamp") FILTER (WHERE voltage IS NOT NULL) AS voltage,
       arg_max(energy, "timestamp") FILTER (WHERE energy IS NOT NULL) AS energy
FROM (""" + SAMPLED_METER_TRACE_SQL + """) GROUP BY meter_id ORDER BY meter_id
"""

TODAY_VS_YESTERDAY_SQL = """
SELECT CAST(hour(timezone('{tz}', timezone('UTC', bucket))) AS INTEGER) AS hour,
       coalesce(sum(total_energy) FILTER (WHERE bucket >= TIMESTAMP '{today}' AND bucket < TIMESTAMP '{tomorrow}'
                                            AND bucket <= TIMESTAMP '{as_of}'), 0) AS today_energy,
       coalesce(sum(total_energy) FILTER (WHERE bucket >= TIMESTAMP '{yesterday}' AND bucket < TIMESTAMP '{today}'), 0)
         AS yesterday_energy
FROM rollup_hourly
WHERE (bucket >= TIMESTAMP '{today}' AND bucket < TIMESTAMP '{tomorrow}' AND bucket <= TIMESTAMP '{as_of}')
   OR (bucket >= TIMESTAMP '{yesterday}' AND bucket < TIMESTAMP '{today}')
GROUP BY 1 ORDER BY 1
"""

DAY_OVER_DAY_SQL = """
SELECT coalesce(sum(today_energy), 0) / 1000 AS today_total,
       coalesce(sum(yesterday_energy), 0) / 1000 AS yesterday_total,
       CASE WHEN coalesce(sum(yesterday_energy), 0) = 0 THEN 0.0
            ELSE (coalesce(sum(today_energy), 0) / 1000 - coalesce(sum(yesterday_energy), 0) / 1000)
                 / (coalesce(sum(yesterday_energy), 0) / 1000) * 100 END AS change_pct
FROM (""" + TODAY_VS_YESTERDAY_SQL + """)
"""

WEEKLY_TREND_SQL = """
SELECT CAST(timezone('{tz}', timezone('UTC', bucket)) AS DATE) AS day, sum(total_energy) / 1000 AS total_kwh,
       avg(avg_power) AS avg_power_w, max(max_power) AS peak_power_w
FROM rollup_daily WHERE bucket >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""

MONTHLY_BY_REGION_SQL = """
SELECT substr(meter_id, 1, 1) AS region, count(DISTINCT meter_id) AS meter_count,
       sum(total_energy) / 1000 AS total_kwh, avg(avg_power) AS avg_power_w, max(max_power) AS peak_power_w
FROM rollup_daily WHERE bucket >= TIMESTAMP '{month_start}' AND bucket < TIMESTAMP '{month_end}'
GROUP BY 1 ORDER BY 1
"""

REGION_SUMMARY_SQL = """
SELECT count(*) AS regions, coalesce(sum(total_kwh), 0) / 1000 AS total_mwh FROM (""" + MONTHLY_BY_REGION_SQL + """)
"""

REGION_SHARE_SQL = """
SELECT region, total_kwh,
       CASE WHEN sum(total_kwh) OVER () <> 0 AND total_kwh IS NOT NULL
            THEN total_kwh / sum(total_kwh) OVER () END AS share
FROM (""" + MONTHLY_BY_REGION_SQL + """) ORDER BY region
"""

TOP_REGION_SQL = """
SELECT region, 'Region ' || region AS region_label, total_kwh FROM (""" + MONTHLY_BY_REGION_SQL + """)
WHERE total_kwh IS NOT NULL ORDER BY total_kwh DESC, region LIMIT 1
"""

ROLLUP_FRESHNESS_SQL = """
SELECT view, last_bucket, lag_hours,
       CASE WHEN lag_hours < 2 THEN 'ok' WHEN lag_hours < 6 THEN 'warn' ELSE 'danger' END AS status
FROM (
  SELECT view, last_bucket,
         sign(d) * ((2 * abs(d) * 10 + 3600000000) // 7200000000) / 10.0 AS lag_hours
  FROM (
    SELECT 'hourly' AS view, max(bucket) AS last_bucket,
           (epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(bucket)))::HUGEINT AS d FROM rollup_hourly
    UNION ALL
    SELECT 'daily', max(bucket), (epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(bucket)))::HUGEINT FROM rollup_daily
  )
)
"""

REGION_KEY_SQL = """
SELECT meter_id, substr(meter_id, 1, 1) AS region, 'Region ' || substr(meter_id, 1, 1) AS region_label
FROM (SELECT DISTINCT meter_id FROM stored_readings) ORDER BY meter_id
"""
