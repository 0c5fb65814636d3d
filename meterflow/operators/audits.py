"""Audits of meters and of the feed: power spikes, faulty registers, delivery delays, and a load forecast to judge by."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import BIG
from meterflow.functions.timefn import local_period_start, local_wallclock, micros, time_bucket, ts_lit
from meterflow.operators.energy import CW_US_PER_KWH, LOAD_BAND_SQL, INTEGRATE_ENERGY_SQL, _register, in_runs, load_band
from meterflow.operators.rollups import POLICIES

# Days back from a forecast hour to the hours it is the mean of.
FORECAST_DAYS = (7, 14, 21, 28)
# Percentiles of the delivery delay.
DELAY_PERCENTILES = (50, 99)
SECOND_US = 1_000_000


def power_spikes(readings: DataFrame, multiple: float = 5.0, tz: str = "UTC") -> DataFrame:
    """Readings whose power exceeds ``multiple`` times the meter's own median for their load band.

    The median counts all of the meter's readings in the band, spikes included.
    It is aggregated as counts of distinct values, partly before the shuffle,
    so a busy meter's readings are never gathered.  A null power is no spike,
    and a band with a median of 0 or less flags nothing.
    """
    banded = load_band(readings, tz)
    medians = banded.groupBy("meter_id", "band").agg(F.median("power").alias("band_median")).where("band_median > 0")
    return (banded.join(medians, ["meter_id", "band"])
            .where(F.col("power") > F.lit(float(multiple)) * F.col("band_median"))
            .select("meter_id", "timestamp", "power", "band", "band_median",
                    (F.col("power") / F.col("band_median")).alias("times_median")))


def load_forecast(hourly: DataFrame, as_of) -> DataFrame:
    """Each meter's hourly load as the mean of the same hour 1 to 4 weeks before, beside the actual load.

    Covers every hour with at least one such earlier value, up to the end of the
    UTC day after ``as_of``; ``weeks`` says how many there were.  Each bucket is
    sent to the hours it counts for, so one aggregate replaces four self-joins.
    """
    hour = F.timestamp_micros(micros("bucket") + F.col("days") * F.lit(86_400 * SECOND_US))
    sent = (hourly.select("meter_id", "bucket", "avg_power", F.explode(F.array(*map(F.lit, (0, *FORECAST_DAYS)))).alias("days"))
            .select("meter_id", hour.alias("hour"), "days", "avg_power")
            .where(F.col("hour") < ts_lit(local_period_start(as_of, "UTC", "day", 2))))
    earlier = F.when(F.col("days") > 0, F.col("avg_power"))
    return (sent.groupBy("meter_id", "hour")
            .agg(F.avg(earlier).alias("forecast_w"), F.count(earlier).alias("weeks"),
                 F.max(F.when(F.col("days") == 0, F.col("avg_power"))).alias("actual_w"))
            .where("weeks > 0"))


def register_reconciliation(readings: DataFrame, tz: str = "UTC", block="1 day") -> DataFrame:
    """Per meter and local month, consumption by the meter's own register and by its power readings.

    ``register_kwh`` is the month's last register value less the last one before
    the month, or less the month's first if there is none; null if the month has
    no value.  ``power_kwh`` adds up power over the time between readings.
    ``falls`` counts readings whose register is below the meter's previous one.
    Readings are summed up per meter and ``block`` first; only those small rows
    meet in one place per meter.
    """
    month = F.to_utc_timestamp(F.date_trunc("month", local_wallclock("timestamp", tz)), tz)
    rows = _register(in_runs(readings.select("meter_id", "timestamp", "power", "energy"), block), "timestamp", 0.0)
    before = (Window.partitionBy("meter_id", "run", "month").orderBy("timestamp")
              .rowsBetween(Window.unboundedPreceding, -1))
    known = F.when(F.col("energy").isNotNull(), F.col("timestamp"))
    parts = (rows.withColumn("month", month)
             .withColumn("previous", F.last("energy", ignorenulls=True).over(before))
             .groupBy("meter_id", "month", "run")
             .agg(F.min_by("energy", known).alias("first"), F.max_by("energy", known).alias("last"),
                  F.count_if(F.col("energy") < F.col("previous")).alias("falls"),
                  F.sum("_delta_num").alias("num"), F.count(F.lit(1)).alias("readings")))
    earlier_parts = (Window.partitionBy("meter_id").orderBy("month", "run")
                     .rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("carried", F.last("last", ignorenulls=True).over(earlier_parts))
    fell_between = F.coalesce((F.col("first") < F.col("carried")).cast("long"), F.lit(0))
    has_value = F.when(F.col("last").isNotNull(), F.col("run"))
    months = parts.groupBy("meter_id", "month").agg(
        F.max_by("last", has_value).alias("last"), F.min_by("first", has_value).alias("first"),
        F.min_by("carried", "run").alias("carried"), F.sum(F.col("falls") + fell_between).alias("falls"),
        F.sum("num").alias("num"), F.sum("readings").alias("readings"))
    return months.select("meter_id", "month", (F.col("last") - F.coalesce("carried", "first")).alias("register_kwh"),
                         (F.col("num").cast(BIG).cast("double") / F.lit(float(CW_US_PER_KWH))).alias("power_kwh"),
                         "falls", "readings")


def _missed(width: str) -> Column:
    """Whether a reading came after its ``width`` bucket had left the refresh window."""
    window_us = int(POLICIES[width][0] / timedelta(microseconds=1))
    return micros("received_at") - micros(time_bucket("timestamp", width)) > F.lit(window_us)


def feed_delay_report(arrivals: DataFrame) -> DataFrame:
    """Per UTC day of arrival, how late readings come, and how many miss each rollup's refresh window.

    ``arrivals`` has ``timestamp`` and ``received_at`` of each reading's first
    delivery and is read twice, so pass a stored table; rows without either are
    left out.  A delay is negative where the meter's clock is ahead.

    Percentiles are exact: counts per second of delay tell the second that holds
    the wanted rank, and only delays within that second are ranked, of which
    there are at most a million different ones.
    """
    delay = micros("received_at") - micros("timestamp")
    rows = (arrivals.where(F.col("received_at").isNotNull() & F.col("timestamp").isNotNull())
            .select(F.to_date("received_at").alias("day"), delay.alias("delay"),
                    F.floor(delay / F.lit(SECOND_US)).alias("second"),
                    *[_missed(w).alias(name) for name, w in MISSED_COLUMNS.items()]))
    seconds = rows.groupBy("day", "second").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") < 0).alias("ahead"), F.max("delay").alias("max"),
        *[F.count_if(name).alias(name) for name in MISSED_COLUMNS])
    daily = seconds.groupBy("day").agg(
        F.sum("n").alias("readings"), F.sum("ahead").alias("ahead"), (F.max("max") / F.lit(SECOND_US)).alias("max_s"),
        *[F.sum(name).alias(name) for name in MISSED_COLUMNS])

    day = Window.partitionBy("day")
    rank = F.expr("(total * percent + 99) div 100")
    wanted = (seconds.select("day", "second", "n", F.sum("n").over(day.orderBy("second")).alias("up_to"),
                             F.sum("n").over(day).alias("total"))
              .withColumn("percent", F.explode(F.array(*map(F.lit, DELAY_PERCENTILES))))
              .where((rank <= F.col("up_to")) & (rank > F.col("up_to") - F.col("n")))
              .select("day", "second", "percent", (rank - F.col("up_to") + F.col("n")).alias("rank")))
    # One row per day and percentile, so it is sent to every task.
    within = rows.join(F.broadcast(wanted), ["day", "second"]).groupBy("day", "percent", "rank", "delay").count()
    found = (within.withColumn("up_to", F.sum("count").over(Window.partitionBy("day", "percent").orderBy("delay")))
             .where("up_to >= rank").groupBy("day")
             .agg(*[(F.min(F.when(F.col("percent") == p, F.col("delay"))) / F.lit(SECOND_US)).alias(f"p{p}")
                    for p in DELAY_PERCENTILES]))
    return daily.join(found, "day").select(
        "day", "readings", "ahead", F.col("p50").alias("median_s"), F.col("p99").alias("p99_s"), "max_s", *MISSED_COLUMNS)


MISSED_COLUMNS = {"missed_15min": "15 minutes", "missed_hourly": "1 hour", "missed_daily": "1 day"}


# DuckDB statements over the views ``stored_readings``, ``rollup_hourly`` and ``arrivals``.
POWER_SPIKES_SQL = """
SELECT b.meter_id, b."timestamp", b.power, b.band, m.band_median, b.power / m.band_median AS times_median
FROM (""" + LOAD_BAND_SQL + """) b
JOIN (SELECT meter_id, band, median(power) AS band_median FROM (""" + LOAD_BAND_SQL + """) GROUP BY 1, 2) m
  ON b.meter_id = m.meter_id AND b.band = m.band
WHERE m.band_median > 0 AND b.power > 5 * m.band_median
"""

LOAD_FORECAST_SQL = """
SELECT f.*, r.avg_power AS actual_w
FROM (
  SELECT meter_id, bucket + to_days(d) AS hour, avg(avg_power) AS forecast_w, count(avg_power) AS weeks
  FROM rollup_hourly, (VALUES (7), (14), (21), (28)) AS t(d) WHERE avg_power IS NOT NULL GROUP BY 1, 2
) f LEFT JOIN rollup_hourly r ON r.meter_id = f.meter_id AND r.bucket = f.hour
WHERE f.hour < date_trunc('day', TIMESTAMP '{as_of}') + INTERVAL 2 DAY
"""

REGISTER_RECONCILIATION_SQL = """
SELECT meter_id, month, latest - coalesce(before, earliest) AS register_kwh, power_kwh, falls, readings
FROM (
  SELECT meter_id, CAST(date_trunc('month', "timestamp") AS TIMESTAMP) AS month,
         arg_max(energy, "timestamp") FILTER (WHERE energy IS NOT NULL) AS latest,
         arg_min(energy, "timestamp") FILTER (WHERE energy IS NOT NULL) AS earliest,
         arg_min_null(previous, "timestamp") AS before,
         sum(energy_delta) AS power_kwh, count(*) FILTER (WHERE energy < previous) AS falls, count(*) AS readings
  FROM (
    SELECT s.meter_id, s."timestamp", s.energy, i.energy_delta,
           last_value(s.energy IGNORE NULLS) OVER (PARTITION BY s.meter_id ORDER BY s."timestamp"
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
    FROM stored_readings s
    JOIN (""" + INTEGRATE_ENERGY_SQL + """) i ON i.meter_id = s.meter_id AND i."timestamp" = s."timestamp"
  ) GROUP BY 1, 2
)
"""

FEED_DELAY_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(*) AS readings, count(*) FILTER (WHERE delay < 0) AS ahead,
       min(delay) FILTER (WHERE rank * 100 >= total * 50) / 1e6 AS median_s,
       min(delay) FILTER (WHERE rank * 100 >= total * 99) / 1e6 AS p99_s, max(delay) / 1e6 AS max_s,
       count(*) FILTER (WHERE received_at - time_bucket(INTERVAL 15 MINUTE, "timestamp") > INTERVAL 3 DAY) AS missed_15min,
       count(*) FILTER (WHERE received_at - time_bucket(INTERVAL 1 HOUR, "timestamp") > INTERVAL 7 DAY) AS missed_hourly,
       count(*) FILTER (WHERE received_at - time_bucket(INTERVAL 1 DAY, "timestamp") > INTERVAL 30 DAY) AS missed_daily
FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(received_at AS DATE) ORDER BY delay) AS rank,
         count(*) OVER (PARTITION BY CAST(received_at AS DATE)) AS total
  FROM (SELECT *, epoch_us(received_at) - epoch_us("timestamp") AS delay FROM arrivals)
) GROUP BY 1
"""
