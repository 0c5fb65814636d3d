"""The four benchmark queries over a stored readings table.

Each takes the stored readings (with or without the ``chunk`` partition
column; with it, time filters also prune partitions) and returns a small
result.  Aggregates are partial on the map side, so hot meters or hot hours do
not gather in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.ordering import small_sorted
from meterflow.functions.timefn import local_period_start, time_bucket, to_instant
from meterflow.sources.store import since


def hourly_avg_today(readings: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    """Query 1: mean power per UTC hour over all meters since local midnight of ``as_of``.

    There is no upper bound: rows stamped after ``as_of`` count.
    """
    start = local_period_start(as_of, tz, "day")
    return (since(readings, start)
            .groupBy(time_bucket("timestamp", "1 hour").alias("hour"))
            .agg(F.avg("power").alias("avg_power"))
            .transform(lambda df: small_sorted(df, "hour")))


def peak_periods(readings: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Query 2: the ``k`` 15-minute periods of the past 7 days with the highest mean power.

    A null mean ranks above every number; ties go to the earlier period.  The
    sort-and-limit is planned as a top-k (TakeOrderedAndProject), so no global
    sort is needed.
    """
    start = to_instant(as_of) - timedelta(days=7)
    return (since(readings, start)
            .groupBy(time_bucket("timestamp", "15 minutes").alias("period"))
            .agg(F.avg("power").alias("avg_power"))
            .orderBy(F.desc_nulls_first("avg_power"), F.asc("period"))
            .limit(k))


def monthly_per_meter(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Query 3: summed energy register per meter and calendar month in ``tz``.

    The register is cumulative, so the sum is not consumption; it is summed as
    the benchmark defines it.  Ordered by month, then total descending (nulls
    first), then meter.
    """
    local = F.from_utc_timestamp("timestamp", tz)
    month = F.to_utc_timestamp(F.date_trunc("month", local), tz)
    return (readings.groupBy("meter_id", month.alias("month"))
            .agg(F.sum("energy").alias("total_energy"))
            .orderBy("month", F.desc_nulls_first("total_energy"), "meter_id"))


def global_stats(readings: DataFrame) -> DataFrame:
    """Query 4: row count and mean, largest and smallest power over the whole table."""
    return readings.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        F.min("power").alias("min_power"),
    )


# DuckDB statements of the same queries over a view ``stored_readings``; ``{as_of}``
# is a UTC timestamp literal and ``{start}`` a precomputed bound.
HOURLY_AVG_TODAY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, avg(power) AS avg_power
FROM stored_readings WHERE "timestamp" >= TIMESTAMP '{start}'
GROUP BY 1 ORDER BY 1
"""

PEAK_PERIODS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, "timestamp") AS period, avg(power) AS avg_power
FROM stored_readings WHERE "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY avg_power DESC NULLS FIRST, period ASC LIMIT {k}
"""

MONTHLY_PER_METER_SQL = """
SELECT meter_id, date_trunc('month', "timestamp") AS month, sum(energy) AS total_energy
FROM stored_readings GROUP BY 1, 2
ORDER BY month, total_energy DESC NULLS FIRST, meter_id
"""

GLOBAL_STATS_SQL = """
SELECT count(*) AS row_count, avg(power) AS avg_power, max(power) AS max_power, min(power) AS min_power
FROM stored_readings
"""
