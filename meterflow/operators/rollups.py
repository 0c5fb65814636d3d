"""Per-meter rollups (15 minutes, hourly, daily) and the queries that read them.

A rollup has one row per meter and width-aligned bucket with the mean and peak
power and the summed energy register.  Every rollup is built from stored
readings, never from a finer rollup, so the hourly mean is a mean over
readings.  Stored rollups are Parquet folders partitioned by the UTC day of the
bucket (``chunk``), which lets a refresh rewrite only the days it touches.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterflow.functions.timefn import (
    chunk_for_instant, chunk_of, local_date, time_bucket, to_instant, ts_lit, width_seconds,
)
from meterflow.functions.ordering import small_sorted
from meterflow.schema import STORED_READINGS, STORED_ROLLUP
from meterflow.sources.store import _remove_own_folder, file_coverage, read_partitions, since

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ROLLUP_COLUMNS = ("meter_id", "bucket", "avg_power", "max_power", "total_energy")

# Width label and refresh policy (start offset, end offset) of each stored rollup.
WIDTHS = {"15min": "15 minutes", "hourly": "1 hour", "daily": "1 day"}
POLICIES = {
    "15 minutes": (timedelta(days=3), timedelta(0)),
    "1 hour": (timedelta(days=7), timedelta(0)),
    "1 day": (timedelta(days=30), timedelta(days=1)),
}
SERIES_PRESETS = {"15 minutes": timedelta(days=1), "1 hour": timedelta(days=7), "1 day": timedelta(days=30)}


def rollup(readings: DataFrame, width) -> DataFrame:
    """Mean and peak power and summed energy per meter and ``width`` bucket; empty buckets have no row."""
    return (readings.groupBy("meter_id", time_bucket("timestamp", width).alias("bucket"))
            .agg(F.avg("power").alias("avg_power"),
                 F.max("power").alias("max_power"),
                 F.sum("energy").alias("total_energy")))


def rollup_15min(readings: DataFrame) -> DataFrame:
    return rollup(readings, "15 minutes")


def rollup_hourly(readings: DataFrame) -> DataFrame:
    return rollup(readings, "1 hour")


def rollup_daily(readings: DataFrame) -> DataFrame:
    """Daily buckets start at 00:00 UTC whatever zone a display uses."""
    return rollup(readings, "1 day")


# ---------------------------------------------------------------- stored rollups


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored buckets; rows without a meter only mark days that a refresh rewrote."""
    return spark.read.schema(STORED_ROLLUP).parquet(path).where(F.col("meter_id").isNotNull())


def _write_rollup(rows: DataFrame, path: str, mode: str, dynamic: bool = False) -> None:
    w = (rows.select(*ROLLUP_COLUMNS).withColumn("chunk", chunk_of("bucket", "1 day"))
         .hint("rebalance", "chunk").sortWithinPartitions("chunk", "meter_id", "bucket")
         .write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    w.partitionBy("chunk").parquet(path)


def store_rollup(rows: DataFrame, path: str) -> None:
    """Replace a stored rollup with ``rows``."""
    _write_rollup(rows, path, "overwrite")


def rebuild_rollup(spark: SparkSession, readings: DataFrame, path: str, width) -> DataFrame:
    """Replace a stored rollup with the rollup of all ``readings``."""
    store_rollup(rollup(readings, width), path)
    return read_rollup(spark, path).select(*ROLLUP_COLUMNS)


def build_rollups(spark: SparkSession, readings: DataFrame, paths: dict) -> DataFrame:
    """Rebuild the stored rollups named in ``paths`` (width label -> folder); return them united.

    Keys of ``paths`` are widths such as '15 minutes', '1 hour', '1 day'.  The
    readings are read once per width; each write replaces what the table held.
    """
    out = None
    for width, path in paths.items():
        rebuild_rollup(spark, readings, path, width)
        part = read_rollup(spark, path).select(F.lit(width).alias("width"), *ROLLUP_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_window(as_of, width, start_offset, end_offset):
    """First bucket start and end (exclusive) of the buckets lying wholly in the window."""
    w = width_seconds(width)
    lo = to_instant(as_of) - start_offset
    hi = to_instant(as_of) - end_offset
    lo_s = int(lo.timestamp() * 1_000_000)
    hi_s = int(hi.timestamp() * 1_000_000)
    w_us = w * 1_000_000
    first = -(-lo_s // w_us) * w_us
    end = (hi_s // w_us) * w_us
    return EPOCH + timedelta(microseconds=first), EPOCH + timedelta(microseconds=end)


def refresh_rollup(spark: SparkSession, readings: DataFrame, path: str, width, as_of,
                   start_offset=None, end_offset=None) -> DataFrame:
    """Recompute the buckets lying wholly in ``[as_of - start_offset, as_of - end_offset)``.

    Buckets outside the window keep their stored rows, even where late readings
    would change them.  Only the day partitions holding window buckets are
    rewritten: their new content (kept rows plus fresh buckets) is staged and
    then swapped in with a dynamic partition overwrite.  That replaces only days
    with new rows, so each stored day gets a row without a meter: the buckets of
    a day whose readings are all gone then go too.  Returns the rollup.
    """
    if start_offset is None or end_offset is None:
        start_offset, end_offset = POLICIES[_label(width)]
    first, end = refresh_window(as_of, width, start_offset, end_offset)
    if end > first:
        fresh = rollup(since(readings, first).where(F.col("timestamp") < ts_lit(end)), width)
        lo_chunk = chunk_for_instant(first, "1 day")
        hi_chunk = chunk_for_instant(end - timedelta(microseconds=1), "1 day")
        try:
            stored = read_rollup(spark, path)
            stored.inputFiles()
            stored = stored.where((F.col("chunk") >= lo_chunk) & (F.col("chunk") <= hi_chunk))
            kept = (stored.where((F.col("bucket") < ts_lit(first)) | (F.col("bucket") >= ts_lit(end)))
                    .select(*ROLLUP_COLUMNS))
            days = stored.select(F.timestamp_seconds("chunk").alias("bucket")).distinct()
            new_content = (kept.unionByName(fresh.select(*ROLLUP_COLUMNS))
                           .unionByName(days, allowMissingColumns=True))
        except AnalysisException:
            new_content = fresh
        stage = f"{path}/_staging/{uuid.uuid4().hex}"
        _write_rollup(new_content, stage, "overwrite")
        _write_rollup(spark.read.schema(STORED_ROLLUP).parquet(stage), path, "overwrite", dynamic=True)
        _remove_own_folder(spark, stage)
    return read_rollup(spark, path).select(*ROLLUP_COLUMNS)


def upsert_buckets(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Replace the stored rows of the updated ``(meter_id, bucket)`` keys, rewriting touched days only."""
    updates = updates.select(*ROLLUP_COLUMNS).withColumn("chunk", chunk_of("bucket", "1 day")).persist()
    try:
        try:
            stored = read_rollup(spark, path)
            stored.inputFiles()
            # One row per day the micro-batch touches: a small table, broadcast as such.
            touched = updates.select("chunk").distinct()
            kept = (stored.join(F.broadcast(touched), "chunk", "left_semi")
                    .join(updates.select("chunk", "meter_id", "bucket"), ["chunk", "meter_id", "bucket"], "left_anti"))
            content = kept.select(*ROLLUP_COLUMNS).unionByName(updates.select(*ROLLUP_COLUMNS))
        except AnalysisException:
            content = updates.select(*ROLLUP_COLUMNS)
        stage = f"{path}/_staging/{uuid.uuid4().hex}"
        _write_rollup(content, stage, "overwrite")
        _write_rollup(read_rollup(spark, stage), path, "overwrite", dynamic=True)
        _remove_own_folder(spark, stage)
    finally:
        updates.unpersist()


def roll_up_changes(spark: SparkSession, table_path: str, paths: dict, record_path: str) -> tuple[int, int]:
    """Bring stored rollups up to date with the readings that came into a table since the last call.

    ``record_path`` keeps which files of the table the rollups in ``paths`` (width
    label -> folder) have taken in, and what each call touched.  Only buckets with a
    new reading, however late, are computed again, from the day partitions that hold
    them.  The files are recorded last, so a call that breaks off is done again.
    Returns how many readings are new and how many buckets, all widths together,
    hold one.
    """
    call = f"{record_path}/calls/{uuid.uuid4().hex}"
    file_coverage(spark, table_path, f"{record_path}/files").write.parquet(f"{call}/files")
    all_files = spark.read.parquet(f"{call}/files")
    files = all_files.where("not covered").select("chunk", "file_name")
    unrecorded = all_files.where("not recorded").select("chunk", "file_name")
    days = sorted(r[0] for r in files.select("chunk").distinct().collect())
    if not days:
        unrecorded.write.mode("append").parquet(f"{record_path}/files")
        return 0, 0
    readings = read_partitions(spark, table_path, STORED_READINGS, "chunk", days)
    finest = min(paths, key=width_seconds)
    (readings.select("*", "_metadata.file_name").join(files, ["chunk", "file_name"], "left_semi")
     .groupBy("meter_id", time_bucket("timestamp", finest).alias("bucket")).agg(F.count("*").alias("readings"))
     .write.parquet(f"{call}/touched"))
    touched = spark.read.parquet(f"{call}/touched")
    buckets = 0
    for width, path in paths.items():
        keys = touched.select("meter_id", time_bucket("bucket", width).alias("bucket")).distinct()
        buckets += keys.count()
        changed = readings.withColumn("bucket", time_bucket("timestamp", width)).join(keys, ["meter_id", "bucket"], "left_semi")
        upsert_buckets(spark, rollup(changed, width), path)
    unrecorded.write.mode("append").parquet(f"{record_path}/files")
    return touched.agg(F.coalesce(F.sum("readings"), F.lit(0))).first()[0], buckets


def repair_rollup(spark: SparkSession, readings: DataFrame, path: str, width, report_path: str) -> DataFrame:
    """Correct the stored buckets that differ from the rollup of all ``readings``, and return them.

    A bucket is ``missing`` if it isn't stored, or ``changed`` if a figure differs
    by more than summing in another order can explain, or is null on one side.
    The corrected buckets are written to the new folder ``report_path`` first, so
    a run that breaks off during the correction leaves a record of it.  Only days
    with such buckets are rewritten.
    """
    figures = ROLLUP_COLUMNS[2:]
    stored = read_rollup(spark, path).select("meter_id", "bucket", F.struct(*figures).alias("stored"))

    def differs(name: str) -> F.Column:
        new, old = F.col(name), F.col(f"stored.{name}")
        far = F.abs(new - old) > F.lit(1e-9) * F.greatest(F.abs(new), F.abs(old))
        return F.coalesce(far, new.isNotNull() | old.isNotNull())

    changed = differs(figures[0]) | differs(figures[1]) | differs(figures[2])
    problem = F.when(F.col("stored").isNull(), "missing").when(changed, "changed")
    (rollup(readings, width).join(stored, ["meter_id", "bucket"], "left")
     .select("meter_id", "bucket", problem.alias("problem"), *figures).where("problem is not null")
     .write.parquet(report_path))
    found = spark.read.parquet(report_path)
    upsert_buckets(spark, found, path)
    return found


def _label(width) -> str:
    secs = width_seconds(width)
    for label in POLICIES:
        if width_seconds(label) == secs:
            return label
    raise ValueError(f"no refresh policy for width {width!r}")


# ---------------------------------------------------------------- queries over rollups


def meter_series_raw(readings: DataFrame, meter_id: str, width, span, as_of) -> DataFrame:
    """One meter's mean power per bucket since ``as_of - span``, from stored readings.

    The first bucket may be partial: only rows at or after the bound count.
    """
    start = to_instant(as_of) - span
    return (since(readings, start).where(F.col("meter_id") == F.lit(meter_id))
            .groupBy("meter_id", time_bucket("timestamp", width).alias("bucket"))
            .agg(F.avg("power").alias("avg_power"))
            .transform(lambda df: small_sorted(df, "bucket")))


def meter_series_rollup(rollup_rows: DataFrame, meter_id: str, span, as_of) -> DataFrame:
    """One meter's stored buckets with ``bucket >= as_of - span``; a bucket starting earlier is left out."""
    start = to_instant(as_of) - span
    df = rollup_rows
    cond = (F.col("meter_id") == F.lit(meter_id)) & (F.col("bucket") >= ts_lit(start))
    if "chunk" in df.columns:
        cond = cond & (F.col("chunk") >= F.lit(chunk_for_instant(start, "1 day")))
    return small_sorted(df.where(cond).select("meter_id", "bucket", "avg_power"), "bucket")


def daily_energy_raw(readings: DataFrame, as_of, tz: str) -> DataFrame:
    """Summed energy register per local date over the trailing 7 days, from stored readings."""
    start = to_instant(as_of) - timedelta(days=7)
    return small_sorted(since(readings, start).groupBy(local_date("timestamp", tz).alias("day"))
                        .agg(F.sum("energy").alias("total_energy")), "day")


def daily_energy_rollup(rollup_rows: DataFrame, as_of, tz: str) -> DataFrame:
    """Summed ``total_energy`` per local date of the bucket start over the trailing 7 days."""
    start = to_instant(as_of) - timedelta(days=7)
    df = rollup_rows.where(F.col("bucket") >= ts_lit(start))
    if "chunk" in rollup_rows.columns:
        df = df.where(F.col("chunk") >= F.lit(chunk_for_instant(start, "1 day")))
    return small_sorted(df.groupBy(local_date("bucket", tz).alias("day"))
                        .agg(F.sum("total_energy").alias("total_energy")), "day")


# DuckDB statements over a view ``stored_readings``; a rollup view of width W is
# ``ROLLUP_SQL.format(width=W)``.
ROLLUP_SQL = """
SELECT meter_id, time_bucket(INTERVAL {width}, "timestamp") AS bucket,
       avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy
FROM stored_readings GROUP BY 1, 2
"""

METER_SERIES_RAW_SQL = """
SELECT meter_id, time_bucket(INTERVAL {width}, "timestamp") AS bucket, avg(power) AS avg_power
FROM stored_readings
WHERE meter_id = '{meter_id}' AND "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL {span}
GROUP BY 1, 2 ORDER BY bucket
"""

METER_SERIES_ROLLUP_SQL = """
SELECT meter_id, bucket, avg_power FROM ({rollup})
WHERE meter_id = '{meter_id}' AND bucket >= TIMESTAMP '{as_of}' - INTERVAL {span}
ORDER BY bucket
"""

DAILY_ENERGY_RAW_SQL = """
SELECT CAST(timezone('{tz}', timezone('UTC', "timestamp")) AS DATE) AS day, sum(energy) AS total_energy
FROM stored_readings WHERE "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""

DAILY_ENERGY_ROLLUP_SQL = """
SELECT CAST(timezone('{tz}', timezone('UTC', bucket)) AS DATE) AS day, sum(total_energy) AS total_energy
FROM ({rollup}) WHERE bucket >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""
