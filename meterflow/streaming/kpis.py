"""Streaming per-hour live figures over the first-seen readings.

:func:`hourly_kpis_stream` estimates the active meters from a small state.
:func:`exact_kpis_stream` counts them exactly and continues the loaded history: each
micro-batch adds what its new readings contribute per hour and meter, and
:func:`read_exact_kpis` adds these parts up with the history's share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.ordering import small_sorted
from meterflow.functions.timefn import chunk_of, time_bucket
from meterflow.sources.store import chunk_width
from meterflow.streaming.energy import unseen_readings
from meterflow.streaming.ingest import FIRST_SEEN, INTERVAL, _trigger

# Size of the distinct-meter sketch: exact for few meters, within about 1 % for many.
SKETCH_LOG_SIZE = 14


def hourly_kpis(readings: DataFrame) -> DataFrame:
    """Per UTC hour: approximate distinct meters, exact mean and peak power."""
    return (readings.groupBy(time_bucket("timestamp", "1 hour").alias("hour"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("meter_id", SKETCH_LOG_SIZE)).alias("active_meters"),
                 F.avg("power").alias("avg_power"),
                 F.max("power").alias("peak_power")))


def hourly_kpis_stream(spark: SparkSession, first_seen_dir: str, out_path: str, checkpoint: str,
                       trigger: str = INTERVAL) -> StreamingQuery:
    """Keep per-hour figures current as first-seen readings arrive.

    The aggregation state holds a sketch, a sum, a count and a maximum per
    hour, so it stays small however many readings arrive.  There is no
    watermark: late readings still update their hour.  Each micro-batch
    replaces ``out_path`` with the complete current result.
    """
    rows = spark.readStream.schema(FIRST_SEEN).parquet(first_seen_dir)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (hourly_kpis(rows).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# What a micro-batch contributes, and the mark that its part is complete.
PARTS = "hour timestamp, meter_id string, readings long, powers long, power_sum double, peak_power double, part string"
MARKS = "batch long, part string"


def _hourly_parts(readings: DataFrame) -> DataFrame:
    """Figures per hour and meter that can be added up."""
    return (readings.groupBy(time_bucket("timestamp", "1 hour").alias("hour"), "meter_id")
            .agg(F.count("*").alias("readings"), F.count("power").alias("powers"), F.sum("power").alias("power_sum"),
                 F.max("power").alias("peak_power")))


def exact_kpis_stream(spark: SparkSession, first_seen_dir: str, history: DataFrame, out_path: str, checkpoint: str,
                      trigger: str = INTERVAL, files_per_batch: int | None = None) -> StreamingQuery:
    """Add up first-seen readings that ``history`` lacks, per hour and meter, below ``out_path``.

    A reading of any age counts.  A micro-batch writes its part under a new name and
    then marks it as complete; of a repeated batch one part counts.  So neither the
    size of micro-batches nor a restart changes what :func:`read_exact_kpis` gives.
    """
    feed = spark.readStream.schema(FIRST_SEEN)
    if files_per_batch:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)

    def add(batch: DataFrame, number: int) -> None:
        part = uuid.uuid4().hex
        _hourly_parts(unseen_readings(batch.drop("chunk"), history)).withColumn("part", F.lit(part)).write.parquet(f"{out_path}/parts/{part}")
        spark.createDataFrame([(number, part)], MARKS).coalesce(1).write.mode("append").parquet(f"{out_path}/marks")

    writer = feed.parquet(first_seen_dir).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_exact_kpis(spark: SparkSession, out_path: str, history: DataFrame) -> DataFrame:
    """Live figures of every UTC hour with a new reading, over its new and its ``history`` readings.

    Columns: hour, ``history_rows``, ``new_rows``, exact ``active_meters``, and the
    mean and peak of all known power.  Only history partitions of such hours are read.
    """
    marks = spark.read.schema(MARKS).parquet(f"{out_path}/marks").groupBy("batch").agg(F.min("part").alias("part"))
    new = (spark.read.schema(PARTS).option("recursiveFileLookup", "true").parquet(f"{out_path}/parts")
           .join(F.broadcast(marks.select("part")), "part", "left_semi").drop("part").withColumn("is_new", F.lit(True)))
    width = chunk_width(history)
    if width is not None:
        days = [r[0] for r in new.select(chunk_of("hour", width)).distinct().collect()]
        history = history.where(F.col("chunk").isin(days))
    old = _hourly_parts(history).join(new.select("hour").distinct(), "hour", "left_semi").withColumn("is_new", F.lit(False))

    def rows(of_new: bool) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("is_new") == of_new, F.col("readings"))), F.lit(0))

    meters = new.unionByName(old).groupBy("hour", "meter_id").agg(
        rows(False).alias("history_rows"), rows(True).alias("new_rows"), F.sum("powers").alias("powers"),
        F.sum("power_sum").alias("power_sum"), F.max("peak_power").alias("peak_power"))
    hours = meters.groupBy("hour").agg(
        F.sum("history_rows").alias("history_rows"), F.sum("new_rows").alias("new_rows"), F.count("*").alias("active_meters"),
        F.try_divide(F.sum("power_sum"), F.sum("powers")).alias("avg_power"), F.max("peak_power").alias("peak_power"))
    return small_sorted(hours, "hour")


# Over the views ``stored_readings`` and ``history_readings``.
EXACT_KPIS_SQL = """
SELECT date_trunc('hour', s."timestamp") AS hour, count(h.meter_id) AS history_rows, count(*) - count(h.meter_id) AS new_rows,
       count(DISTINCT s.meter_id) AS active_meters, avg(s.power) AS avg_power, max(s.power) AS peak_power
FROM stored_readings s LEFT JOIN history_readings h ON h.meter_id = s.meter_id AND h."timestamp" = s."timestamp"
GROUP BY 1 HAVING count(*) > count(h.meter_id) ORDER BY 1
"""
