"""Rollups kept current from the stream of first-seen readings.

Each micro-batch adds up its own readings per meter and 15 minutes (sum, count and
maximum) and lands these partial figures beside the earlier ones; nothing stored is
rewritten.  Partial figures merge, so one stream serves every width that is a multiple
of 15 minutes (:func:`read_streamed_rollup`).

A reading is left out if it is older than the newest reading of all earlier
micro-batches by more than ``lateness``; the scheduled refresh or a repair takes it in.
A micro-batch repeated after a restart lands under a new name, and only the landing that
the micro-batch's record names is read, so a restart adds no reading twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.timefn import chunk_of, micros, time_bucket, width_seconds
from meterflow.operators.rollups import ROLLUP_COLUMNS
from meterflow.sources.store import folder_exists, read_partitions
from meterflow.streaming.ingest import FIRST_SEEN, _trigger

FINEST = "15 minutes"
PARTIALS = ("meter_id string, bucket timestamp, power_sum double, power_count long, max_power double, "
            "energy_sum double, newest_us long, part string, chunk long")
# What each micro-batch landed, and the newest reading up to then.
BATCHES = "part string, newest_us long, batch long"


def add_partials(spark: SparkSession, readings: DataFrame, number: int, path: str, lateness: str) -> None:
    """Land the partial figures of micro-batch ``number``, unless its record is there already."""
    known = {r.batch: r.newest_us for r in
             read_partitions(spark, f"{path}/batches", BATCHES, "batch", [number - 1, number]).collect()}
    if number in known:
        return
    newest = known.get(number - 1)
    if newest is not None:
        readings = readings.where(F.col("timestamp") >= F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {lateness}"))
    part = f"p{uuid.uuid4().hex}"
    (readings.groupBy("meter_id", time_bucket("timestamp", FINEST).alias("bucket"))
     .agg(F.sum("power").alias("power_sum"), F.count("power").alias("power_count"), F.max("power").alias("max_power"),
          F.sum("energy").alias("energy_sum"), F.max(micros("timestamp")).alias("newest_us"))
     .withColumn("chunk", chunk_of("bucket", "1 day")).hint("rebalance", "chunk")
     .write.partitionBy("chunk").parquet(f"{path}/partials/part={part}"))
    landed = spark.read.schema(PARTIALS).parquet(f"{path}/partials/part={part}")
    (landed.agg(F.lit(part).alias("part"), F.greatest(F.max("newest_us"), F.lit(newest).cast("long")).alias("newest_us"))
     .write.mode("append").parquet(f"{path}/batches/batch={number}"))


def stream_rollup(spark: SparkSession, first_seen_dir: str, path: str, lateness: str, checkpoint: str,
                  trigger: str = FINEST) -> StreamingQuery:
    """Keep the partial figures below ``path`` current as readings arrive, within ``lateness``.

    ``trigger`` is an interval or ``"available_now"``.  Each micro-batch writes at
    least one small file for every day it touches, so short intervals make many files.
    """
    rows = spark.readStream.schema(FIRST_SEEN).parquet(first_seen_dir)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: add_partials(spark, batch, number, path, lateness)))
    return _trigger(writer, trigger).start()


def read_streamed_rollup(spark: SparkSession, path: str, width) -> DataFrame:
    """The rollup of ``width`` (a multiple of 15 minutes) over all readings that the stream has taken in."""
    if width_seconds(width) % width_seconds(FINEST):
        raise ValueError(f"{width!r} is not a multiple of {FINEST}")
    if folder_exists(spark, f"{path}/batches"):
        landed = spark.read.schema(BATCHES).parquet(f"{path}/batches").select("part")
        partials = spark.read.schema(PARTIALS).parquet(f"{path}/partials").join(landed, "part", "left_semi")
    else:
        partials = spark.createDataFrame([], PARTIALS)
    return (partials.groupBy("meter_id", time_bucket("bucket", width).alias("bucket"))
            .agg(F.try_divide(F.sum("power_sum"), F.sum("power_count")).alias("avg_power"),
                 F.max("max_power").alias("max_power"), F.sum("energy_sum").alias("total_energy"))
            .select(*ROLLUP_COLUMNS))
