"""Running energy register on the live stream, with per-meter state.

Two chained streams share the work, so that a meter's readings never gather in one
task, however busy it is:

1. The first takes the first-seen readings that the history lacks.  It cuts each
   meter's readings into runs by arrival number and adds up the energy inside every
   run, in parallel.  It lands the readings with these sums, then a one-row summary of
   each run.
2. The second carries each meter's ``(register, last instant)`` in Spark's state store
   and chains the summaries: it gives the register at the start of every run.

The register of a reading is that of its run plus the sum up to the reading
(:func:`read_register`).  A row adds ``power / 1000 * hours`` since the meter's previous
row in arrival (``seq``) order, a negative gap counting 0.  Sums are exact integers of
centiwatt-microseconds, rounded half away from zero to 4 decimals of kWh only at the end.

A restart adds no rows at any point.  A repeated micro-batch lands its readings and
summaries again under a new name; the state keeps how far each meter has come and passes
over summaries that it had, and readings that no chained run names are never read.
"""

from __future__ import annotations

import sys
import uuid
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from meterflow.functions.numeric import BIG, round_ratio
from meterflow.functions.timefn import chunk_of, micros, to_instant
from meterflow.operators.energy import CW_US_PER_KWH, run_summaries, running_sums
from meterflow.schema import KEY
from meterflow.sources.store import chunk_width, touched_chunks
from meterflow.streaming.ingest import FIRST_SEEN, INTERVAL, _trigger

# The state function runs in Python workers; ship this module's code with it so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrival numbers in a run, and so its readings at most.
RUN_ROWS = 100_000
READINGS = "seq long, meter_id string, timestamp timestamp, power double, run long, part string, inside decimal(38,0)"
SUMMARIES = "batch long, part string, meter_id string, run long, first_us long, first_cw long, last_us long, inside string"
STARTS = "part string, meter_id string, run long, before string"
STATE = "register string, last_us long, batch long, run long"


def _micros(ts: datetime) -> int:
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def chain_runs(resume_us: int, baseline_num: int):
    """The state function for ``applyInPandasWithState``: the register before each run of one meter."""
    def step(key, frames, state):
        register, last_us, done = None, None, (-1, -1)
        if state.exists:
            text, last_us, *at = state.get
            register, done = int(text), tuple(at)
        starts = []
        for row in pd.concat(list(frames)).sort_values(["batch", "run"]).itertuples():
            if (row.batch, row.run) <= done:
                continue
            if register is None:
                seeded = row.seed is not None and not pd.isna(row.seed)
                register = round(row.seed * 10_000) * (CW_US_PER_KWH // 10_000) if seeded else baseline_num
                last_us = resume_us if seeded else row.first_us
            register += row.first_cw * max(row.first_us - last_us, 0)
            starts.append((row.part, key[0], row.run, str(register)))
            register += int(row.inside)
            last_us, done = row.last_us, (row.batch, row.run)
        if starts:
            state.update((str(register), last_us, *done))
        yield pd.DataFrame(starts, columns=["part", "meter_id", "run", "before"])
    return step


class ChainedStreams:
    """Two streaming queries where the second reads the files the first writes."""

    def __init__(self, first: StreamingQuery, second: StreamingQuery):
        self.first, self.second = first, second

    def awaitTermination(self) -> None:
        self.first.awaitTermination()
        self.second.awaitTermination()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()


def unseen_readings(batch: DataFrame, history: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose key is not in ``history``.

    When ``history`` is a stored table with its ``chunk`` column, only the partitions
    that the batch's readings fall in are read, so the cost follows the batch, not the
    size of the history.
    """
    width = chunk_width(history)
    if width is None:
        return batch.join(history.select(*KEY), list(KEY), "left_anti")
    touched = touched_chunks(batch, width)
    known = history.where(F.col("chunk").isin(touched)).select("chunk", *KEY)
    return batch.withColumn("chunk", chunk_of("timestamp", width)).join(known, ["chunk", *KEY], "left_anti")


def land_runs(spark: SparkSession, rows: DataFrame, number: int, out_path: str, run_rows: int = RUN_ROWS) -> None:
    """Land the readings of micro-batch ``number`` with their sums, then a summary of each run.

    All summaries of a meter are in one file, so the next stream sees all or none of them.
    """
    part = uuid.uuid4().hex
    runs = rows.select("seq", "meter_id", "timestamp", "power", F.floor(F.col("seq") / run_rows).alias("run"), F.lit(part).alias("part"))
    running_sums(runs, "seq").select("seq", "meter_id", "timestamp", "power", "run", "part", "added", "inside").write.parquet(f"{out_path}/readings/{part}")
    landed = spark.read.parquet(f"{out_path}/readings/{part}")
    (run_summaries(landed, "seq")
     .select(F.lit(number).cast("long").alias("batch"), F.lit(part).alias("part"), "meter_id", "run", micros("first_ts").alias("first_us"),
             F.col("first_cw").cast("long").alias("first_cw"), micros("last_ts").alias("last_us"), F.col("inside").cast("string").alias("inside"))
     .repartition("meter_id").write.mode("append").parquet(f"{out_path}/summaries"))


def stream_energy(spark: SparkSession, first_seen_dir: str, history: DataFrame, seeds: DataFrame,
                  out_path: str, checkpoint: str, resume_at, baseline: float = 0.0,
                  trigger: str = INTERVAL, run_rows: int = RUN_ROWS, files_per_batch: int | None = None) -> ChainedStreams:
    """Maintain each meter's register over new first-seen readings below ``out_path``; see :func:`read_register`.

    ``history`` holds the keys already loaded (their readings are skipped) and
    ``seeds`` the per-meter starting register (``meter_id, energy``), read by
    every micro-batch, so it should be a stored table, not a query.  Neither the
    micro-batches, nor ``run_rows`` and ``files_per_batch`` (summary files that
    the second stream takes at a time) change the result.  With the
    ``"available_now"`` trigger the first stream finishes before the second
    starts, so the second sees every run.

    The first stream takes every first-seen file present at each trigger: the
    de-duplication sink spreads a meter's rows of one batch over its day folders,
    so a file limit could split them.
    """
    spark.createDataFrame([], SUMMARIES).write.mode("append").parquet(f"{out_path}/summaries")
    feed = spark.readStream.schema(FIRST_SEEN).parquet(first_seen_dir).drop("chunk")
    writer = (feed.writeStream.option("checkpointLocation", f"{checkpoint}/runs")
              .foreachBatch(lambda batch, number: land_runs(spark, unseen_readings(batch, history), number, out_path, run_rows)))
    first = _trigger(writer, trigger).start()
    if trigger == "available_now":
        first.awaitTermination()
    reader = spark.readStream.schema(SUMMARIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    summaries = reader.parquet(f"{out_path}/summaries").join(seeds.select("meter_id", F.col("energy").alias("seed")), "meter_id", "left_outer")
    baseline_num = round(baseline * 10_000) * (CW_US_PER_KWH // 10_000)
    starts = summaries.groupBy("meter_id").applyInPandasWithState(
        chain_runs(_micros(to_instant(resume_at)), baseline_num), STARTS, STATE, "append", GroupStateTimeout.NoTimeout)
    # The file sink commits each micro-batch in its metadata log, so a batch
    # replayed after a restart is not appended twice.
    writer = (starts.writeStream.outputMode("append").format("parquet").option("path", f"{out_path}/starts")
              .option("checkpointLocation", f"{checkpoint}/register"))
    return ChainedStreams(first, _trigger(writer, trigger).start())


def read_register(spark: SparkSession, out_path: str) -> DataFrame:
    """``seq``, ``meter_id``, ``timestamp`` and ``energy`` of every reading that :func:`stream_energy` has taken in."""
    readings = spark.read.schema(READINGS).option("recursiveFileLookup", "true").parquet(f"{out_path}/readings")
    starts = spark.read.schema(STARTS).parquet(f"{out_path}/starts")
    energy = round_ratio(F.col("before").cast(BIG) + F.col("inside"), F.lit(CW_US_PER_KWH), 4)
    return readings.join(starts, ["part", "meter_id", "run"]).select("seq", "meter_id", "timestamp", energy.alias("energy"))
