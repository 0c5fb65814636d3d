"""Structured Streaming ingest of the broker feed.

The feed lands in slices, oldest first.  A slice is a set of Parquet files of
``(seq, topic, payload, received_at)`` that many tasks write side by side; once they
are complete, a one-row mark names them.  The stream reads the marks and takes each
slice as a whole, so it sees the feed in ``seq`` order however a slice is cut into
files.  Each micro-batch is merged with the same keyed append as the batch job: refused messages go to the quarantine once per
``seq``, each new key takes its lowest-``seq`` message, and stored keys keep
their row.  Because every write is idempotent, a micro-batch replayed after a
failure or a restart from the checkpoint changes nothing, so the final table
does not depend on micro-batch sizes or on stops and restarts.  No watermark is
used: a reading of any age is stored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.timefn import chunk_of
from meterflow.schema import DECODED, KEY, MESSAGES, READING_COLUMNS
from meterflow.sources.messages import decode_messages, spread_messages
from meterflow.sources.store import folder_exists, ingest_message_batch, lowest_seq_per_key, read_partitions, touched_chunks

INTERVAL = "2 seconds"

LANDED = T.StructType([*MESSAGES.fields, T.StructField("slice", T.LongType(), True)])

# Sink of first-seen readings: the decoded columns plus the UTC-day partition.
FIRST_SEEN = T.StructType(list(DECODED.fields) + [T.StructField("chunk", T.LongType(), True)])


# A landed slice: the folder that holds it and its number there.
MARKS = "path string, slice long"


def read_landing(spark: SparkSession, landing_dir: str, slices_per_batch: int | None = None) -> DataFrame:
    """The slices landed in ``landing_dir`` as a stream of marks, in arrival order."""
    reader = spark.readStream.schema(MARKS)
    if slices_per_batch:
        reader = reader.option("maxFilesPerTrigger", slices_per_batch)
    return reader.parquet(f"{landing_dir}/marks")


def landed_messages(spark: SparkSession, marks: DataFrame) -> DataFrame:
    """The messages of the slices that ``marks``, one micro-batch of :func:`read_landing`, names, spread over all tasks."""
    slices: dict[str, list[int]] = {}
    for path, number in marks.collect():
        slices.setdefault(path, []).append(number)
    parts = [read_partitions(spark, path, LANDED, "slice", numbers).select(*MESSAGES.names) for path, numbers in slices.items()]
    return spread_messages(reduce(DataFrame.unionByName, parts, spark.createDataFrame([], MESSAGES)))


def capture_slices(messages: DataFrame, fewest: int = 8, rows_per_slice: int = 2_000_000) -> int:
    """Slices to replay a capture in: at least ``fewest``, each of about ``rows_per_slice`` messages at most."""
    return max(fewest, -(-messages.count() // rows_per_slice))


def replay_capture(spark: SparkSession, messages: DataFrame, landing_dir: str, slices: int,
                   first: int = 0, last: int | None = None) -> None:
    """Land a captured feed into ``landing_dir`` in ``slices`` seq ranges, oldest first, as a broker bridge would.

    Slices ``first`` to ``last - 1`` are written by one job, each by as many tasks
    as its messages are spread over, and then marked in order.  Only the seq
    bounds reach the driver.  A bridge that lands messages as they come calls
    this with one slice for each lot.
    """
    lo, hi = messages.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return
    last = slices if last is None else last
    path = f"{landing_dir}/slices/{uuid.uuid4().hex}"
    number = F.floor((F.col("seq") - lo) / ((hi - lo) // slices + 1))
    (messages.select(*MESSAGES.names).withColumn("slice", number).where(F.col("slice").between(first, last - 1))
     .write.partitionBy("slice").parquet(path))
    for i in range(first, last):
        spark.createDataFrame([(path, i)], MARKS).coalesce(1).write.mode("append").parquet(f"{landing_dir}/marks")


def _trigger(writer, trigger):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or INTERVAL)


def ingest_message_stream(spark: SparkSession, feed: DataFrame, table_path: str, quarantine_path: str,
                          checkpoint: str, trigger: str = INTERVAL) -> StreamingQuery:
    """Start the ingest stream; it keeps ``table_path`` current until stopped.

    ``feed`` is a stream of :func:`read_landing`.  ``trigger`` is an interval (micro-batch about every 2 seconds by default)
    or ``"available_now"`` to process what has landed and stop.  Stopping the
    query lets the running micro-batch finish, so buffered messages are flushed.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        ingest_message_batch(spark, landed_messages(spark, batch), table_path, quarantine_path)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def append_first_seen(spark: SparkSession, decoded: DataFrame, sink_path: str) -> None:
    """Append the lowest-``seq`` row of each key not yet in the sink (partitioned by UTC day)."""
    # Both the list of touched days and the append need the readings, which are costly to decode.
    decoded = decoded.persist()
    try:
        rows = lowest_seq_per_key(decoded).withColumn("chunk", chunk_of("timestamp", "1 day"))
        if folder_exists(spark, sink_path):
            seen = read_partitions(spark, sink_path, FIRST_SEEN, "chunk", touched_chunks(decoded, "1 day")).select("chunk", *KEY)
            rows = rows.join(seen, ["chunk", *KEY], "left_anti")
        (rows.select("seq", *READING_COLUMNS, "chunk").hint("rebalance", "chunk")
         .write.mode("append").partitionBy("chunk").parquet(sink_path))
    finally:
        decoded.unpersist()


def dedup_stream(spark: SparkSession, feed: DataFrame, sink_path: str, checkpoint: str,
                 trigger: str = INTERVAL) -> StreamingQuery:
    """Let each ``(meter_id, timestamp)`` through once: the accepted message with the lowest ``seq``.

    Redeliveries and replays of one instant under another offset are dropped.
    The sink itself is the de-duplication state, so no message is dropped for
    its age and the result does not depend on micro-batch boundaries.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        append_first_seen(spark, decode_messages(landed_messages(spark, batch)), sink_path)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_first_seen(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(FIRST_SEEN).parquet(sink_path).select("seq", *READING_COLUMNS)
