"""Stored readings tables: typed scans, keyed appends, layouts and compaction.

A stored readings table is a Parquet folder partitioned by ``chunk``, the epoch
second at which the row's fixed-width time range starts (1 day by default;
3 hours and 1 week for the benchmark copies).  It holds one row per
``(meter_id, timestamp)`` key.  Writers only ever append rows whose key is
new, so every load is safe to repeat; the key check is an anti-join that
includes ``chunk``, so dynamic partition pruning limits it to the partitions
the new rows touch.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from meterflow.functions.filters import WIDTH_KEY, trailing_window
from meterflow.functions.ordering import small_sorted
from meterflow.functions.timefn import chunk_for_instant, chunk_of, to_instant, ts_lit, width_seconds
from meterflow.schema import KEY, MEASURES, READING_COLUMNS, READINGS, REJECTED, STORED_READINGS
from meterflow.sources.messages import DECODE_MESSAGES_SQL, FIRST_SEEN_SQL, classify_messages, in_topic_tree

DAY = "1 day"
COMPACTION_LOG = "_compaction_log"
STAGING = "_staging"
SWAPS = "_swaps"
RETIRED = "_retired"
COMPACTED = "chunk bigint, files array<string>, compacted_at timestamp, run string"
# Partitions that are compacted, and whose files are swapped, at a time.
PARTITIONS_AT_ONCE = 200
QUARANTINE_KEY = StructType([StructField("seq", LongType()), StructField("received_day", DateType())])
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


# ---------------------------------------------------------------- reading


def read_stored(spark: SparkSession, path: str, width=DAY) -> DataFrame:
    """The stored table with its partition column, typed by the fixed schema.

    ``width`` is the table's partition width; it is kept as metadata on the
    ``chunk`` column so that time filters can derive a partition bound.
    """
    df = spark.read.schema(STORED_READINGS).parquet(path)
    return with_chunk_width(df, width)


def with_chunk_width(df: DataFrame, width) -> DataFrame:
    """Record the partition width of ``df``'s ``chunk`` column in its metadata."""
    return df.withColumn("chunk", F.col("chunk").alias("chunk", metadata={WIDTH_KEY: width_seconds(width)}))


def chunk_width(df: DataFrame):
    """Partition width (seconds) recorded on ``chunk``, or None when unknown."""
    if "chunk" not in df.columns:
        return None
    return df.schema["chunk"].metadata.get(WIDTH_KEY)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, without listing what it holds."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str, values: list) -> DataFrame:
    """The rows of the named partitions of a table; no other folder is listed, and missing ones hold no rows."""
    folders = [f for f in (f"{path}/{column}={v}" for v in values) if folder_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def scan_readings(spark: SparkSession, path: str, start=None, end=None, width=DAY) -> DataFrame:
    """Stored rows with ``start <= timestamp < end``; an absent bound does not limit.

    The time bounds are repeated on ``chunk`` so only the partitions that can
    hold such rows are listed and read.
    """
    df = read_stored(spark, path)
    if start is not None:
        df = df.where((F.col("chunk") >= F.lit(chunk_for_instant(start, width)))
                      & (F.col("timestamp") >= ts_lit(start)))
    if end is not None:
        df = df.where((F.col("chunk") <= F.lit(chunk_for_instant(end, width)))
                      & (F.col("timestamp") < ts_lit(end)))
    return df.select(*READING_COLUMNS)


def since(df: DataFrame, bound) -> DataFrame:
    """Rows with ``timestamp >= bound`` (no upper bound), pruning partitions when ``chunk`` has a known width."""
    return trailing_window(df, bound, timedelta(0))


# ---------------------------------------------------------------- writing


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """Refuse null keys and collapse each key to one full row.

    Among differing rows of one key the smallest by (power, voltage, current,
    frequency, energy), nulls first, is kept, so the choice is deterministic and
    never mixes rows.  The aggregate is partial on the map side, so a key that
    repeats many times never gathers its copies in one task.
    """
    picked = (rows.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy(*KEY)
              .agg(F.min(F.struct(*[F.col(m) for m in MEASURES])).alias("_row")))
    return picked.select(*KEY, *[F.col(f"_row.{m}").alias(m) for m in MEASURES])


def lowest_seq_per_key(decoded: DataFrame) -> DataFrame:
    """Per key, all values of the accepted message with the lowest ``seq``."""
    picked = (decoded.groupBy(*KEY)
              .agg(F.min_by(F.struct("seq", *[F.col(m) for m in MEASURES]), F.col("seq")).alias("_row")))
    return picked.select(F.col("_row.seq").alias("seq"), *KEY, *[F.col(f"_row.{m}").alias(m) for m in MEASURES])


def _write_partitioned(rows: DataFrame, path: str, mode: str = "append", compression: str = "snappy") -> None:
    (rows.hint("rebalance", "chunk")
     .sortWithinPartitions("chunk", "meter_id", "timestamp")
     .write.mode(mode).option("compression", compression)
     .partitionBy("chunk").parquet(path))


def write_time_partitioned(rows: DataFrame, path: str, width=DAY, mode: str = "append") -> None:
    """Lay readings out in fixed ``width`` time ranges (partition column ``chunk``).

    Adaptive execution rebalances rows by partition before the write, so a
    busy range is split over several files and quiet ranges are merged.
    """
    _write_partitioned(rows.select(*READING_COLUMNS).withColumn("chunk", chunk_of("timestamp", width)), path, mode)


def append_readings(rows: DataFrame, path: str, width=DAY) -> None:
    """Bulk append without a key check; empty input writes nothing."""
    write_time_partitioned(rows, path, width, "append")


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, width=DAY,
                    source: DataFrame | None = None) -> DataFrame:
    """Append the rows whose key is not stored yet; stored rows win.

    ``rows`` must already hold one row per key; ``source``, when given, is the
    cheaper input they were reduced from, used to list the partitions they
    touch.  Returns the rows it appended (lazily recomputed, for counting).
    """
    staged = rows.select(*READING_COLUMNS).withColumn("chunk", chunk_of("timestamp", width))
    if folder_exists(spark, path):
        touched = touched_chunks(rows if source is None else source, width)
        stored_keys = read_partitions(spark, path, STORED_READINGS, "chunk", touched).select("chunk", *KEY)
        staged = staged.join(stored_keys, on=["chunk", *KEY], how="left_anti")
    _write_partitioned(staged, path)
    return staged


def touched_chunks(rows: DataFrame, width=DAY) -> list:
    """The partitions that ``rows`` fall in: a partition list, the only thing collected.

    Reading only these partitions of the stored table bounds the key check
    by the new rows' time span, however large the table grows.
    """
    return sorted(r[0] for r in rows.select(chunk_of("timestamp", width).alias("c")).distinct().collect()
                  if r[0] is not None)


def insert_if_absent(spark: SparkSession, rows: DataFrame, path: str, width=DAY) -> DataFrame:
    """Append one row for each key of ``rows`` that is not stored yet; stored rows win."""
    return append_new_keys(spark, one_row_per_key(rows), path, width, source=rows)


def backfill_readings(spark: SparkSession, rows: DataFrame, path: str, inserted_path: str, width=DAY) -> DataFrame:
    """Insert typed readings into a table in live use; return the table with ``added``, true for this run's rows.

    Stored keys keep their row in full; each new key gets one full row of the
    batch.  The rows to insert are written to the new folder ``inserted_path``
    first, which then serves as the record of the run.
    """
    new = one_row_per_key(rows)
    if folder_exists(spark, path):
        stored_keys = read_partitions(spark, path, STORED_READINGS, "chunk", touched_chunks(rows, width))
        new = new.join(stored_keys.select(*KEY), list(KEY), "left_anti")
    new.write.parquet(inserted_path)
    inserted = spark.read.schema(READINGS).parquet(inserted_path)
    append_readings(inserted, path, width)
    return (read_stored(spark, path, width).join(inserted.select(*KEY, F.lit(True).alias("added")), list(KEY), "left")
            .select(*READING_COLUMNS, F.coalesce("added", F.lit(False)).alias("added")))


def load_history(spark: SparkSession, readings: DataFrame, path: str, width=DAY) -> DataFrame:
    """Load a bulk readings export into the stored table and return the table.

    Null keys are refused, repeated keys collapse to one full row, and keys
    already stored keep their row, so running it again changes nothing.
    """
    history = readings.select(*READING_COLUMNS)
    append_new_keys(spark, one_row_per_key(history), path, width, source=history)
    return read_stored(spark, path).select(*READING_COLUMNS)


def ingest_message_batch(spark: SparkSession, msgs: DataFrame, path: str, quarantine_path: str,
                         width=DAY) -> DataFrame:
    """Merge a batch of broker messages into the stored readings; return the table.

    Messages outside the meter topic tree are dropped; refused ones go to the
    quarantine table (once per ``seq``); among accepted ones each new key takes
    its lowest-``seq`` message and stored keys keep their row.  Replaying the
    batch, or any part of it already applied in order, changes nothing.
    """
    classified = classify_messages(msgs.where(in_topic_tree(F.col("topic"))))
    # Keep the payload only for refused messages: the cached batch then holds
    # little more than the decoded readings, however large the bodies are.
    classified = classified.select(
        "seq", "topic", "received_at", "outcome",
        F.when(F.col("outcome") != "accepted", F.col("payload")).alias("payload"),
        *READING_COLUMNS).persist()
    try:
        write_quarantine(spark, classified.where(F.col("outcome") != "accepted"), quarantine_path)
        accepted = classified.where(F.col("outcome") == "accepted").select("seq", *READING_COLUMNS)
        append_new_keys(spark, lowest_seq_per_key(accepted), path, width, source=accepted)
    finally:
        classified.unpersist()
    return read_stored(spark, path).select(*READING_COLUMNS)


def write_quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    """Append refused messages not yet quarantined, partitioned by UTC day of arrival."""
    rows = rejected.select("seq", "topic", "payload", "received_at",
                           F.col("outcome").alias("reason") if "outcome" in rejected.columns else F.col("reason"),
                           F.to_date("received_at").alias("received_day"))
    if folder_exists(spark, path):
        days = [r[0] for r in rows.select("received_day").distinct().collect()]
        known = read_partitions(spark, path, QUARANTINE_KEY, "received_day", [d or NULL_PARTITION for d in days])
        # A null day equals itself here: it is a partition like any other.
        rows = rows.alias("r").join(known.alias("k"), F.col("r.received_day").eqNullSafe(F.col("k.received_day"))
                                    & (F.col("r.seq") == F.col("k.seq")), "left_anti")
    rows.hint("rebalance", "received_day").write.mode("append").partitionBy("received_day").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTED).parquet(path).select(*REJECTED.names)


# ---------------------------------------------------------------- layouts


def copy_with_layout(spark: SparkSession, src: str, dst: str, width) -> DataFrame:
    """Copy a stored table into ``width``-partitioned ranges; keys already in the copy are skipped."""
    append_new_keys(spark, read_stored(spark, src).select(*READING_COLUMNS), dst, width)
    return read_stored(spark, dst, width)


def rows_per_partition(spark: SparkSession, path: str) -> DataFrame:
    """``chunk`` and ``rows`` of every partition that holds rows, from the counts in the Parquet footers.

    Only Spark's newer file reader answers counts from footers, so the table is
    opened with that one; all other reads keep the session's reader.
    """
    name = "spark.sql.sources.useV1SourceList"
    older = spark.conf.get(name)
    spark.conf.set(name, ",".join(s for s in older.split(",") if s != "parquet"))
    try:
        table = spark.read.schema(STORED_READINGS).parquet(path)
    finally:
        spark.conf.set(name, older)
    return table.groupBy("chunk").agg(F.count(F.lit(1)).alias("rows")).where("rows > 0")


def list_partitions(spark: SparkSession, path: str, width=DAY, older_than=None, as_of=None) -> DataFrame:
    """One row per partition holding rows: chunk, range_start, range_end, rows.

    With ``older_than`` and ``as_of``, only partitions whose range ends at or
    before ``as_of - older_than``.
    """
    w = width_seconds(width)
    parts = (rows_per_partition(spark, path)
             .select("chunk", F.timestamp_seconds("chunk").alias("range_start"),
                     F.timestamp_seconds(F.col("chunk") + F.lit(w)).alias("range_end"), "rows"))
    if older_than is not None:
        cutoff = to_instant(as_of) - _as_timedelta(older_than)
        parts = parts.where(F.col("range_end") <= ts_lit(cutoff))
    return small_sorted(parts, "chunk")


def partition_counts(spark: SparkSession, tables: dict, prefix: str | None = None) -> DataFrame:
    """``(table_name, chunk_count)`` for the named tables whose name starts with ``prefix``."""
    frames = [rows_per_partition(spark, p).select(F.lit(name).alias("table_name"), "chunk")
              for name, p in tables.items() if prefix is None or name.startswith(prefix)]
    if not frames:
        return spark.createDataFrame([], "table_name string, chunk_count bigint")
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return small_sorted(union.groupBy("table_name").agg(F.count("chunk").alias("chunk_count")),
                        "table_name")


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a stored table: chunk, file name and bytes.

    A distributed listing (the binary-file source with its content column
    pruned): no data is read and nothing is gathered on the driver.
    Underscore-prefixed folders such as the compaction log are skipped.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true").load(path)
            .select(F.regexp_extract("path", r"chunk=(-?[0-9]+)", 1).cast("long").alias("chunk"),
                    F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                    F.col("length").alias("bytes")))


def _partition_state(spark: SparkSession, path: str) -> DataFrame:
    """Per partition: its current file set and whether it equals the set recorded at its last compaction."""
    current = data_files(spark, path).groupBy("chunk").agg(F.sort_array(F.collect_list("file_name")).alias("files"))
    if not folder_exists(spark, f"{path}/{COMPACTION_LOG}"):
        return current.withColumn("is_compacted", F.lit(False))
    log = spark.read.schema(COMPACTED).parquet(f"{path}/{COMPACTION_LOG}")
    record = log.groupBy("chunk").agg(F.max_by("files", "compacted_at").alias("recorded"))
    return (current.join(record, "chunk", "left")
            .select("chunk", "files", F.coalesce(F.col("recorded") == F.col("files"), F.lit(False)).alias("is_compacted")))


def file_coverage(spark: SparkSession, path: str, record_path: str) -> DataFrame:
    """``chunk`` and ``file_name`` of a table's files, and whether a record names (``recorded``) or ``covered`` them.

    The record lists files whose rows a derived table has taken in.  A compacted file
    is covered too if all files that it was made from are recorded.
    """
    files = data_files(spark, path).select("chunk", "file_name")
    if not folder_exists(spark, record_path):
        return files.select("*", F.lit(False).alias("recorded"), F.lit(False).alias("covered"))
    recorded = spark.read.schema("chunk long, file_name string").parquet(record_path)
    covered = recorded.withColumn("recorded", F.lit(True))
    if folder_exists(spark, f"{path}/{SWAPS}"):
        swaps = spark.read.schema("run string, moves array<array<string>>").parquet(f"{path}/{SWAPS}")
        moved = swaps.select("run", F.explode("moves").alias("move")).select("run", F.col("move")[0].alias("source"), F.col("move")[1].alias("target"))

        def named(column: str) -> list:
            parts = F.split(F.regexp_replace(column, "^chunk=", ""), "/")
            return ["run", parts[0].cast("long").alias("chunk"), parts[1].alias("file_name")]

        made_from = (moved.where("source like 'chunk=%'").select(*named("source"))
                     .join(covered, ["chunk", "file_name"], "left")
                     .groupBy("run", "chunk").agg(F.bool_and(F.coalesce("recorded", F.lit(False))).alias("all")).where("all"))
        made = moved.where("target like 'chunk=%'").select(*named("target")).join(made_from, ["run", "chunk"], "left_semi")
        covered = covered.union(made.select("chunk", "file_name", F.lit(False)))
    covered = covered.groupBy("chunk", "file_name").agg(F.max("recorded").alias("recorded"))
    return (files.join(covered, ["chunk", "file_name"], "left")
            .select("chunk", "file_name", F.coalesce("recorded", F.lit(False)).alias("recorded"), F.col("recorded").isNotNull().alias("covered")))


def table_sizes(spark: SparkSession, tables: dict) -> DataFrame:
    """Per table: bytes of its data files, partition count and whether every partition is compacted."""
    out = None
    for name, p in tables.items():
        sizes = data_files(spark, p).agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"))
        state = _partition_state(spark, p).agg(
            F.count(F.lit(1)).alias("chunk_count"),
            F.coalesce(F.bool_and("is_compacted"), F.lit(False)).alias("compacted"))
        row = _one_row_join(sizes, state)
        part = row.select(F.lit(name).alias("table_name"), "total_bytes", "chunk_count", "compacted")
        out = part if out is None else out.unionByName(part)
    return small_sorted(out, "table_name")


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


# ---------------------------------------------------------------- compaction


def _as_timedelta(value) -> timedelta:
    return value if isinstance(value, timedelta) else timedelta(seconds=width_seconds(value))


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this process created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_compacted(rows: DataFrame, path: str, row_order: str = "newest_first") -> None:
    """Write stored rows compressed and in order within each partition.

    ``newest_first`` suits recent time ranges of all meters, ``by_meter`` (newest
    first within a meter) the series of one meter.
    """
    newest = F.desc("timestamp")
    order = {"newest_first": ["chunk", newest], "by_meter": ["chunk", "meter_id", newest]}[row_order]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.option("compression", "zstd").partitionBy("chunk").parquet(path))


def _move_files(spark: SparkSession, path: str, moves: list) -> None:
    """Carry out ``(from, to)`` moves below ``path``; those already done are passed over."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for source, target in moves:
        if files.exists(new_path(f"{path}/{source}")):
            files.mkdirs(new_path(f"{path}/{target}").getParent())
            if not files.rename(new_path(f"{path}/{source}"), new_path(f"{path}/{target}")):
                raise OSError(f"could not move {source} to {target} in {path}")


def _partition_files(rows: DataFrame) -> list[str]:
    """``chunk=.../name`` of every file that ``rows``, a plain read of partitions, reads."""
    return sorted("/".join(f.split("/")[-2:]) for f in rows.inputFiles())


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Complete every recorded swap of a table's files that the compaction log doesn't have yet.

    A swap first moves the compacted files in and then the files they replace out,
    to a retired folder.  Both are named in its record, so it can be taken up again
    after any move, and files that came since stay where they are.
    """
    if not folder_exists(spark, f"{path}/{SWAPS}"):
        return
    swaps = spark.read.schema("run string, moves array<array<string>>").parquet(f"{path}/{SWAPS}")
    if folder_exists(spark, f"{path}/{COMPACTION_LOG}"):
        swaps = swaps.join(spark.read.schema(COMPACTED).parquet(f"{path}/{COMPACTION_LOG}").select("run"), "run", "left_anti")
    for run, moves in swaps.collect():
        _move_files(spark, path, moves)
        new: dict[int, list[str]] = {}
        for _, target in moves:
            if target.startswith("chunk="):
                chunk, name = target.removeprefix("chunk=").split("/")
                new.setdefault(int(chunk), []).append(name)
        done = spark.createDataFrame([(chunk, sorted(names), run) for chunk, names in new.items()], "chunk bigint, files array<string>, run string")
        (done.select("chunk", "files", F.current_timestamp().alias("compacted_at"), "run")
         .coalesce(1).write.mode("append").parquet(f"{path}/{COMPACTION_LOG}"))


def compact_partitions(spark: SparkSession, path: str, width=DAY, older_than=None, as_of=None,
                       row_order: str = "newest_first") -> DataFrame:
    """Rewrite old partitions compacted (zstd, in ``row_order``); report per partition.

    Eligible: partitions whose range ends at or before ``as_of - older_than``,
    or all of them without a cutoff.  A partition whose file set equals the one
    recorded at its last compaction is skipped; a later append adds a file, so
    it becomes eligible again.

    The compacted files are staged, and the swap is written down before it starts
    (:func:`finish_swaps`).  It takes out exactly the files that were read, so rows
    appended at any time stay, and the next run finishes an interrupted swap.  While
    the files of a partition are exchanged, readers may see its rows twice but never
    miss one, which keeps keyed appends right.  Replaced files stay below
    ``_retired`` until the user's retention rule removes them.  Output: chunk,
    range_end, rows and ``compacted`` (rewritten by this run).  Only the names of the
    files to exchange reach the driver, for a limited number of partitions at a time.
    """
    finish_swaps(spark, path)
    w = width_seconds(width)
    state = _partition_state(spark, path).where(~F.col("is_compacted"))
    if older_than is not None:
        cutoff = to_instant(as_of) - _as_timedelta(older_than)
        state = state.where(F.col("chunk") <= F.lit(int(cutoff.timestamp()) - w))
    todo = sorted(r[0] for r in state.select("chunk").collect())
    for i in range(0, len(todo), PARTITIONS_AT_ONCE):
        run = uuid.uuid4().hex
        stage = f"{path}/{STAGING}/{run}"
        rows = read_partitions(spark, path, STORED_READINGS, "chunk", todo[i:i + PARTITIONS_AT_ONCE])
        old = _partition_files(rows)
        write_compacted(rows, stage, row_order)
        new = _partition_files(spark.read.schema(STORED_READINGS).parquet(stage))
        moves = [[f"{STAGING}/{run}/{f}", f] for f in new] + [[f, f"{RETIRED}/{run}/{f}"] for f in old]
        (spark.createDataFrame([(run, moves)], "run string, moves array<array<string>>")
         .coalesce(1).write.mode("append").parquet(f"{path}/{SWAPS}"))
        finish_swaps(spark, path)
        _remove_own_folder(spark, stage)
    todo_df = spark.createDataFrame([(c,) for c in todo], "chunk bigint")
    counts = read_stored(spark, path).groupBy("chunk").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(todo_df.withColumn("compacted", F.lit(True)), "chunk", "left")
            .select("chunk", F.timestamp_seconds(F.col("chunk") + F.lit(w)).alias("range_end"),
                    "rows", F.coalesce("compacted", F.lit(False)).alias("compacted"))
            .transform(lambda df: small_sorted(df, "chunk")))


# DuckDB statements of the stored tables over the raw tables ``readings`` and
# ``meter_messages``, used by the tests as an independent statement of the
# load rules.  Timestamps come out as naive UTC.
HISTORY_SQL = """
SELECT meter_id, "timestamp", power, voltage, "current", frequency, energy
FROM (
  SELECT meter_id, timezone('UTC', "timestamp") AS "timestamp", power, voltage, "current", frequency, energy,
         row_number() OVER (PARTITION BY meter_id, "timestamp"
                            ORDER BY power ASC NULLS FIRST, voltage ASC NULLS FIRST, "current" ASC NULLS FIRST,
                                     frequency ASC NULLS FIRST, energy ASC NULLS FIRST) AS rn
  FROM readings WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL
) WHERE rn = 1
"""

STORED_READINGS_SQL = """
SELECT * FROM (""" + HISTORY_SQL + """)
UNION ALL
SELECT meter_id, "timestamp", power, voltage, "current", frequency, energy
FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY seq) AS rn
  FROM (""" + DECODE_MESSAGES_SQL + """)
) AS m
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM readings h
  WHERE h.meter_id = m.meter_id AND timezone('UTC', h."timestamp") = m."timestamp"
)
"""

# The history export inserted into a table that holds each message's first delivery.
BACKFILL_READINGS_SQL = """
WITH live AS (""" + FIRST_SEEN_SQL + """)
SELECT * EXCLUDE (seq), false AS added FROM live
UNION ALL
SELECT *, true FROM (""" + HISTORY_SQL + """) h
WHERE NOT EXISTS (SELECT 1 FROM live WHERE live.meter_id = h.meter_id AND live."timestamp" = h."timestamp")
"""
