"""Session settings the library relies on, and where it may write scratch tables."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every meterflow job needs.  Instants are stored and computed in UTC;
# local calendars are derived explicitly with a zone argument.  Parquet
# timestamps are written as INT64 microseconds so that row-group statistics
# exist and time filters can skip data.  A message body may repeat a key, as JSON
# allows; its last value counts.  Counts of whole partitions come from Parquet footers.  The JVM
# runs generated methods of over 8,000 bytes uncompiled, so Spark makes smaller ones.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


# Streaming state (rollup buckets within the lateness, per-meter registers)
# grows with the number of meters, so it is kept in RocksDB on local disk
# rather than on the JVM heap, and checkpointed as changelogs.  Applied only
# where the session still has Spark's defaults; a query restarted from a
# checkpoint keeps the provider recorded in it.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        ("org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": ("false", "true"),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings meterflow needs and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, (spark_default, value) in STATE_STORE_SETTINGS.items():
        if spark.conf.get(key, None) in (None, spark_default):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and derived tables.

    Reads the context's checkpoint directory, else ``spark.checkpoint.dir``.
    Where neither is set, a session on one machine gets a temporary folder; a
    cluster must name a folder that all its machines share.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not re.match(r"local(\[|$)", sc.master):
                raise RuntimeError("No shared folder for derived tables: set spark.checkpoint.dir")
            configured = tempfile.mkdtemp(prefix="meterflow-checkpoints-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")
