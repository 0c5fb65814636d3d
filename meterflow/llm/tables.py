"""Reading input tables and writing intermediate ones where every executor can see them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.session import checkpoint_root

# Rows in an Arrow batch.  Texts can be long, so a batch holds fewer rows than
# Spark's default and stays within a Python worker's memory.
ROWS_PER_BATCH = 1000
# An id table of at most this many rows (16 MB of keys) is sent to every
# executor; a larger one is joined by a shuffle.
BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Cuts the lineage: a later stage that loses an executor reads the table
    again instead of recomputing it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches sized for long texts; a finished task hands Arrow's spare memory back."""
    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return df.mapInArrow(run_and_release, schema)


def broadcast_if_small(stored_rows: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """Mark a stored table of at most ``most`` rows for broadcast, so that the wide rows it meets are not shuffled."""
    return F.broadcast(stored_rows) if stored_rows.count() <= most else stored_rows


def rows_with_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the stored, distinct table ``ids``."""
    return df.join(broadcast_if_small(ids), key, "left_semi")


def rows_without_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the stored, distinct table ``ids``."""
    return df.join(broadcast_if_small(ids), key, "left_anti")
