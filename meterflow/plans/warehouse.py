"""A warehouse: the stored tables of one deployment under one root folder.

Layout under ``root``::

    energy_readings/          stored readings, partitioned by UTC day (chunk)
    energy_readings_3h/       3-hour copy (benchmark layout)
    energy_readings_week/     1-week copy (benchmark layout)
    energy_readings_15min/    15-minute rollup, partitioned by UTC day of bucket
    energy_readings_hourly/   hourly rollup
    energy_readings_daily/    daily rollup
    rolled_up/                which files of the stored readings the rollups have taken in
    quarantine/               refused broker messages, partitioned by arrival day

``root`` must be shared storage (for example below ``spark.checkpoint.dir``);
nothing is kept on a machine-local folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.rollups import build_rollups, read_rollup, roll_up_changes
from meterflow.schema import MESSAGES, READINGS
from meterflow.session import configure
from meterflow.sources.store import copy_with_layout, ingest_message_batch, load_history, read_stored

LAYOUT_TABLES = {"1d": "energy_readings", "3h": "energy_readings_3h", "1w": "energy_readings_week"}
LAYOUT_WIDTHS = {"1d": "1 day", "3h": "3 hours", "1w": "1 week"}
ROLLUP_TABLES = {"15 minutes": "energy_readings_15min", "1 hour": "energy_readings_hourly",
                 "1 day": "energy_readings_daily"}


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def __post_init__(self):
        configure(self.spark)
        self.root = self.root.rstrip("/")

    # ------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def readings_path(self) -> str:
        return self.path(LAYOUT_TABLES["1d"])

    @property
    def quarantine_path(self) -> str:
        return self.path("quarantine")

    def layout_path(self, layout: str) -> str:
        return self.path(LAYOUT_TABLES[layout])

    def rollup_path(self, width: str) -> str:
        return self.path(ROLLUP_TABLES[width])

    def layout_tables(self) -> dict:
        return {name: self.path(name) for name in LAYOUT_TABLES.values()}

    # ------------------------------------------------------------ jobs
    def load_history(self, history: DataFrame) -> DataFrame:
        return load_history(self.spark, history, self.readings_path)

    def ingest(self, messages: DataFrame) -> DataFrame:
        return ingest_message_batch(self.spark, messages, self.readings_path, self.quarantine_path)

    def build_rollups(self) -> DataFrame:
        paths = {w: self.rollup_path(w) for w in ROLLUP_TABLES}
        return build_rollups(self.spark, self.readings(), paths)

    def roll_up_changes(self) -> tuple[int, int]:
        """Correct the rollups where readings came in since the last call; see :func:`rollups.roll_up_changes`."""
        return roll_up_changes(self.spark, self.readings_path, {w: self.rollup_path(w) for w in ROLLUP_TABLES}, self.path("rolled_up"))

    def copy_layouts(self) -> None:
        for layout in ("3h", "1w"):
            copy_with_layout(self.spark, self.readings_path, self.layout_path(layout), LAYOUT_WIDTHS[layout])

    # ------------------------------------------------------------ tables
    def readings(self) -> DataFrame:
        """Stored readings with the ``chunk`` column, so time filters prune partitions."""
        return read_stored(self.spark, self.readings_path)

    def layout(self, layout: str) -> DataFrame:
        return read_stored(self.spark, self.layout_path(layout), LAYOUT_WIDTHS[layout])

    def rollup(self, width: str) -> DataFrame:
        return read_rollup(self.spark, self.rollup_path(width))


def read_history_export(spark: SparkSession, path: str) -> DataFrame:
    """A bulk readings export (Parquet), typed by the readings schema."""
    return spark.read.schema(READINGS).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A broker feed capture (Parquet), typed by the message schema."""
    return spark.read.schema(MESSAGES).parquet(path)
