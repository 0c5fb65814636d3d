"""Row filters shared by the queries: trailing windows, local calendar periods, one meter.

Bounds are literals computed on the driver, so Catalyst pushes them into the
Parquet scan; when the frame carries a ``chunk`` column of known width the
bound is repeated on it and whole partitions are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timefn import DASHBOARD_TZ, chunk_for_instant, local_period_start, to_instant, ts_lit

WIDTH_KEY = "meterflow.chunk_width_seconds"


def _chunk_width(df: DataFrame, col: str):
    if col != "timestamp" or "chunk" not in df.columns:
        return None
    return df.schema["chunk"].metadata.get(WIDTH_KEY)


def trailing_window(df: DataFrame, as_of, span, col: str = "timestamp") -> DataFrame:
    """Rows with ``col >= as_of - span``, bound included, no upper bound (later rows count)."""
    start = to_instant(as_of) - span
    cond = F.col(col) >= ts_lit(start)
    width = _chunk_width(df, col)
    if width:
        cond = (F.col("chunk") >= F.lit(chunk_for_instant(start, width))) & cond
    return df.where(cond)


def calendar_period(df: DataFrame, as_of, unit: str = "day", offset: int = 0, tz: str = DASHBOARD_TZ,
                    col: str = "timestamp") -> DataFrame:
    """Rows in the half-open local day or month holding ``as_of`` (shifted by ``offset`` units).

    Today is ``offset=0``, yesterday ``unit='day', offset=-1``, this month
    ``unit='month'``.  Bounds follow local midnights, daylight saving included.
    """
    start = local_period_start(as_of, tz, unit, offset)
    end = local_period_start(as_of, tz, unit, offset + 1)
    cond = (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))
    width = _chunk_width(df, col)
    if width:
        cond = (F.col("chunk") >= F.lit(chunk_for_instant(start, width))) & (
            F.col("chunk") <= F.lit(chunk_for_instant(end, width))) & cond
    return df.where(cond)


def meter_filter(df: DataFrame, meter_id: str) -> DataFrame:
    """One meter's rows (exact text match)."""
    return df.where(F.col("meter_id") == F.lit(meter_id))
