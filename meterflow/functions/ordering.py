"""Ordering of small results.

A global ``orderBy`` range-partitions its input, which costs a sampling job
before the sort.  Results whose size is bounded by their parameters rather
than by the data (the buckets of one span, the hours of a day, the regions of a
month, the partitions of a table) are instead moved to one task by a shuffle
and sorted there: no sampling, and everything upstream of the shuffle keeps
its full parallelism (``coalesce(1)`` would pull the scan into that one task).
Results that grow with the data keep a distributed sort, or none when their
order carries no meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def small_sorted(df: DataFrame, *cols) -> DataFrame:
    """Sort a parameter-bounded result in a single task."""
    return df.repartition(1).sortWithinPartitions(*cols)
