"""meterflow: smart-meter time-series analytics on Apache Spark.

The library ingests meter readings (bulk history files and a broker feed, in
batch or as a Structured Streaming query), keeps them in time-partitioned
Parquet tables with one row per meter and instant, maintains 15-minute, hourly
and daily rollups, and answers the load questions an operations dashboard and
a storage benchmark ask of them.  Every operator is a function from DataFrames
to a DataFrame; reading and writing happen only at the edges.

Subpackages:

* ``functions``  -- column helpers: time buckets, local calendars, exact rounding.
* ``sources``    -- broker message decoding, stored readings tables, CSV export.
* ``operators``  -- benchmark queries, rollups, dashboard panels, energy register
                    and report operators.
* ``streaming``  -- Structured Streaming jobs: ingest, de-duplication, live KPIs,
                    running energy register, rollups.
* ``plans``      -- multi-step jobs (warehouse build, dashboard snapshot,
                    benchmarks) that tie the operators to stored tables.
"""

from meterflow.session import configure, checkpoint_root

__all__ = ["configure", "checkpoint_root"]
