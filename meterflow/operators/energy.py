"""Per-meter register arithmetic and per-reading enrichment.

The energy register of a meter is a running sum over its readings in time
order.  A plain window ``partitionBy("meter_id")`` would put every reading of a
meter in one task, and one feeder meter may hold a large share of all rows.
The running sum is therefore computed in runs of consecutive readings:

1. within each run, a window gives each row its gap to the previous row and
   the running sum of the run's contributions (:func:`running_sums`);
2. a summary of each run carries its first and last instant, its first power
   and the energy inside (:func:`run_summaries`).  Summaries chain: the next
   run starts from the register and the instant at which the last one ended;
3. a join on ``(meter_id, run)`` adds the register before a run to its rows.

A run is a meter's day; the day of a meter with very many readings is cut into
short spans (:func:`in_runs`), so no task ever holds much of one meter.  All
arithmetic is exact: power in whole centiwatts times gaps in microseconds,
summed as decimals, and rounded half away from zero once at the end.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import BIG, cents, measure_ratio, round_ratio
from meterflow.functions.timefn import local_hour, micros, to_instant, ts_lit, width_seconds
from meterflow.operators.reports import pivot_by_label
from meterflow.sources.store import since

# centiwatt-microseconds per kWh: 100 cW/W * 3.6e9 us/h * 1000 W/kW
CW_US_PER_KWH = 360_000_000_000_000

# A meter with more readings than this in a day has its day cut into this many spans.
BUSY_READINGS = 1_000_000
SPANS = 1024

# Daily load bands by hour of day: [start hour, end hour) and label.
LOAD_BANDS = (
    (0, 5, "night"),
    (5, 10, "morning"),
    (10, 17, "day"),
    (17, 22, "evening"),
    (22, 24, "late"),
)


def in_runs(rows: DataFrame, width="1 day", busy_readings: int = BUSY_READINGS) -> DataFrame:
    """Add ``run``, which deals each meter's readings into consecutive spans of time.

    A span is ``width`` long.  Where a meter has more than ``busy_readings``
    readings in it, it is cut into ``SPANS`` equal ones.  The spans to cut are
    told by exact counts and are at most one for every ``busy_readings`` rows,
    so their list is small enough for every task.  Rows without a meter or an
    instant are left out: they have no place in an order of time.
    """
    w_us = width_seconds(width) * 1_000_000
    at = micros("timestamp")
    rows = (rows.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("_span", F.floor(at / F.lit(w_us)).cast("long")))
    busy = (rows.groupBy("meter_id", "_span").count().where(F.col("count") > busy_readings)
            .select("meter_id", "_span", F.lit(True).alias("_busy")))
    part = F.when(F.col("_busy"), F.floor(F.pmod(at, F.lit(w_us)) * SPANS / F.lit(w_us))).otherwise(F.lit(0))
    return (rows.join(F.broadcast(busy), ["meter_id", "_span"], "left")
            .withColumn("run", F.col("_span") * SPANS + part.cast("long")).drop("_span", "_busy"))


def running_sums(rows: DataFrame, order_col: str) -> DataFrame:
    """Add what each reading contributes and the sum so far, within its ``(meter_id, run)`` in ``order_col`` order.

    ``previous`` is the instant of the reading before it, ``added`` its power times
    the gap since then in exact centiwatt-microseconds, and ``inside`` the sum of
    ``added`` up to it.  The first reading of a run adds nothing here.  Negative
    gaps count as 0 (a clock stepping back adds nothing).
    """
    in_order = Window.partitionBy("meter_id", "run").orderBy(order_col)
    rows = rows.withColumn("previous", F.lag("timestamp").over(in_order))
    gap = F.greatest(micros("timestamp") - micros("previous"), F.lit(0)).cast(BIG)
    rows = rows.withColumn("added", F.when(F.col("previous").isNotNull(), centiwatts() * gap).otherwise(F.lit(0).cast(BIG)))
    return rows.withColumn("inside", F.sum("added").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def centiwatts() -> F.Column:
    """The row's power in whole centiwatts; a null counts as 0."""
    return F.coalesce(cents("power"), F.lit(0).cast(BIG))


def run_summaries(summed: DataFrame, order_col: str) -> DataFrame:
    """One row for each run of :func:`running_sums`: ``first_ts``, ``first_cw`` (power), ``last_ts`` and ``inside``."""
    first = F.min_by(F.struct("timestamp", centiwatts().alias("cw")), F.col(order_col))
    return (summed.groupBy("meter_id", "run")
            .agg(first.alias("first"), F.max_by("timestamp", order_col).alias("last_ts"), F.sum("added").alias("inside"))
            .select("meter_id", "run", F.col("first.timestamp").alias("first_ts"), F.col("first.cw").alias("first_cw"), "last_ts", "inside"))


def _register(rows: DataFrame, order_col: str, baseline: float, origins: DataFrame | None = None,
              origin_ts=None) -> DataFrame:
    """Running register per meter in ``order_col`` order, computed run by run (column ``run``).

    ``origins`` (meter_id, seed) optionally gives meters a starting value; a
    meter with a non-null seed counts its first gap from ``origin_ts``, any
    other meter starts at ``baseline`` with nothing added by its first row.
    Adds the columns ``_delta_num`` (exact centiwatt-microseconds) and
    ``_energy_num``.
    """
    # Both branches start from the same rows, so they share one shuffle.
    summed = running_sums(rows, order_col)
    runs = run_summaries(summed, order_col)
    if origins is not None:
        runs = runs.join(origins.select("meter_id", F.col("seed").alias("_seed")), "meter_id", "left")
        start = F.coalesce(F.col("_seed"), F.lit(float(baseline)))
        origin = F.when(F.col("_seed").isNotNull(), ts_lit(origin_ts))
    else:
        start = F.lit(float(baseline))
        origin = F.lit(None).cast("timestamp")
    chain = Window.partitionBy("meter_id").orderBy("run")
    runs = (runs.withColumn("_start", start)
            .withColumn("_prev_last", F.coalesce(F.lag("last_ts").over(chain), origin)))
    first_gap = F.greatest(micros("first_ts") - micros("_prev_last"), F.lit(0)).cast(BIG)
    runs = runs.withColumn("_first_num", F.when(F.col("_prev_last").isNotNull(), F.col("first_cw") * first_gap)
                           .otherwise(F.lit(0).cast(BIG)))
    before = F.sum(F.col("_first_num") + F.col("inside")).over(chain.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("meter_id", "run", "_start", "_first_num", F.coalesce(before, F.lit(0).cast(BIG)).alias("_before"))

    joined = summed.join(runs, ["meter_id", "run"], "inner")
    delta = F.when(F.col("previous").isNull(), F.col("_first_num")).otherwise(F.col("added"))
    start_num = cents("_start", 4) * F.lit(CW_US_PER_KWH // 10_000).cast(BIG)
    total = start_num + F.col("_before") + F.col("_first_num") + F.col("inside")
    return joined.withColumn("_delta_num", delta).withColumn("_energy_num", total)


def integrate_energy(readings: DataFrame, baseline: float = 0.0, block="1 day") -> DataFrame:
    """Rebuild each meter's register from power and the time between readings.

    Per meter in timestamp order, a row adds ``power / 1000 * hours`` since the
    meter's previous row (the first row and null power add 0).  ``energy`` is
    ``baseline`` plus the running sum, exact, rounded half away to 4 decimals;
    ``energy_delta`` is the row's own contribution, unrounded.
    """
    reg = _register(in_runs(readings.select("meter_id", "timestamp", "power"), block), "timestamp", baseline)
    return reg.select(
        "meter_id", "timestamp",
        (F.col("_delta_num").cast("double") / F.lit(float(CW_US_PER_KWH))).alias("energy_delta"),
        round_ratio(F.col("_energy_num"), F.lit(CW_US_PER_KWH), 4).alias("energy"),
    )


def with_previous_instant(rows: DataFrame, block="1 day") -> DataFrame:
    """Add ``prev_ts``: the meter's previous reading instant in time order (null for its first).

    Computed per run of :func:`in_runs`, with the last instant of the run before
    carried by a small table, so one very busy meter never lands in one task.
    """
    w_in = Window.partitionBy("meter_id", "run").orderBy("timestamp")
    # Both branches start from the same rows, so they share one shuffle.
    base = in_runs(rows, block)
    staged = base.withColumn("_prev_in", F.lag("timestamp").over(w_in))
    runs = (base.groupBy("meter_id", "run").agg(F.max("timestamp").alias("_last"))
            .withColumn("_prev_run_last", F.lag("_last").over(Window.partitionBy("meter_id").orderBy("run"))).drop("_last"))
    return (staged.join(runs, ["meter_id", "run"], "inner")
            .withColumn("prev_ts", F.coalesce("_prev_in", "_prev_run_last"))
            .drop("run", "_prev_in", "_prev_run_last"))


def meter_gaps(readings: DataFrame, min_gap="1 hour", interval="5 minutes", block="1 day") -> DataFrame:
    """Per meter, the silences between consecutive readings longer than ``min_gap``.

    Columns: meter_id, gap_start (last reading before), gap_end (first reading
    after), gap_hours (exact, rounded half away to 2 decimals) and
    missing_readings, the reporting slots of ``interval`` lost in between.
    Explains partial buckets and low daily totals in the dashboard.
    """
    g_us = width_seconds(min_gap) * 1_000_000
    i_us = width_seconds(interval) * 1_000_000
    rows = with_previous_instant(readings.select("meter_id", "timestamp"), block)
    gap = micros("timestamp") - micros("prev_ts")
    return (rows.where(F.col("prev_ts").isNotNull() & (gap > F.lit(g_us)))
            .select("meter_id", F.col("prev_ts").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                    round_ratio(gap, F.lit(3_600_000_000), 2).alias("gap_hours"),
                    (F.ceil(gap / F.lit(i_us)) - 1).cast("long").alias("missing_readings")))


def latest_energy(stored: DataFrame) -> DataFrame:
    """Per meter, the register of its newest reading, kept even when it is null."""
    return stored.groupBy("meter_id").agg(F.max_by("energy", "timestamp").alias("energy"))


def resume_energy(readings: DataFrame, seeds: DataFrame, resume_at, baseline: float = 0.0,
                  block="1 day") -> DataFrame:
    """Continue each meter's register over readings at or after ``resume_at``.

    A meter with a non-null seed starts from it and its first new row counts
    from ``resume_at``, so downtime adds nothing; other meters start at
    ``baseline`` and their first row adds 0.
    """
    new_rows = since(readings, to_instant(resume_at)).select("meter_id", "timestamp", "power")
    reg = _register(in_runs(new_rows, block), "timestamp", baseline,
                    origins=seeds.select("meter_id", F.col("energy").alias("seed")), origin_ts=resume_at)
    return reg.select("meter_id", "timestamp", round_ratio(F.col("_energy_num"), F.lit(CW_US_PER_KWH), 4)
                      .alias("energy"))


def register_in_arrival_order(rows: DataFrame, seeds: DataFrame, resume_at, baseline: float = 0.0,
                              run_rows: int = 1_000_000) -> DataFrame:
    """The register per meter in ``seq`` (arrival) order, as the live feed computes it.

    A row adds ``power / 1000 * hours`` since the previous row of its meter in
    arrival order, a negative gap counting 0.  This is the batch form of the
    streaming register and gives the same values.
    """
    rows = (rows.where(F.col("meter_id").isNotNull() & F.col("seq").isNotNull())
            .select("seq", "meter_id", "timestamp", "power", F.floor(F.col("seq") / run_rows).alias("run")))
    reg = _register(rows, "seq", baseline,
                    origins=seeds.select("meter_id", F.col("energy").alias("seed")), origin_ts=resume_at)
    return reg.select("seq", "meter_id", "timestamp",
                      round_ratio(F.col("_energy_num"), F.lit(CW_US_PER_KWH), 4).alias("energy"))


def daily_consumption(integrated: DataFrame) -> DataFrame:
    """Consumption per meter and UTC day from register deltas (a gap over midnight counts on the later day)."""
    return (integrated.groupBy("meter_id", F.to_date("timestamp").alias("day"))
            .agg(F.sum("energy_delta").alias("consumption_kwh"), F.count(F.lit(1)).alias("readings")))


def derive_current(readings: DataFrame) -> DataFrame:
    """``current = power / voltage`` from their printed 2-decimal values, rounded half away to 2 decimals.

    Null when either is null or the voltage is 0.
    """
    return readings.select("meter_id", "timestamp",
                           measure_ratio("power", "voltage", 2).alias("current"))


def band_of(hour: F.Column) -> F.Column:
    expr = None
    for lo, hi, label in LOAD_BANDS:
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def load_band(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Label each reading with its daily load band by local hour."""
    return readings.select("meter_id", "timestamp", "power",
                           band_of(local_hour("timestamp", tz)).alias("band"))


def load_band_pivot(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per meter, mean power in each load band as one wide row (null where a band has no power).

    The band list is fixed, so the plan is a single partial-plus-final
    aggregation with no pass to discover labels.
    """
    labels = [label for _, _, label in LOAD_BANDS]
    return pivot_by_label(load_band(readings, tz), "meter_id", "band", "power", labels, prefix="avg_")


def meter_load_change(readings: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per meter, percent change of mean power from the previous ``days`` to the last ``days``.

    ``change_pct`` is rounded half away to 2 decimals from the exact ratio of
    the two means; meters missing a side or with a zero earlier mean are left out.
    """
    end = to_instant(as_of)
    mid = end - timedelta(days=days)
    start = end - timedelta(days=2 * days)
    rows = since(readings, start).where(F.col("timestamp") < ts_lit(end))
    before = F.col("timestamp") < ts_lit(mid)
    agg = rows.groupBy("meter_id").agg(
        F.sum(F.when(before, cents("power"))).alias("sb"), F.count(F.when(before, F.col("power"))).alias("nb"),
        F.sum(F.when(~before, cents("power"))).alias("sa"), F.count(F.when(~before, F.col("power"))).alias("na"),
        F.avg(F.when(before, F.col("power"))).alias("before_w"),
        F.avg(F.when(~before, F.col("power"))).alias("after_w"),
    )
    nb, na = F.col("nb").cast(BIG), F.col("na").cast(BIG)
    num = F.lit(100).cast(BIG) * (F.col("sa") * nb - F.col("sb") * na)
    change = round_ratio(num, F.col("sb") * na, 2)
    return (agg.where((F.col("nb") > 0) & (F.col("na") > 0) & (F.col("sb") != 0))
            .select("meter_id", "before_w", "after_w", change.alias("change_pct")))


# DuckDB statements over a view ``stored_readings``.
LATEST_ENERGY_SQL = """
SELECT meter_id, arg_max_null(energy, "timestamp") AS energy FROM stored_readings GROUP BY 1 ORDER BY 1
"""

INTEGRATE_ENERGY_SQL = """
SELECT meter_id, "timestamp", num::DOUBLE / 360000000000000 AS energy_delta,
       sign(run) * ((2 * abs(run) * 10000 + 360000000000000) // 720000000000000) / 10000.0
         + {baseline} AS energy
FROM (
  SELECT *, sum(num) OVER (PARTITION BY meter_id ORDER BY "timestamp"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (
    SELECT meter_id, "timestamp",
           coalesce(round(power * 100)::HUGEINT, 0)
             * coalesce(greatest(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w), 0), 0)::HUGEINT AS num
    FROM stored_readings WINDOW w AS (PARTITION BY meter_id ORDER BY "timestamp")
  )
)
"""

DAILY_CONSUMPTION_SQL = """
SELECT meter_id, CAST("timestamp" AS DATE) AS day, sum(energy_delta) AS consumption_kwh, count(*) AS readings
FROM (""" + INTEGRATE_ENERGY_SQL + """) GROUP BY 1, 2 ORDER BY 1, 2
"""

DERIVE_CURRENT_SQL = """
SELECT meter_id, "timestamp",
       CASE WHEN round(voltage * 100) <> 0 THEN
         sign(round(power * 100)::HUGEINT) * sign(round(voltage * 100)::HUGEINT)
         * ((2 * abs(round(power * 100)::HUGEINT) * 100 + abs(round(voltage * 100)::HUGEINT))
            // (2 * abs(round(voltage * 100)::HUGEINT))) / 100.0 END AS "current"
FROM stored_readings
"""

LOAD_BAND_SQL = """
SELECT meter_id, "timestamp", power,
       CASE WHEN h < 5 THEN 'night' WHEN h < 10 THEN 'morning' WHEN h < 17 THEN 'day'
            WHEN h < 22 THEN 'evening' ELSE 'late' END AS band
FROM (SELECT *, hour("timestamp") AS h FROM stored_readings)
"""

LOAD_BAND_PIVOT_SQL = """
SELECT meter_id,
       avg(power) FILTER (WHERE band = 'night') AS avg_night,
       avg(power) FILTER (WHERE band = 'morning') AS avg_morning,
       avg(power) FILTER (WHERE band = 'day') AS avg_day,
       avg(power) FILTER (WHERE band = 'evening') AS avg_evening,
       avg(power) FILTER (WHERE band = 'late') AS avg_late
FROM (""" + LOAD_BAND_SQL + """) GROUP BY 1 ORDER BY 1
"""

METER_LOAD_CHANGE_SQL = """
SELECT meter_id, before_w, after_w,
       sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) / 100.0 AS change_pct
FROM (
  SELECT meter_id,
         avg(power) FILTER (WHERE b) AS before_w, avg(power) FILTER (WHERE NOT b) AS after_w,
         100 * (sum(c) FILTER (WHERE NOT b) * count(power) FILTER (WHERE b)
                - sum(c) FILTER (WHERE b) * count(power) FILTER (WHERE NOT b)) AS n,
         sum(c) FILTER (WHERE b) * count(power) FILTER (WHERE NOT b) AS d,
         count(power) FILTER (WHERE b) AS nb, count(power) FILTER (WHERE NOT b) AS na,
         sum(c) FILTER (WHERE b) AS sb
  FROM (SELECT *, "timestamp" < TIMESTAMP '{as_of}' - INTERVAL 7 DAY AS b, round(power * 100)::HUGEINT AS c
        FROM stored_readings
        WHERE "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 14 DAY AND "timestamp" < TIMESTAMP '{as_of}')
  GROUP BY 1
) WHERE nb > 0 AND na > 0 AND sb <> 0 ORDER BY 1
"""

RESUME_ENERGY_SQL = """
SELECT meter_id, "timestamp",
       sign(total) * ((2 * abs(total) * 10000 + 360000000000000) // 720000000000000) / 10000.0 AS energy
FROM (
  SELECT meter_id, "timestamp",
         start_num + sum(num) OVER (PARTITION BY meter_id ORDER BY {order_col}
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM (
    SELECT *,
           CASE WHEN seed IS NOT NULL THEN round(seed * 10000)::HUGEINT * 36000000000
                ELSE round({baseline} * 10000)::HUGEINT * 36000000000 END AS start_num,
           coalesce(round(power * 100)::HUGEINT, 0)
             * coalesce(greatest(epoch_us("timestamp")
                                 - epoch_us(coalesce(prev, CASE WHEN seed IS NOT NULL
                                                                THEN TIMESTAMP '{resume_at}' END)), 0), 0)::HUGEINT
             AS num
    FROM (
      SELECT r.*, s.energy AS seed,
             lag("timestamp") OVER (PARTITION BY r.meter_id ORDER BY {order_col}) AS prev
      FROM new_rows r LEFT JOIN seeds s ON r.meter_id = s.meter_id
    )
  )
)
"""

METER_GAPS_SQL = """
SELECT meter_id, prev AS gap_start, "timestamp" AS gap_end,
       ((2 * (epoch_us("timestamp") - epoch_us(prev)) * 100 + 3600000000) // 7200000000) / 100.0 AS gap_hours,
       CAST(ceil((epoch_us("timestamp") - epoch_us(prev)) / 300000000.0) - 1 AS BIGINT) AS missing_readings
FROM (SELECT meter_id, "timestamp", lag("timestamp") OVER (PARTITION BY meter_id ORDER BY "timestamp") AS prev
      FROM stored_readings)
WHERE prev IS NOT NULL AND epoch_us("timestamp") - epoch_us(prev) > 3600000000
ORDER BY meter_id, gap_start
"""
