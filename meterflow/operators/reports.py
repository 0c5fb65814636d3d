"""Reports over recorded benchmark runs and table-size captures, and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.numeric import BIG, round_half_away, round_ratio
from meterflow.functions.ordering import small_sorted

LAYOUTS = ("3h", "1d", "1w")
MIB = 1_048_576


def query_number(label) -> F.Column:
    """The integer after the word 'query' at the start of a label, ignoring case and blanks."""
    col = F.col(label) if isinstance(label, str) else label
    digits = F.regexp_extract(F.lower(F.trim(col)), r"^query\s*(\d+)", 1)
    return F.when(digits != "", digits.cast("int"))


def timing_change_report(timings: DataFrame) -> DataFrame:
    """Percent change of mean run time after compression, per query and layout.

    Null times are skipped; pairs missing a side or with a zero earlier mean
    are left out.  ``change_pct`` is rounded half away to 2 decimals.
    """
    t = timings.select(query_number("query_name").alias("query_no"), "layout", "compressed", "execution_time_ms")
    agg = (t.where(F.col("query_no").isNotNull())
           .groupBy("query_no", "layout")
           .agg(F.avg(F.when(~F.col("compressed"), F.col("execution_time_ms"))).alias("before_ms"),
                F.avg(F.when(F.col("compressed"), F.col("execution_time_ms"))).alias("after_ms")))
    change = F.try_divide(F.col("after_ms") - F.col("before_ms"), F.col("before_ms")) * 100
    return (agg.where(F.col("before_ms").isNotNull() & F.col("after_ms").isNotNull() & (F.col("before_ms") != 0))
            .select("query_no", "layout", "before_ms", "after_ms", round_half_away(change, 2, 9).alias("change_pct"))
            .transform(lambda df: small_sorted(df, "query_no", "layout")))


def timing_pivot(timings: DataFrame, compressed: bool = False) -> DataFrame:
    """Mean run time per query with one column per partition width (ms_3h, ms_1d, ms_1w)."""
    t = (timings.where((F.col("compressed") == F.lit(compressed)) & F.col("execution_time_ms").isNotNull())
         .select(query_number("query_name").alias("query_no"), "layout", "execution_time_ms")
         .where(F.col("query_no").isNotNull()))
    return small_sorted(pivot_by_label(t, "query_no", "layout", "execution_time_ms", LAYOUTS, prefix="ms_"),
                        "query_no")


def storage_efficiency(snapshots: DataFrame) -> DataFrame:
    """Per table: latest size before and after compression, ratio and space saved.

    The latest capture of each phase is picked by ``taken_at``, ties to the
    larger ``snapshot_id``.  Tables missing a side or with 0 bytes are left out.
    """
    latest = (snapshots.groupBy("hypertable_name")
              .agg(F.max_by("total_bytes", F.when(F.col("phase") == "before",
                                                  F.struct("taken_at", "snapshot_id"))).alias("b"),
                   F.max_by("total_bytes", F.when(F.col("phase") == "after",
                                                  F.struct("taken_at", "snapshot_id"))).alias("a")))
    b, a = F.col("b").cast(BIG), F.col("a").cast(BIG)
    return (latest.where((F.col("b") > 0) & (F.col("a") > 0))
            .select(F.col("hypertable_name").alias("hypertable"),
                    round_ratio(b, F.lit(MIB), 0).alias("uncompressed_mb"),
                    round_ratio(a, F.lit(MIB), 0).alias("compressed_mb"),
                    round_ratio(b, a, 2).alias("compression_ratio"),
                    round_ratio(F.lit(100).cast(BIG) * (b - a), b, 1).alias("space_saved_pct"))
            .transform(lambda df: small_sorted(df, "hypertable")))


def before_after_change(before: DataFrame, after: DataFrame, keys, value: str) -> DataFrame:
    """Pair two keyed results and give ``(after - before) / before * 100`` to 2 decimals; unmatched keys drop."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    j = before.select(*keys, F.col(value).alias("before")).join(
        after.select(*keys, F.col(value).alias("after")), keys, "inner")
    change = F.try_divide(F.col("after") - F.col("before"), F.col("before")) * 100
    return j.select(*keys, "before", "after", round_half_away(change, 2, 9).alias("change_pct"))


def storage_efficiency_from_sizes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two size reports (``table_name, total_bytes``) taken before and after compaction.

    Tables missing from either side, or with 0 bytes on either side, are left out.
    """
    b = before.select(F.col("table_name").alias("hypertable"), F.col("total_bytes").cast(BIG).alias("b"))
    a = after.select(F.col("table_name").alias("hypertable"), F.col("total_bytes").cast(BIG).alias("a"))
    j = b.join(a, "hypertable", "inner").where((F.col("b") > 0) & (F.col("a") > 0))
    return j.select("hypertable",
                    round_ratio(F.col("b"), F.lit(MIB), 0).alias("uncompressed_mb"),
                    round_ratio(F.col("a"), F.lit(MIB), 0).alias("compressed_mb"),
                    round_ratio(F.col("b"), F.col("a"), 2).alias("compression_ratio"),
                    round_ratio(F.lit(100).cast(BIG) * (F.col("b") - F.col("a")), F.col("b"), 1)
                    .alias("space_saved_pct")).transform(lambda df: small_sorted(df, "hypertable"))


def pivot_by_label(df: DataFrame, key, label: str, value: str, labels, agg: str = "avg",
                   prefix: str = "") -> DataFrame:
    """Long to wide: one row per key, one column per label in ``labels``, missing cells null.

    The label list is given, so the plan is one grouped aggregation with no
    pass to discover labels.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fn = getattr(F, agg)
    cols = [fn(F.when(F.col(label) == F.lit(lab), F.col(value))).alias(f"{prefix}{lab}") for lab in labels]
    return df.groupBy(*keys).agg(*cols)


# How a null is written, so that an empty text stays apart from it.
CSV_NULL = "\\N"


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as a CSV folder with one header row.

    Text keeps its commas, quotes, newlines and surrounding blanks; a null is written as ``\\N``.
    """
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", CSV_NULL).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def import_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` back with the given schema."""
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path))


# DuckDB statements over the recorded tables.
QUERY_NO_SQL = r"TRY_CAST(NULLIF(regexp_extract(lower(trim(query_name)), '^query\s*(\d+)', 1), '') AS INTEGER)"

TIMING_CHANGE_REPORT_SQL = """
SELECT query_no, layout, before_ms, after_ms, round((after_ms - before_ms) / before_ms * 100, 2) AS change_pct
FROM (
  SELECT """ + QUERY_NO_SQL + """ AS query_no, layout,
         avg(execution_time_ms) FILTER (WHERE NOT compressed) AS before_ms,
         avg(execution_time_ms) FILTER (WHERE compressed) AS after_ms
  FROM query_timings GROUP BY 1, 2
) WHERE query_no IS NOT NULL AND before_ms IS NOT NULL AND after_ms IS NOT NULL AND before_ms <> 0
ORDER BY 1, 2
"""

TIMING_PIVOT_SQL = """
SELECT """ + QUERY_NO_SQL + """ AS query_no,
       avg(execution_time_ms) FILTER (WHERE layout = '3h') AS ms_3h,
       avg(execution_time_ms) FILTER (WHERE layout = '1d') AS ms_1d,
       avg(execution_time_ms) FILTER (WHERE layout = '1w') AS ms_1w
FROM query_timings WHERE compressed = {compressed} AND execution_time_ms IS NOT NULL
GROUP BY 1 HAVING query_no IS NOT NULL ORDER BY 1
"""

STORAGE_EFFICIENCY_SQL = """
SELECT hypertable_name AS hypertable,
       ((2 * b + 1048576) // 2097152)::DOUBLE AS uncompressed_mb,
       ((2 * a + 1048576) // 2097152)::DOUBLE AS compressed_mb,
       ((2 * b * 100 + a) // (2 * a)) / 100.0 AS compression_ratio,
       sign(b - a) * ((2 * abs(b - a) * 1000 + b) // (2 * b)) / 10.0 AS space_saved_pct
FROM (
  SELECT hypertable_name,
         arg_max(total_bytes, (taken_at, snapshot_id)) FILTER (WHERE phase = 'before')::HUGEINT AS b,
         arg_max(total_bytes, (taken_at, snapshot_id)) FILTER (WHERE phase = 'after')::HUGEINT AS a
  FROM size_snapshots GROUP BY 1
) WHERE b > 0 AND a > 0 ORDER BY 1
"""
