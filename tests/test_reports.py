"""CSV round trip and the distinct-meter sketch of the live figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterflow.operators.reports import export_csv, import_csv
from meterflow.streaming.kpis import hourly_kpis


def test_csv_keeps_blanks_empty_texts_and_nulls(spark, scratch):
    rows = [(1, " lead ", None), (2, "", 1.5), (3, None, 2.0), (4, 'a,"b"\nc', None), (None, "  ", 0.0)]
    df = spark.createDataFrame(rows, "id int, name string, x double")
    export_csv(df, f"{scratch}/csv")
    back = import_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_active_meters_are_within_five_percent_for_small_groups(spark):
    groups = spark.range(2000).select(F.timestamp_seconds(F.col("id") * 3600).alias("timestamp"), (10 + F.col("id") % 10).alias("n"))
    rows = groups.select("timestamp", "n", F.explode(F.sequence(F.lit(1), "n")).alias("k"), F.lit(1.0).alias("power"))
    rows = rows.withColumn("meter_id", F.concat_ws("-", F.unix_timestamp("timestamp"), "k"))
    found = hourly_kpis(rows).join(groups, F.col("hour") == groups.timestamp)
    assert found.where(F.abs(F.col("active_meters") - F.col("n")) > 0.05 * F.col("n")).count() == 0
