"""Fixed schemas of the tables meterflow reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = ("power", "voltage", "current", "frequency", "energy")
READING_COLUMNS = ("meter_id", "timestamp") + MEASURES
KEY = ("meter_id", "timestamp")

# One measurement of one meter at one instant.  Measures are 8-byte floats.
READINGS = T.StructType(
    [T.StructField("meter_id", T.StringType(), True),
     T.StructField("timestamp", T.TimestampType(), True)]
    + [T.StructField(m, T.DoubleType(), True) for m in MEASURES]
)

# A stored readings table: the readings plus the partition column ``chunk``,
# the epoch second at which the row's time range starts.
STORED_READINGS = T.StructType(list(READINGS.fields) + [T.StructField("chunk", T.LongType(), True)])

# Broker feed as received.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("payload", T.BinaryType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

# Decoded reading with its arrival sequence number.
DECODED = T.StructType([T.StructField("seq", T.LongType(), True)] + list(READINGS.fields))

# Quarantined message with the reason it was refused.
REJECTED = T.StructType(list(MESSAGES.fields) + [T.StructField("reason", T.StringType(), True)])

# All rollups share one schema.
ROLLUP = T.StructType([
    T.StructField("meter_id", T.StringType(), True),
    T.StructField("bucket", T.TimestampType(), True),
    T.StructField("avg_power", T.DoubleType(), True),
    T.StructField("max_power", T.DoubleType(), True),
    T.StructField("total_energy", T.DoubleType(), True),
])
STORED_ROLLUP = T.StructType(list(ROLLUP.fields) + [T.StructField("chunk", T.LongType(), True)])
