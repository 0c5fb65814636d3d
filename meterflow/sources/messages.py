"""Broker messages: topic scope, decoding, quarantine, export and feed quality.

A broker delivers ``(seq, topic, payload, received_at)`` rows.  Every message
under the meter topic tree is either decoded into one typed reading or set
aside with exactly one reason; nothing is lost and nothing is counted twice.
Classification is a single projection of built-in expressions (UTF-8 check,
``try_parse_json`` into a VARIANT, per-field type checks), so it runs inside
whole-stage code generation and scales with the feed, with no Python on the
executors and no shuffle.  Most bodies hold just the keys of a reading with plain
values, which one pattern tells; these are read as a typed record, and only the others
are parsed into a VARIANT and looked at key by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.ordering import small_sorted
from meterflow.schema import MEASURES, READING_COLUMNS

METER_TOPIC = "energy/meters"

# Reasons a message under the meter topic tree is refused, in the order they are checked.
REJECT_REASONS = ("bad_encoding", "bad_json", "missing_key", "null_key", "bad_type")

# ISO-8601 date-time with an explicit UTC offset or Z; seconds and their fraction are optional.
# The first form takes offsets such as +02:00, the second +02 and +0200.
TIMESTAMP_FORMATS = ["yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX", "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]X"]

# The parser ignores what follows the first value, so a body is parsed as the
# first element of an array that this text must end.
END_OF_BODY = "end of body 7c1f0e"

# Variant types that count as a JSON number (plus any DECIMAL(p,s)).
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

READING_RECORD = ", ".join(f"{k} {'double' if k in MEASURES else 'string'}" for k in READING_COLUMNS)

# The usual body: all keys in order, with an instant to the microsecond and numbers below 1e15.
# Negative zero is left out, as an integer -0 has no sign.
_INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})"
_NUMBER = r"(?:-?[1-9][0-9]{0,14}|0)(?:\.[0-9]++)?"
PLAIN_BODY = (r'\A\{"meter_id": ?"[ !#-\[\]-~]*+", ?"timestamp": ?"' + _INSTANT + '"'
              + "".join(f', ?"{m}": ?{_NUMBER}' for m in MEASURES) + r"\}\z")


def in_topic_tree(topic: Column, parent: str = METER_TOPIC) -> Column:
    """True when ``topic`` is ``parent`` itself or lies below it (case-sensitive)."""
    return (topic == F.lit(parent)) | topic.startswith(parent + "/")


def topic_filter(msgs: DataFrame, parent: str = METER_TOPIC) -> DataFrame:
    """Keep the messages under one topic subtree, as a broker subscription ``parent/#`` does."""
    return msgs.where(in_topic_tree(F.col("topic"), parent))


def spread_messages(msgs: DataFrame) -> DataFrame:
    """Deal messages out evenly over all tasks, for a part of the feed that is about to be decoded.

    A feed is stored in order of arrival, so a week or a slice of it lies in a few
    files, and as few tasks would do all the decoding.
    """
    return msgs.repartition("seq")


def _stage(df: DataFrame, *cols: Column) -> DataFrame:
    """Add ``cols`` computed once per row.

    The columns pass through a one-element ``inline`` generator, which the
    optimizer does not push filters through, so an expensive expression (JSON
    parsing, type checks) is evaluated once even when later filters and
    projections refer to its result several times.  They are computed in the
    projection before it, as Spark compiles projections but not generators.
    """
    return df.select("*", F.struct(*cols).alias("_staged")).select(*df.columns, F.inline(F.array("_staged")))


def classify_messages(msgs: DataFrame, parent: str = METER_TOPIC) -> DataFrame:
    """Add ``outcome`` and the decoded reading columns to every message.

    ``outcome`` is ``off_topic`` outside the topic tree, ``accepted`` for a
    message that yields a reading, else the first refusal reason that applies.
    The decoded columns are meaningful only for accepted messages.
    """
    text = F.expr("cast(payload as string)")
    plain = F.coalesce(text.rlike(PLAIN_BODY), F.lit(False))
    staged = _stage(msgs, plain.alias("_plain"), F.when(plain, F.from_json(text, READING_RECORD)).alias("_record"))
    utf8 = F.when(~F.col("_plain"), F.expr("is_valid_utf8(cast(payload as string))"))
    body = f"""try_parse_json(concat('[', cast(payload as string), ',"{END_OF_BODY}"]'))"""
    whole = (F.expr(f"try_variant_get({body}, '$[1]', 'string')") == END_OF_BODY) & F.expr(f"variant_get({body}, '$[2]') is null")
    staged = _stage(staged, utf8.alias("_utf8"), F.when(utf8, F.when(whole, F.expr(f"variant_get({body}, '$[0]')"))).alias("_doc"))
    staged = _stage(
        staged,
        F.when(F.col("_plain"), F.col("_record")).otherwise(F.expr(f"try_variant_get(_doc, '$', 'struct<{READING_RECORD}>')")).alias("_reading"),
        F.when(~F.col("_plain"), F.schema_of_variant("_doc").startswith("OBJECT")).alias("_is_object"),
        F.when(~F.col("_plain"), F.array(*[F.schema_of_variant(F.expr(f"variant_get(_doc, '$.{k}')")) for k in READING_COLUMNS])).alias("_types"))
    instant = F.when(F.col("_plain"), F.col("_reading.timestamp").try_cast("timestamp")).otherwise(
        F.coalesce(*[F.try_to_timestamp("_reading.timestamp", F.lit(form)) for form in TIMESTAMP_FORMATS]))
    staged = _stage(staged, instant.alias("_ts"))
    t = {k: F.col("_types")[i] for i, k in enumerate(READING_COLUMNS)}
    missing = None
    for k in READING_COLUMNS:
        cond = t[k].isNull()
        missing = cond if missing is None else (missing | cond)
    null_key = (t["meter_id"] == "VOID") | (t["timestamp"] == "VOID")
    bad_measure = None
    for m in MEASURES:
        cond = ~(t[m].isin("VOID", *_NUMBER_TYPES) | t[m].startswith("DECIMAL"))
        bad_measure = cond if bad_measure is None else (bad_measure | cond)
    bad_type = (t["meter_id"] != "STRING") | (t["timestamp"] != "STRING") | F.col("_ts").isNull() | bad_measure
    outcome = (
        F.when(~in_topic_tree(F.col("topic"), parent), F.lit("off_topic"))
        .when(F.col("_plain"), F.when(F.col("_ts").isNull(), F.lit("bad_type")).otherwise(F.lit("accepted")))
        .when(~F.col("_utf8") | F.col("_utf8").isNull(), F.lit("bad_encoding"))
        .when(F.col("_doc").isNull() | ~F.col("_is_object"), F.lit("bad_json"))
        .when(missing, F.lit("missing_key"))
        .when(null_key, F.lit("null_key"))
        .when(bad_type, F.lit("bad_type"))
        .otherwise(F.lit("accepted"))
    )
    staged = staged.withColumn("outcome", outcome)
    decoded = [F.col("_reading.meter_id"), F.col("_ts").alias("timestamp"), *[F.col(f"_reading.{m}") for m in MEASURES]]
    return staged.select(*msgs.columns, "outcome", *decoded)


def decode_messages(msgs: DataFrame, parent: str = METER_TOPIC) -> DataFrame:
    """Typed readings, one per accepted message; redeliveries are kept (keyed by ``seq``).

    A timestamp written with ``+02:00`` and one written with ``+00:00`` for the same
    instant decode to the same TIMESTAMP; ``meter_id`` is the text as given.
    """
    c = classify_messages(msgs.where(in_topic_tree(F.col("topic"), parent)), parent)
    return c.where(F.col("outcome") == "accepted").select("seq", *READING_COLUMNS)


def first_arrivals(msgs: DataFrame, parent: str = METER_TOPIC) -> DataFrame:
    """Per meter and instant, when the first accepted message arrived; redeliveries and replays don't count."""
    c = classify_messages(msgs.where(in_topic_tree(F.col("topic"), parent)), parent)
    return (c.where(F.col("outcome") == "accepted").groupBy("meter_id", "timestamp")
            .agg(F.min_by("received_at", "seq").alias("received_at")))


def reject_messages(msgs: DataFrame, parent: str = METER_TOPIC) -> DataFrame:
    """Messages under the topic tree that cannot become readings, each with one reason."""
    c = classify_messages(msgs.where(in_topic_tree(F.col("topic"), parent)), parent)
    return (c.where(F.col("outcome") != "accepted")
            .select("seq", "topic", "payload", "received_at", F.col("outcome").alias("reason")))


def message_quality_report(msgs: DataFrame, parent: str = METER_TOPIC) -> DataFrame:
    """Daily message counts and payload bytes by outcome (UTC day of arrival).

    Every delivery counts.  Per day the counts add up to the day's messages;
    ``accepted`` summed over days equals the rows of :func:`decode_messages`.
    """
    c = classify_messages(msgs, parent)
    return (c.groupBy(F.to_date(F.col("received_at")).alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("long").alias("payload_bytes"))
            .transform(lambda df: small_sorted(df, "day", "outcome")))


def encode_messages(readings: DataFrame, parent: str = METER_TOPIC) -> DataFrame:
    """Readings as broker messages: topic ``parent/<meter_id>`` and a JSON body.

    The body keeps every key, writes null measures as ``null`` and the timestamp
    as ISO-8601 with an explicit offset (microseconds when the instant has
    them), so decoding it gives back the same instant and the same doubles.
    """
    whole_second = F.pmod(F.unix_micros("timestamp"), F.lit(1_000_000)) == 0
    ts_text = F.when(whole_second, F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ssXXX")).otherwise(
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    body = F.to_json(
        F.struct(F.col("meter_id"), ts_text.alias("timestamp"), *[F.col(m) for m in MEASURES]),
        {"ignoreNullFields": "false"},
    )
    return readings.select(F.concat(F.lit(parent + "/"), F.col("meter_id")).alias("topic"),
                           body.alias("value"))


# DuckDB statement of the same classification, over a table ``meter_messages``;
# used by the tests to check the Spark plan against an independent engine.
MESSAGE_OUTCOMES_SQL = r"""
SELECT seq, topic, payload, received_at, outcome,
       CASE WHEN outcome = 'accepted' THEN json_extract_string(s, '$.meter_id') END AS meter_id,
       CASE WHEN outcome = 'accepted' THEN timezone('UTC', ts) END AS "timestamp",
       CASE WHEN outcome = 'accepted' THEN json_extract_string(s, '$.power')::DOUBLE END AS power,
       CASE WHEN outcome = 'accepted' THEN json_extract_string(s, '$.voltage')::DOUBLE END AS voltage,
       CASE WHEN outcome = 'accepted' THEN json_extract_string(s, '$.current')::DOUBLE END AS "current",
       CASE WHEN outcome = 'accepted' THEN json_extract_string(s, '$.frequency')::DOUBLE END AS frequency,
       CASE WHEN outcome = 'accepted' THEN json_extract_string(s, '$.energy')::DOUBLE END AS energy
FROM (
  SELECT *,
    CASE
      WHEN NOT (topic = 'energy/meters' OR starts_with(topic, 'energy/meters/')) THEN 'off_topic'
      WHEN s IS NULL THEN 'bad_encoding'
      WHEN NOT coalesce(json_valid(s), false) THEN 'bad_json'
      WHEN json_type(s) <> 'OBJECT' THEN 'bad_json'
      WHEN json_type(s, '$.meter_id') IS NULL OR json_type(s, '$.timestamp') IS NULL
        OR json_type(s, '$.power') IS NULL OR json_type(s, '$.voltage') IS NULL
        OR json_type(s, '$.current') IS NULL OR json_type(s, '$.frequency') IS NULL
        OR json_type(s, '$.energy') IS NULL THEN 'missing_key'
      WHEN json_type(s, '$.meter_id') = 'NULL' OR json_type(s, '$.timestamp') = 'NULL' THEN 'null_key'
      WHEN json_type(s, '$.meter_id') <> 'VARCHAR' OR json_type(s, '$.timestamp') <> 'VARCHAR'
        OR ts IS NULL
        OR json_type(s, '$.power') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR json_type(s, '$.voltage') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR json_type(s, '$.current') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR json_type(s, '$.frequency') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR json_type(s, '$.energy') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN 'bad_type'
      ELSE 'accepted'
    END AS outcome
  FROM (
    SELECT *,
      CASE WHEN coalesce(json_valid(s), false) AND json_type(s) = 'OBJECT'
                AND json_type(s, '$.timestamp') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(s, '$.timestamp'),
                      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
           THEN TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ) END AS ts
    FROM (SELECT *, TRY(decode(payload)) AS s FROM meter_messages)
  )
)
"""

DECODE_MESSAGES_SQL = f"""
SELECT seq, meter_id, "timestamp", power, voltage, "current", frequency, energy
FROM ({MESSAGE_OUTCOMES_SQL}) WHERE outcome = 'accepted'
"""

REJECT_MESSAGES_SQL = f"""
SELECT seq, topic, payload, timezone('UTC', received_at) AS received_at, outcome AS reason
FROM ({MESSAGE_OUTCOMES_SQL}) WHERE outcome NOT IN ('accepted', 'off_topic')
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, outcome,
       count(*) AS messages, coalesce(sum(octet_length(payload)), 0) AS payload_bytes
FROM ({MESSAGE_OUTCOMES_SQL})
GROUP BY ALL ORDER BY day, outcome
"""

FIRST_ARRIVALS_SQL = f"""
SELECT meter_id, "timestamp", arg_min(timezone('UTC', received_at), seq) AS received_at
FROM ({MESSAGE_OUTCOMES_SQL}) WHERE outcome = 'accepted' GROUP BY 1, 2
"""

FIRST_SEEN_SQL = f"""
SELECT seq, meter_id, "timestamp", power, voltage, "current", frequency, energy
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY seq) AS rn
      FROM ({DECODE_MESSAGES_SQL})) WHERE rn = 1
"""
