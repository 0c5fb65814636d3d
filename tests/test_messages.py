"""Broker message decoding, quarantine reasons, topic scope and export round trip."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from meterflow.sources import messages as msg
from helpers import body, messages_df, naive, readings_df

T = "energy/meters/10000000000"
RECEIVED = "2024-01-10 10:00:01"


def _decoded(spark, rows):
    return {r["seq"]: r for r in msg.decode_messages(messages_df(spark, rows)).collect()}


def _reasons(spark, rows):
    return {r["seq"]: r["reason"] for r in msg.reject_messages(messages_df(spark, rows)).collect()}


def test_bad_messages_get_one_reason_each_and_good_ones_pass(spark):
    no_power = json.loads(body())
    del no_power["power"]
    no_ts = json.loads(body())
    del no_ts["timestamp"]
    # Every body below, good or deliberately broken, is made up for the test.
    rows = [
        (1, T, b"\xff\xfe{not utf8", RECEIVED),
        (2, T, b'{"meter_id": "1", "timestamp": "2024-01-10T10:00:00+00:00", "power": 1', RECEIVED),
        (3, T, b"[" + body() + b"]", RECEIVED),
        (4, T, b"", RECEIVED),
        (5, T, body(power="x"), RECEIVED),
        (6, T, json.dumps(no_power).encode(), RECEIVED),
        (7, T, body(power=None), RECEIVED),
        (8, T, body(meter_id=None), RECEIVED),
        (9, T, body(timestamp=None), RECEIVED),
        (10, T, json.dumps(no_ts).encode(), RECEIVED),
        (11, T, body(fw="2.4.0", diag="x" * 2048), RECEIVED),
        (12, T, body(meter_id=12345), RECEIVED),
        (13, T, body(timestamp="2024-01-10 10:00:00"), RECEIVED),
        (14, T, body(power=True), RECEIVED),
        (15, T, body(timestamp="2024-01-10T12:00:00+02:00"), RECEIVED),
        (16, T, body(timestamp="2024-01-10T10:00:00.123456Z"), RECEIVED),
    ]
    reasons = _reasons(spark, rows)
    assert reasons == {1: "bad_encoding", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_type",
                       6: "missing_key", 8: "null_key", 9: "null_key", 10: "missing_key", 12: "bad_type",
                       13: "bad_type", 14: "bad_type"}
    decoded = _decoded(spark, rows)
    assert set(decoded) == {7, 11, 15, 16}
    assert decoded[7]["power"] is None and decoded[7]["voltage"] == 230.0
    assert decoded[15]["timestamp"] == naive("2024-01-10 10:00:00")
    assert decoded[16]["timestamp"] == naive("2024-01-10 10:00:00.123456")


def test_topic_scope(spark):
    rows = [(1, "energy/meters", body(), RECEIVED), (2, "energy/metersX/1", body(), RECEIVED),
            (3, "energy/meter/1", body(), RECEIVED), (4, "Energy/meters/1", body(), RECEIVED),
            (5, "energy/status/1", b'{"meter_id": "1", "status": "ok"}', RECEIVED)]
    assert set(_decoded(spark, rows)) == {1}
    assert _reasons(spark, rows) == {}
    quality = {(r["outcome"], r["messages"]) for r in msg.message_quality_report(messages_df(spark, rows)).collect()}
    assert quality == {("accepted", 1), ("off_topic", 4)}


def test_decode_and_reject_split_the_feed(spark, sf001):
    feed = spark.read.schema(msg_schema()).parquet(f"{sf001}/meter_messages.parquet")
    in_scope = msg.topic_filter(feed).select("seq")
    ok = msg.decode_messages(feed).select("seq")
    bad = msg.reject_messages(feed).select("seq")
    assert ok.join(bad, "seq").count() == 0
    assert ok.unionByName(bad).exceptAll(in_scope).count() == 0
    assert in_scope.exceptAll(ok.unionByName(bad)).count() == 0


def msg_schema():
    from meterflow.schema import MESSAGES
    return MESSAGES


def test_encode_then_decode_is_identity(spark):
    rows = readings_df(spark, [
        ("10000000000", "2024-01-10 10:00:00.000001", 600.12, 230.0, 2.61, 50.0, 1008.2512),
        ("20000000001", "1999-12-31 23:59:59", None, None, None, None, None),
        ("30000000002", "2024-01-10 10:00:00", -0.01, 1e-3, 123456789.25, 49.95, 0.0),
    ])
    encoded = msg.encode_messages(rows)
    for r in encoded.collect():
        doc = json.loads(r["value"])
        assert set(doc) == {"meter_id", "timestamp", "power", "voltage", "current", "frequency", "energy"}
        assert r["topic"] == "energy/meters/" + doc["meter_id"]
    feed = encoded.selectExpr("monotonically_increasing_id() AS seq", "topic", "cast(value AS binary) AS payload",
                              "current_timestamp() AS received_at")
    back = msg.decode_messages(feed).drop("seq")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_a_body_is_exactly_one_json_object(spark):
    # Deliberately broken bodies, made up for the test.
    good = body() if isinstance(body(), bytes) else body().encode()
    rows = [(i, T, b, RECEIVED) for i, b in enumerate(
        [good + b" xyz", good + good, good + b"}", good + b"]", good + b", 1", b"[" + good + b"]", b"", good + b", null"])]
    assert _reasons(spark, rows) == {i: "bad_json" for i in range(len(rows))}
    assert len(_decoded(spark, [(1, T, b" " + good + b"\n", RECEIVED)])) == 1


def test_iso_timestamps_with_any_offset_form(spark):
    forms = ["2024-01-10T10:00Z", "2024-01-10T12:00:00+02", "2024-01-10T12:00:00+0200", "2024-01-10T10:00:00.000000123Z"]
    rows = [(i, T, json.dumps(json.loads(body()) | {"timestamp": t}).encode(), RECEIVED) for i, t in enumerate(forms)]
    rows.append((9, T, json.dumps(json.loads(body()) | {"timestamp": "2024-01-10T10:00:00"}).encode(), RECEIVED))
    assert {r["timestamp"].isoformat()[:16] for r in _decoded(spark, rows).values()} == {naive("2024-01-10 10:00:00").isoformat()[:16]}
    assert _reasons(spark, rows) == {9: "bad_type"}


def test_a_body_may_repeat_a_key(spark):
    # Made-up bodies: an extra key twice, and a measure twice.
    extra = body()[:-1] + b', "fw": "1", "fw": "2"}'
    power = body(timestamp="2024-01-10T10:05:00+00:00")[:-1] + b', "power": 7.5}'
    msgs = messages_df(spark, [(1, "energy/meters/1", extra, "2024-01-10 10:00"), (2, "energy/meters/1", power, "2024-01-10 10:05")])
    assert [r.power for r in msg.decode_messages(msgs).orderBy("seq").collect()] == [600.0, 7.5]
    assert msg.reject_messages(msgs).count() == 0


def test_simple_and_other_bodies_are_judged_alike(spark):
    # Bodies made up for the test.
    rest = '"timestamp": "2025-02-04T11:43:31+00:00", "power": 1.5, "voltage": 2.5, "current": 3, "frequency": 50, "energy": 1'
    bodies = {
        '{"meter_id": "a", %s}': "accepted", '{"meter_id": "a}", %s}': "accepted", '{"meter_id": "a", "fw": 1, %s}': "accepted",
        '{"meter_id": 5, %s}': "bad_type", '{"meter_id": 5, "fw": 1, %s}': "bad_type", '{"meter_id": "a", "meter_id": 5, %s}': "bad_type",
        '{"meter_id": "a", %s} {}': "bad_json", '7 {"meter_id": "a", %s}': "bad_json", "{'meter_id': 'a', %s}": "bad_json", '{"id": "a", %s}': "missing_key",
    }
    rows = [(i, "energy/meters/a", (body % rest).encode(), None) for i, body in enumerate(bodies)]
    found = msg.classify_messages(spark.createDataFrame(rows, "seq long, topic string, payload binary, received_at timestamp"))
    assert [r.outcome for r in found.orderBy("seq").collect()] == list(bodies.values())


def test_ordinary_bodies_decode_like_any_other_spelling(spark):
    # Made up for the test: instants and numbers at the edge of what the quick pattern takes.
    instants = ["2025-02-01T00:00:00+00:00", "2025-02-01T02:30:00.5+02:30", "2025-02-01T00:00:00.123456Z", "2025-02-01T00:00:00-00:00",
                "2025-02-30T00:00:00+00:00", "2025-02-01T24:00:00Z", "2025-02-01T00:00:60Z", "2025-02-01T00:00:00+19:00",
                "2025-02-01T00:00:00+02:75", "2025-13-01T00:00:00Z", "0000-01-01T00:00:00Z", "2025-02-01T00:00:00+18:00"]
    numbers = ["0", "-1.5", "0.1", "999999999999999.99", "12345.678901234567890123", "7", "-20"]
    body = '{{"meter_id": "{}", "timestamp": "{}", "power": {}, "voltage": 1, "current": 2.50, "frequency": 50, "energy": 0.0}}'
    bodies = [body.format("7 [a]", t, "1.5") for t in instants] + [body.format("", instants[0], n) for n in numbers]
    rows = [(i, "energy/meters/7", bytearray((b + end).encode())) for i, b in enumerate(bodies) for end in ("", " ")]
    decoded = msg.classify_messages(spark.createDataFrame(rows, "seq long, topic string, payload binary"))
    decoded = decoded.withColumn("timestamp", F.unix_micros("timestamp"))
    plain = decoded.where(F.expr("cast(payload as string)").rlike(msg.PLAIN_BODY)).drop("payload")
    assert plain.count() == len(bodies)
    other = decoded.where("endswith(cast(payload as string), ' ')").drop("payload")
    assert sorted(map(str, plain.collect())) == sorted(map(str, other.collect()))


def test_exported_readings_are_ordinary_bodies(spark):
    row = spark.sql("SELECT '7' meter_id, timestamp'2025-02-01 00:00:00.25' timestamp, 1.5D power, 230D voltage, -2D current, 50D frequency, 9D energy")
    assert msg.encode_messages(row).where(F.col("value").rlike(msg.PLAIN_BODY)).count() == 1
