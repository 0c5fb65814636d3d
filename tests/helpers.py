"""Small builders for hand-made test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from meterflow.schema import MESSAGES, READINGS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def readings_df(spark, rows):
    """rows: (meter_id, 'YYYY-MM-DD HH:MM[:SS]', power, voltage, current, frequency, energy)."""
    typed = [(m, utc(t) if isinstance(t, str) else t, *rest) for m, t, *rest in rows]
    return spark.createDataFrame(typed, READINGS)


def body(meter_id="10000000000", timestamp="2024-01-10T10:00:00+00:00", **measures) -> bytes:
    doc = {"meter_id": meter_id, "timestamp": timestamp, "power": 600.0, "voltage": 230.0,
           "current": 2.61, "frequency": 50.0, "energy": 1008.25}
    doc.update(measures)
    return json.dumps(doc).encode()


def messages_df(spark, rows):
    """rows: (seq, topic, payload bytes, 'received_at')."""
    typed = [(s, t, bytearray(p) if p is not None else None, utc(r)) for s, t, p, r in rows]
    return spark.createDataFrame(typed, MESSAGES)


def naive(text: str) -> datetime:
    """A UTC wall-clock time as collected from a UTC session (timezone-naive)."""
    return datetime.fromisoformat(text)
