"""Time helpers: fixed-width buckets, partition chunks and local calendars.

All bucket arithmetic is done on epoch microseconds, so it does not depend on
the session zone and floors correctly before 1970.  Calendar bounds such as
"local midnight of as_of" depend only on scalars, so they are computed on the
driver with ``zoneinfo`` and enter the plan as literals: Catalyst can then push
them into the Parquet scan and prune partitions.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
DASHBOARD_TZ = "Africa/Kigali"

_UNITS = {
    "microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60,
    "hour": 3600, "day": 86400, "week": 604800,
}


def width_seconds(width) -> int:
    """Width as whole seconds; accepts ``timedelta``, seconds, or text such as '15 minutes'."""
    if isinstance(width, timedelta):
        return int(width.total_seconds())
    if isinstance(width, (int, float)):
        return int(width)
    text = str(width).strip().lower()
    aliases = {"3h": "3 hours", "1d": "1 day", "1w": "1 week", "15min": "15 minutes"}
    text = aliases.get(text, text)
    m = re.fullmatch(r"(\d+)\s*([a-z]+?)s?", text)
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unknown width {width!r}")
    return int(int(m.group(1)) * _UNITS[m.group(2)])


def to_instant(value) -> datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value) -> Column:
    """A TIMESTAMP literal for an instant."""
    return F.lit(to_instant(value))


def micros(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def time_bucket(c, width) -> Column:
    """Start of the fixed-width bucket holding ``c``; buckets are aligned to 1970-01-01 UTC."""
    w_us = width_seconds(width) * 1_000_000
    us = micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w_us)))


def chunk_of(c, width) -> Column:
    """Partition key: epoch second at which the width-aligned range holding ``c`` starts."""
    w_s = width_seconds(width)
    secs = F.floor(micros(c) / F.lit(1_000_000))
    return (secs - F.pmod(secs, F.lit(w_s))).cast("long")


def chunk_for_instant(value, width) -> int:
    """The chunk of a scalar instant, computed on the driver."""
    w = width_seconds(width)
    secs = int(to_instant(value).timestamp() // 1)
    return secs - secs % w


def local_wallclock(c, tz: str) -> Column:
    """Wall-clock time in ``tz`` of the instant ``c`` (session zone must be UTC)."""
    return F.from_utc_timestamp(F.col(c) if isinstance(c, str) else c, tz)


def local_date(c, tz: str) -> Column:
    return F.to_date(local_wallclock(c, tz))


def local_hour(c, tz: str) -> Column:
    return F.hour(local_wallclock(c, tz))


def local_period_start(as_of, tz: str, unit: str = "day", offset: int = 0) -> datetime:
    """First instant (UTC) of the local day or month holding ``as_of``, shifted by ``offset`` units."""
    local = to_instant(as_of).astimezone(ZoneInfo(tz))
    if unit == "day":
        start = datetime(local.year, local.month, local.day) + timedelta(days=offset)
    elif unit == "month":
        month_index = local.year * 12 + (local.month - 1) + offset
        start = datetime(month_index // 12, month_index % 12 + 1, 1)
    else:
        raise ValueError(f"unknown calendar unit {unit!r}")
    return start.replace(tzinfo=ZoneInfo(tz)).astimezone(UTC)
