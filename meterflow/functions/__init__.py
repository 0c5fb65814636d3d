"""Column helpers shared by all operators."""
from meterflow.functions.timefn import (
    DASHBOARD_TZ, chunk_for_instant, chunk_of, local_date, local_hour, local_period_start,
    local_wallclock, micros, time_bucket, to_instant, ts_lit, width_seconds,
)

__all__ = [
    "DASHBOARD_TZ", "chunk_for_instant", "chunk_of", "local_date", "local_hour",
    "local_period_start", "local_wallclock", "micros",
    "time_bucket", "to_instant", "ts_lit", "width_seconds",
]
