"""Access-log time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common log format time: 02/Mar/2026:00:07:03 +0000 (English month names,
# numeric offset). The offset makes the result an absolute instant.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_log_time(text: Column) -> Column:
    """time_local text as a timestamp; null when it does not read."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of `seconds` since the epoch.

    Arithmetic on epoch seconds, so the result does not depend on the
    session time zone (date_trunc would truncate in local time).
    """
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
