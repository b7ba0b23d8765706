"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) columns.

``date_trunc``, ``unix_timestamp`` and ``timestamp_diff`` convert through the session time zone and
shift values around daylight saving transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal.

    ``F.lit`` alone would interpret a naive datetime in the system time zone.
    """
    return F.lit(None if timestamp is None else str(timestamp)).cast("timestamp_ntz")


def truncate_to_date(timestamp: Column | str) -> Column:
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the calendar ``month`` or ``quarter`` containing ``timestamp``."""
    return F.trunc(truncate_to_date(timestamp), period)


def time_bucket_start(timestamp_col: str, minutes: int) -> Column:
    """Floor a timestamp to a bucket of ``minutes`` minutes, restarting at midnight each day."""
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    offset = F.make_dt_interval(
        F.lit(0), F.lit(0), minute_of_day - minute_of_day % minutes
    )
    return truncate_to_date(timestamp_col).cast("timestamp_ntz") + offset


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    start, end = (F.col(col) if isinstance(col, str) else col for col in (start, end))
    return (end - start).cast("bigint")


def next_weekly_run(timestamp_col: str, weekday: str, hour: int) -> Column:
    """Return the date of the first weekly run at or after the timestamp."""
    shifted_timestamp = F.col(timestamp_col) - F.lit(
        timedelta(hours=hour, microseconds=1)
    )
    return F.next_day(truncate_to_date(shifted_timestamp), weekday)
