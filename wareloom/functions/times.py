"""Date and time expressions that do not depend on the session's time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_date_stamp(day: date) -> Column:
    """Format a date as a ``yyyyMMdd`` string literal."""
    return F.lit(day.isoformat().replace("-", ""))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which would apply the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
