"""Time bucketing that does not depend on the session time zone.

All arithmetic runs on microseconds since the epoch, so a day or hour is
always a UTC day or hour, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts, step_micros: int) -> Column:
    """Timestamp truncated to a multiple of ``step_micros`` since the epoch."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def utc_hour(ts) -> Column:
    """Start of the UTC hour containing ``ts``."""
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    """Start of the UTC minute containing ``ts``."""
    return floor_micros(ts, MICROS_PER_MINUTE)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def utc_literal(text: str) -> Column:
    """A timestamp literal given as ISO-8601 UTC text such as 2025-03-15T00:00:00Z."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")


def iso_utc_text(ts) -> Column:
    """ISO-8601 UTC text with all six fractional digits, e.g. 2025-03-01T00:00:00.000000Z."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
