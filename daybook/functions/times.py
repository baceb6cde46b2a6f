"""Date and time arithmetic on TIMESTAMP_NTZ values in UTC.

Spark's `date_trunc`, `date_format`, `timestampdiff` and `unix_micros` convert through the session
time zone and shift timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Accepted ISO 8601 format: date and time, up to six fractional digits and an optional UTC offset.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def to_utc_ntz(timestamp: str) -> str:
    """Build a SQL expression that converts a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})"


UTC_NOW = to_utc_ntz("current_timestamp()")


def parse_utc(text: str) -> Column:
    """Parse an ISO 8601 column to a UTC timestamp, or null if invalid. Assume UTC if there is no offset."""
    offset_minutes = f"int(substr({text}, -5, 2)) * 60 + int(substr({text}, -2))"
    return F.expr(f"""CASE
        WHEN NOT {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN NULL
        WHEN substr({text}, -6, 1) IN ('+', '-') THEN
            try_cast(substr({text}, 1, length({text}) - 6) AS TIMESTAMP_NTZ)
            - INTERVAL 1 MINUTE * ({offset_minutes}) * IF(substr({text}, -6, 1) = '-', -1, 1)
        ELSE try_cast(replace({text}, 'Z') AS TIMESTAMP_NTZ)
    END""")


def format_utc(timestamp: str) -> Column:
    """Format a UTC timestamp as an ISO 8601 string that round-trips through `parse_utc`."""
    return F.expr(f"replace(CAST({timestamp} AS STRING), ' ', 'T') || 'Z'")


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.expr(f"({end} - {start}) DIV {_MICROSECOND}")


def epoch_micros(timestamp: str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def floor_time(timestamp: str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned `interval`."""
    offset_micros = F.pmod(
        epoch_micros(timestamp), F.lit(interval // timedelta(microseconds=1))
    )
    return F.col(timestamp) - offset_micros * F.expr(_MICROSECOND)


def is_midnight(timestamp: Column) -> Column:
    """Check whether a timestamp is exactly midnight, to the microsecond."""
    return timestamp == timestamp.cast("date").cast("timestamp_ntz")


def is_within(start: str, end: str, max_gap: timedelta) -> Column:
    """Check whether `end` is at most `max_gap` after `start`. Return false if either is null."""
    return F.coalesce(F.col(end) - F.col(start) <= F.lit(max_gap), F.lit(False))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def shift_day(day: date, days: int) -> date:
    """Add `days` to a date, clamping the result between `date.min` and `date.max`."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def date_range(first: date, last: date) -> list[date]:
    """Return every date from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(f"The range ends on {last}, before it starts on {first}.")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
