"""Time arithmetic in integer microseconds and UTC, independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    rint,
    timestamp_micros,
    unix_micros,
    when,
)

from cardwatch.functions.numbers import floor_div

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_YEAR_10000_EPOCH_SECONDS = 253_402_300_800


def epoch() -> Column:
    """Return 1970-01-01 00:00 UTC, the sentinel value for "never" in profiles."""
    return timestamp_micros(lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def period_number(ts: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `ts`, counted from the epoch."""
    return floor_div(unix_micros(ts), period_micros)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def to_epoch_seconds(ts: Column | str) -> Column:
    """Convert to decimal epoch seconds, preserving microsecond precision in messages."""
    return unix_micros(ts).cast("decimal(19,0)") * lit(Decimal("0.000001"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond."""
    # Scale the fractional part separately; scaling the full double would lose precision.
    whole_seconds = floor(seconds).cast("bigint")
    return timestamp_micros(
        whole_seconds * SECOND + rint((seconds - whole_seconds) * SECOND).cast("bigint")
    )


def from_epoch_seconds_or_null(seconds: Column) -> Column:
    """Like `from_epoch_seconds`, but return null outside the years 1970 to 9999.

    The range check catches producers that send milliseconds instead of seconds.
    """
    in_range = (seconds >= 0) & (seconds < _YEAR_10000_EPOCH_SECONDS)
    return when(in_range, from_epoch_seconds(seconds))
