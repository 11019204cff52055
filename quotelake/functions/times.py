"""Timestamp arithmetic that is independent of the session and system time zones.

Timestamps are ``timestamp_ntz`` columns in UTC unless described as wall-clock times. Spark's
``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these through the session time zone,
which shifts values that fall in a DST gap. These functions use microsecond arithmetic instead.
"""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    try_reflect,
    unix_micros,
)

from quotelake.functions.values import as_column

DEFAULT_ZONE = "Asia/Shanghai"

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# IANA time zones supported by Spark but not by Java.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return call_function("div", as_column(end) - as_column(start), expr(_MICROSECOND))


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add a number of microseconds, which may be negative, to ``time``."""
    return as_column(time) + expr(_MICROSECOND) * micros


def to_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), time)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return add_micros(expr(_EPOCH), micros)


def floor_time(time: Column | str, step: int) -> Column:
    """Round ``time`` down to a multiple of ``step`` microseconds, such as a minute or an hour."""
    return add_micros(time, -pmod(to_micros(time), lit(step)))


def is_off_grid(time: Column | str, step: int) -> Column:
    """Return true if ``time`` is not aligned to a multiple of ``step`` microseconds."""
    return to_micros(time) % step != 0


def to_calendar_date(time: Column | str) -> Column:
    """Extract the date from a timestamp without time zone conversion."""
    return as_column(time).cast("date")


def from_instant(instant: Column | str) -> Column:
    """Convert a timezone-aware ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(instant))


def to_wall_clock(time: Column | str, zone: Column | str) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``.

    Equivalent to ``convert_timezone``, which is slower because it resolves both zones per row.
    """
    return from_instant(from_utc_timestamp(timestamp_micros(to_micros(time)), zone))


def from_wall_clock(
    time: Column | str, zone: Column | str, offset_minutes: Column | None = None
) -> Column:
    """Convert wall-clock time to UTC using ``offset_minutes`` east of UTC if set, else ``zone``.

    Ambiguous times resolve to the earlier instant; times in a DST gap use the earlier offset.
    """
    utc_from_zone = from_instant(
        to_utc_timestamp(timestamp_micros(to_micros(time)), zone)
    )
    if offset_minutes is None:
        return utc_from_zone
    return coalesce(
        add_micros(time, offset_minutes.cast("bigint") * -MINUTE), utc_from_zone
    )


def utc_offset_micros(time: Column | str, zone: str) -> Column:
    """Return the offset of ``zone`` at a UTC timestamp, in microseconds east of UTC."""
    return micros_between(time, to_wall_clock(time, zone))


def is_known_zone(zone: Column | str) -> Column:
    """Check whether a value is a valid time zone. Converting with an invalid one fails the job."""
    is_java_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), zone).isNotNull()
    return is_java_zone | as_column(zone).isin(*_FIXED_OFFSET_ZONES)


def bound_to_utc(bound: datetime, zone: str) -> datetime:
    """Convert a range bound to naive UTC, treating naive input as wall-clock time in ``zone``."""
    if bound.tzinfo is None:
        bound = bound.replace(tzinfo=ZoneInfo(zone))
    try:
        return bound.astimezone(UTC).replace(tzinfo=None)
    except OverflowError:
        return datetime.min if bound.year == datetime.min.year else datetime.max


def time_literal(time: datetime) -> Column:
    """Build a literal from a naive datetime. Plain ``lit`` would apply the system time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")
