"""Parsing and formatting of timestamps and numbers in files and messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from quotelake.functions.times import (
    SECOND,
    from_wall_clock,
    to_micros,
    to_wall_clock,
    utc_offset_micros,
)
from quotelake.functions.values import floor_div

# Validate the format first: Spark's casts also accept padding, partial dates and words like "inf".
_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_NUMBER_PATTERN = r"\A(?:NaN|[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\z"


def parse_time(text: Column, zone: str, *, fraction: bool) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]`` to UTC, returning null if invalid.

    The separator may be a space or ``T``. Values without an offset are local time in ``zone``.
    """
    pattern = rf"\A({_DATETIME_PATTERN}{_FRACTION_PATTERN if fraction else ''})({_OFFSET_PATTERN})?\z"
    local_time = regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
    offset = replace(regexp_extract(text, pattern, 2), lit("Z"), lit("+00:00"))
    offset_minutes = (
        when(offset != "", offset).cast("interval hour to minute").cast("int")
    )
    return from_wall_clock(local_time, zone, offset_minutes)


def parse_number(text: Column) -> Column:
    """Parse ``NaN`` or a decimal number with an optional exponent, returning null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text).cast("double")


def format_time(time: Column | str, zone: str) -> Column:
    """Format a UTC timestamp as local time in ``zone``, e.g. ``2024-11-01T09:00:00.000000+08:00``.

    Offsets that predate standard time include their seconds to preserve the exact instant.
    """
    local_time = to_wall_clock(time, zone).cast("string")
    fraction = lpad(pmod(to_micros(time), lit(SECOND)).cast("string"), 6, "0")
    offset_seconds = floor_div(utc_offset_micros(time, zone), SECOND)
    abs_offset = F.abs(offset_seconds)
    return concat(
        replace(substring_index(local_time, ".", 1), lit(" "), lit("T")),
        lit("."),
        fraction,
        when(offset_seconds < 0, "-").otherwise("+"),
        concat_ws(
            ":",
            _pad_two_digits(floor_div(abs_offset, 3600)),
            _pad_two_digits(floor_div(abs_offset, 60) % 60),
            when(abs_offset % 60 != 0, _pad_two_digits(abs_offset % 60)),
        ),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
