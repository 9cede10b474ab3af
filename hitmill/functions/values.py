"""Parse log fields into typed values.

Log and hit fields are unvalidated strings. Each parser returns null unless the whole value is
well-formed, so malformed input cannot fail a job. Timestamps are epoch seconds, and days and weeks
are derived from them arithmetically, which makes results independent of the session time zone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"

# 1 January 1970 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike with `$`, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    This also excludes the enclosing projection from whole-stage code generation, which would fuse
    large expressions into a single method too long for the JVM to compile.
    """
    return F.transform(F.array(value), func)[0]


def is_present(text: Column) -> Column:
    """Return false for the three ways a missing value is logged: null, an empty string and a dash."""
    return text.isNotNull() & ~text.isin("", "-")


def epoch_seconds(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset into epoch seconds."""
    is_valid = is_full_match(
        text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}"
    )
    return F.when(is_valid, F.unix_seconds(text.try_cast("timestamp")))


def status_code(text: Column) -> Column:
    """Parse an HTTP status code from 100 to 599."""
    return F.when(is_full_match(text, "[1-5][0-9]{2}"), text.try_cast("int"))


def byte_count(text: Column) -> Column:
    """Parse a size in bytes of up to twelve digits."""
    return F.when(is_full_match(text, "[0-9]{1,12}"), text.try_cast("bigint"))


def milliseconds(text: Column) -> Column:
    """Parse a duration in seconds with three decimal places into integer milliseconds."""
    digits = F.replace(text, F.lit("."), F.lit(""))
    return F.when(
        is_full_match(text, r"[0-9]{1,6}\.[0-9]{3}"), digits.try_cast("bigint")
    )


def latitude(text: Column) -> Column:
    """Parse a latitude in decimal degrees, from -90 to 90."""
    return _parse_coordinate(text, 90)


def longitude(text: Column) -> Column:
    """Parse a longitude in decimal degrees, from -180 to 180."""
    return _parse_coordinate(text, 180)


def _parse_coordinate(text: Column, max_degrees: int) -> Column:
    degrees = text.try_cast("double")
    return F.when(
        is_full_match(text, r"-?[0-9]+(?:\.[0-9]+)?") & (F.abs(degrees) <= max_degrees),
        degrees,
    )


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`, e.g. to the start of an hour."""
    return number - F.pmod(number, F.lit(step))


def integer_divide(number: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of non-negative numbers."""
    return F.call_function("div", number, F.lit(divisor))


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def to_utc_week_start(seconds: Column) -> Column:
    """Convert epoch seconds to the date of the Monday that starts the UTC week."""
    weeks = F.floor((seconds + _EPOCH_WEEKDAY * SECONDS_PER_DAY) / SECONDS_PER_WEEK)
    return F.date_from_unix_date((weeks * 7 - _EPOCH_WEEKDAY).cast("int"))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))
