"""UTC timestamp arithmetic, parsing and formatting.

Calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from crossquote.functions.numbers import parse_number

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MINUTES_PER_DAY = DAY // MINUTE

# Date, space or T, time, optional fraction, optional zone. Spark's cast is far more permissive.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:\.[0-9]{1,6}+)?+"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?+\z"
)

# Epoch seconds of 0001-01-01 and 10000-01-01 (exclusive): the range the string format can represent.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def _floor_micros(time: Column | str, width: timedelta) -> Column:
    epoch_micros = unix_micros(time)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(width)))


def floor_time(time: Column | str, width: timedelta) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned window of size ``width``."""
    return timestamp_micros(_floor_micros(time, width))


def window_number(time: Column | str, width: timedelta) -> Column:
    """Return the index of the window of size ``width`` containing ``time``, counted from the epoch."""
    return call_function("div", _floor_micros(time, width), lit(to_micros(width)))


def minute_start(epoch_minute: Column) -> Column:
    """Return the start timestamp of the minute with the given `window_number`."""
    return timestamp_micros(epoch_minute.cast("long") * to_micros(MINUTE))


def add_minutes(time: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to ``time``, unaffected by daylight saving transitions."""
    return timestamp_micros(
        unix_micros(time) + lit(minutes).cast("long") * to_micros(MINUTE)
    )


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(window_number(time, DAY).cast("int"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp string, defaulting to UTC. Return null for malformed input or invalid dates."""
    zone_missing = ~(text.endswith("Z") | substring(text, -6, 1).isin("+", "-"))
    text_with_zone = when(zone_missing, concat(text, lit("Z"))).otherwise(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(
        millis.between(_MIN_EPOCH_SECOND * 1000, _END_EPOCH_SECOND * 1000 - 1),
        timestamp_millis(millis),
    )


def from_epoch_seconds(text: Column) -> Column:
    """Parse a string of epoch seconds as a timestamp, using a decimal to preserve microsecond precision."""
    seconds = text.try_cast("decimal(18,6)")
    in_range = parse_number(text).between(_MIN_EPOCH_SECOND, _END_EPOCH_SECOND - 1)
    return when(in_range, timestamp_micros((seconds * to_micros(SECOND)).cast("long")))


def format_seconds(time: Column | str) -> Column:
    """Format ``time`` as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    elapsed = _floor_micros(time, SECOND) * expr("INTERVAL 1 MICROSECOND")
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed).cast("string")


def format_instant(time: Column | str) -> Column:
    """Format ``time`` as ``YYYY-MM-DD HH:MM:SS.ffffff+00:00`` in UTC, omitting the fraction when it is zero."""
    fraction = pmod(unix_micros(time), lit(to_micros(SECOND)))
    fraction_text = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    return concat(
        format_seconds(time),
        when(fraction != 0, fraction_text).otherwise(""),
        lit("+00:00"),
    )
