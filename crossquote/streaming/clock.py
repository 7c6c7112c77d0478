"""Event-time watermarks that support the full range of valid timestamps.

Spark's initial watermark is the Unix epoch, so rows at or before it, including zeroed timestamps, would
be dropped as late. Event time is therefore shifted forward by whole days, which keeps windows aligned.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from crossquote.functions.times import DAY, to_interval_string, to_micros

EVENT_TIME = "event_time"

# Slightly more than the interval from year 1 to the Unix epoch.
_EVENT_TIME_OFFSET_MICROS = to_micros(719_200 * DAY)


def with_event_time_watermark(
    df: DataFrame, time_col: str, delay: timedelta
) -> DataFrame:
    """Add `EVENT_TIME`, a shifted copy of ``time_col`` for windowing, with a watermark of ``delay``."""
    shifted = df.withColumn(
        EVENT_TIME, timestamp_micros(unix_micros(time_col) + _EVENT_TIME_OFFSET_MICROS)
    )
    return shifted.withWatermark(EVENT_TIME, to_interval_string(delay))


def window_start() -> Column:
    """Return the start of a ``window`` over `EVENT_TIME` with the offset removed."""
    return timestamp_micros(
        unix_micros("window.start") - _EVENT_TIME_OFFSET_MICROS
    ).alias("window_start")
