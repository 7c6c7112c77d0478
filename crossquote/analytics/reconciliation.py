"""Reconcile published averages against their source trades."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    max_by,
    unix_micros,
    when,
    zeroifnull,
)

from crossquote.functions.numbers import PRICE_TOLERANCE
from crossquote.functions.times import MINUTE, floor_time, to_micros
from crossquote.keys import LISTING_KEY
from crossquote.operators.prices import price_aggregates


def reconcile(
    trades: DataFrame, deliveries: DataFrame, delay: timedelta = MINUTE
) -> DataFrame:
    """Return the expected price, latest published price and ``verdict`` per minute and listing in either input.

    An average is due once the latest trade is ``delay`` past the window end. ``trades`` is scanned twice.
    """
    join_keys = ["window_start", *LISTING_KEY]
    windowed_trades = trades.withColumn(
        "window_start", floor_time("trade_time", MINUTE)
    )
    recomputed = windowed_trades.groupBy(*join_keys).agg(
        *price_aggregates("expected_price", exact=True)
    )
    latest_price = max_by("price", "message_id").alias("published_price")
    delivered = deliveries.groupBy(*join_keys).agg(
        count("*").alias("deliveries"), latest_price
    )

    expected = col("expected_price")
    published = col("published_price")
    max_event_micros = trades.agg(F.max(unix_micros("trade_time"))).scalar()
    is_window_open = max_event_micros < unix_micros("window_start") + to_micros(
        MINUTE + delay
    )
    is_within_tolerance = F.abs(expected - published) <= PRICE_TOLERANCE * greatest(
        F.abs(expected), F.abs(published)
    )
    verdict = (
        when(isnull("trade_count"), "orphan")
        .when(
            isnull("deliveries"), when(is_window_open, "pending").otherwise("missing")
        )
        .when(expected.eqNullSafe(published) | is_within_tolerance, "ok")
        .otherwise("wrong")
    )
    counts = [zeroifnull(name).alias(name) for name in ("trade_count", "deliveries")]
    return recomputed.join(delivered, join_keys, "full").select(
        *join_keys, *counts, expected, published, verdict.alias("verdict")
    )
