"""Volume-weighted average prices (VWAP).

These are plain sums, so partial aggregation reduces a hot listing to one row per task and window before the shuffle.
Nearly every analysis starts here and then works on minute aggregates instead of individual trades.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log, try_divide, when

from crossquote.functions.numbers import exact_sum
from crossquote.functions.times import MINUTE, floor_time
from crossquote.keys import LISTING_KEY
from crossquote.operators.series import with_adjacent_minute

# Stored volumes have been rounded, so a sum within this relative tolerance is treated as zero.
_ROUNDING_TOLERANCE = 2.0**-48


def price_aggregates(price_col: str = "price", exact: bool = False) -> list[Column]:
    """Return aggregate expressions for VWAP (null if volume is zero), volume, trade count and turnover.

    ``exact`` sums are independent of row order, which matters when quantities can cancel out.
    """
    turnover, volume = (
        exact_sum(term) if exact else F.sum(expr(term))
        for term in ("price * quantity", "quantity")
    )
    return [
        try_divide(turnover, volume).alias(price_col),
        volume.alias("volume"),
        count("*").alias("trade_count"),
        turnover.alias("turnover"),
    ]


def merged_price_aggregates(price_col: str = "price") -> list[Column]:
    """Return aggregate expressions that roll up existing `price_aggregates` columns."""
    total_volume = F.sum("volume")
    volume = when(
        F.abs(total_volume) <= F.max(F.abs("volume")) * _ROUNDING_TOLERANCE, 0.0
    ).otherwise(total_volume)
    return [
        try_divide(F.sum("turnover"), volume).alias(price_col),
        volume.alias("volume"),
        *[F.sum(name).alias(name) for name in ("trade_count", "turnover")],
    ]


def compute_window_prices(
    trades: DataFrame,
    duration: timedelta,
    keys: Sequence[str] = LISTING_KEY,
    exact: bool = False,
) -> DataFrame:
    """Compute `price_aggregates` per ``keys`` and tumbling UTC window (``window_start``) of the given ``duration``."""
    window_start = floor_time("trade_time", duration).alias("window_start")
    return trades.groupBy(window_start, *keys).agg(*price_aggregates(exact=exact))


def compute_minute_prices(
    trades: DataFrame, keys: Sequence[str] = LISTING_KEY, exact: bool = False
) -> DataFrame:
    """Compute the VWAP per minute and ``keys``, which default to the listing key."""
    return compute_window_prices(trades, MINUTE, keys, exact)


def compute_log_returns(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``log_return`` of each minute price, skipping rows with no price in the preceding minute."""
    lagged_df = with_adjacent_minute(
        prices.select("window_start", *keys, "price"), keys, -1, previous="price"
    )
    log_return = log(try_divide("price", "previous")).alias("log_return")
    return lagged_df.select("window_start", *keys, log_return).filter(
        col("log_return").isNotNull()
    )
