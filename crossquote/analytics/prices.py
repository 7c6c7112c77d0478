"""Price analytics: a cross-venue index, OHLCV candles, trailing VWAPs and per-trade deviations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from crossquote.functions.numbers import sorted_median
from crossquote.functions.times import HOUR, MINUTE, floor_time
from crossquote.keys import LISTING_KEY, PAIR_KEY
from crossquote.operators.asof import asof_join
from crossquote.operators.medians import weighted_median
from crossquote.operators.prices import merged_price_aggregates, price_aggregates
from crossquote.operators.series import is_same_day, with_bounded_window_columns
from crossquote.operators.trades import trade_sort_key
from crossquote.session import materialise


def compute_price_index(prices: DataFrame) -> DataFrame:
    """Compute the cross-venue VWAP and median venue price per minute and pair."""
    return (
        prices.groupBy("window_start", *PAIR_KEY)
        .agg(
            *merged_price_aggregates("vwap"),
            sort_array(collect_list("price")).alias("venue_prices"),
            F.max("volume").alias("top_volume"),
        )
        .select(
            "window_start",
            *PAIR_KEY,
            size("venue_prices").alias("venue_count"),
            "volume",
            "vwap",
            sorted_median(col("venue_prices")).alias("median_price"),
            (col("top_volume") / col("volume")).alias("top_venue_share"),
        )
    )


def build_candles(trades: DataFrame, width_minutes: Sequence[int]) -> DataFrame:
    """Build OHLCV candles per listing and width, rolling up one-minute candles so trades are scanned once."""
    sort_key = trade_sort_key()
    minute_candles = trades.groupBy(
        floor_time("trade_time", MINUTE).alias("minute"), *LISTING_KEY
    ).agg(
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        *price_aggregates(),
    )
    windows = [
        struct(
            lit(width).alias("width_minutes"),
            floor_time("minute", width * MINUTE).alias("window_start"),
        )
        for width in width_minutes
    ]
    return (
        minute_candles.select("*", inline(array(*windows)))
        .groupBy("width_minutes", "window_start", *LISTING_KEY)
        .agg(
            min_by("open_price", "minute").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "minute").alias("close_price"),
            F.sum("volume").alias("volume"),
            (F.sum("turnover") / F.sum("volume")).alias("vwap"),
            F.sum("trade_count").alias("trade_count"),
        )
    )


def compute_trailing_vwaps(prices: DataFrame, minutes: int = 15) -> DataFrame:
    """Add the listing's rolling VWAP over the last ``minutes`` and its day-to-date VWAP to each minute price."""

    def build_vwap_columns(window: WindowSpec) -> dict[str, Column]:
        rolling = window.rangeBetween(1 - minutes, 0)
        cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
        turnover = col("turnover")
        volume = col("volume")
        return {
            f"vwap_{minutes}m": F.sum(turnover).over(rolling)
            / F.sum(volume).over(rolling),
            f"volume_{minutes}m": F.sum(volume).over(rolling),
            "vwap_day": F.sum(when(is_same_day(), turnover)).over(cumulative)
            / F.sum(when(is_same_day(), volume)).over(cumulative),
        }

    return with_bounded_window_columns(
        prices, LISTING_KEY, 1 - minutes, build_vwap_columns
    ).drop("volume", "trade_count", "turnover")


def compute_trade_deviations(
    trades: DataFrame, reference_venue: str, max_age: timedelta = MINUTE
) -> DataFrame:
    """Compare other venues' trades with the pair's latest ``reference_venue`` trade within ``max_age``."""
    is_reference = col("venue") == reference_venue
    other_trades = trades.filter(~is_reference).select(
        "trade_id", "trade_time", *PAIR_KEY, "price"
    )
    reference_trades = trades.filter(is_reference)
    joined = asof_join(
        other_trades,
        reference_trades,
        PAIR_KEY,
        "trade_time",
        ["trade_id", "price"],
        max_age,
        row_id="trade_id",
    )
    return joined.select(
        "trade_id",
        col("latest.trade_id").alias("reference_trade_id"),
        (unix_micros("trade_time") - unix_micros("latest.trade_time")).alias(
            "age_micros"
        ),
        ((col("price") - col("latest.price")) / col("latest.price")).alias("deviation"),
    )


def compute_weighted_median_prices(trades: DataFrame) -> DataFrame:
    """Compute the volume-weighted median price per hour and pair across all venues."""
    group_cols = ["hour_start", *PAIR_KEY]
    price_levels = materialise(
        trades.groupBy(
            floor_time("trade_time", HOUR).alias("hour_start"), *PAIR_KEY, "price"
        ).agg(count("*").alias("trades"), F.sum("quantity").alias("volume"))
    )
    counts = price_levels.groupBy(*group_cols).agg(F.sum("trades").alias("trade_count"))
    return counts.join(
        weighted_median(price_levels, group_cols, "price", "volume"), group_cols
    ).select(
        *group_cols,
        "trade_count",
        col("total").alias("volume"),
        col("median").alias("median_price"),
    )
