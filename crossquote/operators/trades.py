"""Validation filters and key expressions for archived trades."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros

from crossquote.functions.numbers import is_finite
from crossquote.functions.times import MILLISECOND, floor_time
from crossquote.keys import TRADE_COLS


def _has_all_fields() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in TRADE_COLS))


def completeness_checks() -> dict[str, Column]:
    """Return the checks a trade must pass to be stored, keyed by reject reason."""
    return {
        "missing_field": _has_all_fields(),
        "not_finite": is_finite("price") & is_finite("quantity"),
    }


def filter_complete_trades(trades: DataFrame) -> DataFrame:
    """Return trades with no null fields and a finite price and quantity. Zero and negative values are kept as is."""
    for check in completeness_checks().values():
        trades = trades.filter(check)
    return trades


def filter_usable_trades(trades: DataFrame) -> DataFrame:
    """Return complete trades with a positive price and quantity. These are the input to every analysis."""
    price = col("price")
    quantity = col("quantity")
    return trades.filter(
        _has_all_fields()
        & (price > 0)
        & (price < math.inf)
        & (quantity > 0)
        & (quantity < math.inf)
    )


def truncate_trade_time(trades: DataFrame) -> DataFrame:
    """Truncate ``trade_time`` to milliseconds, the precision of the trades table's key."""
    return trades.withColumn("trade_time", floor_time("trade_time", MILLISECOND))


def trade_sort_key() -> Column:
    """Return a numeric key that sorts trades by time, then id. Unlike a struct, it allows hash aggregation."""
    return unix_micros("trade_time").cast("decimal(18, 0)") * lit(
        Decimal(2**64)
    ) + col("trade_id")
