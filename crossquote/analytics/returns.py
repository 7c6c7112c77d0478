"""Volatility and correlation of one-minute log returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, sqrt

from crossquote.functions.numbers import correlation, rounded
from crossquote.functions.times import HOUR, add_minutes, floor_time
from crossquote.keys import LISTING_KEY, PAIR_KEY, SPREAD_KEY
from crossquote.operators.correlations import compute_correlation_matrices
from crossquote.operators.prices import compute_log_returns
from crossquote.session import materialise


def _rounded_returns(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    return compute_log_returns(prices, keys).withColumn(
        "log_return", rounded("log_return")
    )


def compute_hourly_volatility(prices: DataFrame) -> DataFrame:
    """Compute realised volatility and the largest absolute one-minute return per hour and listing."""
    log_return = col("log_return")
    return (
        _rounded_returns(prices, LISTING_KEY)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), *LISTING_KEY)
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_lead_lag_correlations(
    prices: DataFrame, max_lag: int = 3, min_samples: int = 10
) -> DataFrame:
    """Correlate ``low_venue`` returns at time t with ``high_venue`` returns at t + lag, per spread and lag."""
    returns = materialise(_rounded_returns(prices, LISTING_KEY))
    low_returns = returns.withColumnsRenamed(
        {"venue": "low_venue", "log_return": "low_return"}
    )
    high_returns = returns.withColumnsRenamed(
        {"venue": "high_venue", "log_return": "high_return"}
    )
    return (
        low_returns.withColumn(
            "lag_minutes", explode(sequence(lit(-max_lag), lit(max_lag)))
        )
        .withColumn("window_start", add_minutes("window_start", col("lag_minutes")))
        .join(high_returns, ["window_start", *PAIR_KEY])
        .filter(col("low_venue") < col("high_venue"))
        .groupBy(*SPREAD_KEY, "lag_minutes")
        .agg(
            count("*").alias("sample_count"),
            correlation("low_return", "high_return").alias("correlation"),
        )
        .filter(col("sample_count") >= min_samples)
    )


def compute_asset_correlations(
    pair_prices: DataFrame, min_samples: int = 10
) -> DataFrame:
    """Compute pairwise return correlations between base assets per quote, using minutes where both have a return."""
    return compute_correlation_matrices(
        compute_log_returns(pair_prices, PAIR_KEY),
        "quote",
        "base",
        "log_return",
        min_samples,
    )
