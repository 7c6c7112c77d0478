"""Price discovery shares per venue and pair, estimated with an error-correction model.

When a venue's log price is z above the mean of the other venues, its expected return over the next
minute is -speed * z. A price leader has a speed of 0, while a pure follower closes the gap at once.
The Gonzalo-Granger (1995) common price is the weighted mean of the prices that is invariant to these
corrections. Its weights are proportional to 1 / speed.

The innovation in the common price is the same weighted mean of the venues' residual returns. A venue's
contribution to its variance is the information share (Hasbrouck, 1995), with covariances split evenly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    try_divide,
    when,
)

from crossquote.keys import LISTING_KEY, PAIR_KEY
from crossquote.operators.relational import join_lookup
from crossquote.operators.series import with_adjacent_minute
from crossquote.operators.spreads import cross_venue_window
from crossquote.session import materialise

# Larger gaps and returns come from fat-finger trades or ticker collisions, and are progressively down-weighted.
_MAX_PLAUSIBLE_MOVE = 0.05

# Weight, in samples, of the prior that a venue is a pure follower (speed = 1).
_PRIOR_SAMPLES = 5


def compute_discovery_shares(prices: DataFrame) -> DataFrame:
    """Compute ``adjustment_speed``, ``discovery_share``, ``information_share`` and ``volume_share`` per listing.

    Each share sums to one per pair. If a venue has no return that coincides with another venue's price,
    its ``sample_count`` is zero and its speed, discovery share and information share are null.
    """
    samples = materialise(_build_error_correction_samples(prices))
    venue_estimates = materialise(_fit_error_correction(samples))
    residual = (
        col("move")
        - col("mean_move")
        + col("adjustment_speed") * (col("error") - col("mean_error"))
    )
    weighted_residual = col("discovery_share") * residual
    contributions = (
        join_lookup(
            samples.filter(col("error").isNotNull()), venue_estimates, LISTING_KEY
        )
        .withColumn(
            "variance",
            weighted_residual * F.sum(weighted_residual).over(cross_venue_window()),
        )
        .groupBy(*LISTING_KEY)
        .agg(F.sum("variance").alias("variance"))
    )
    variance = when(col("variance") < 0, 0.0).otherwise(col("variance"))
    information_share = _share_of_pair(variance).alias("information_share")
    return venue_estimates.join(contributions, list(LISTING_KEY), "left").select(
        *LISTING_KEY,
        "sample_count",
        "adjustment_speed",
        "discovery_share",
        information_share,
        "volume_share"
    )


def _build_error_correction_samples(prices: DataFrame) -> DataFrame:
    """Compute each price's cross-venue ``error`` and next-minute return ``move``; both are null if either is missing."""
    log_price = col("level")
    peer_mean = try_divide(
        F.sum(log_price).over(cross_venue_window()) - log_price,
        count("*").over(cross_venue_window()) - 1,
    )
    log_prices = prices.select(
        "window_start", *LISTING_KEY, "volume", log("price").alias("level")
    )
    samples = with_adjacent_minute(
        log_prices.withColumn("error", log_price - peer_mean),
        LISTING_KEY,
        1,
        next_level="level",
    )
    error = col("error")
    next_return = col("next_level") - log_price
    magnitude = when(
        (error + next_return).isNotNull(),
        greatest(F.abs(error), F.abs(next_return), lit(_MAX_PLAUSIBLE_MOVE)),
    )
    # Scaling both by the same factor preserves their ratio while down-weighting the sample in the regression.
    shrinkage = (_MAX_PLAUSIBLE_MOVE / magnitude) ** 3
    scaled_columns = {"error": error * shrinkage, "move": next_return * shrinkage}
    return samples.withColumns(scaled_columns).drop("level", "next_level")


def _fit_error_correction(samples: DataFrame) -> DataFrame:
    """Regress ``move`` on ``error`` per listing and derive the listing's weight in the common price."""
    sample_count = count("error")
    measured_speed = greatest(least(-regr_slope("move", "error"), lit(1.0)), lit(0.0))
    speed = when(
        sample_count > 0,
        (sample_count * measured_speed + _PRIOR_SAMPLES)
        / (sample_count + _PRIOR_SAMPLES),
    )
    inverse_speed = 1 / col("adjustment_speed")
    return (
        samples.groupBy(*LISTING_KEY)
        .agg(
            sample_count.alias("sample_count"),
            speed.alias("adjustment_speed"),
            avg("error").alias("mean_error"),
            avg("move").alias("mean_move"),
            F.sum("volume").alias("volume"),
        )
        .withColumns(
            {
                "discovery_share": _share_of_pair(inverse_speed),
                "volume_share": _share_of_pair(col("volume")),
            }
        )
        .drop("volume")
    )


def _share_of_pair(amount: Column) -> Column:
    """Return a listing's share of its pair's total ``amount``, or null if the total is zero."""
    return try_divide(amount, F.sum(amount).over(Window.partitionBy(*PAIR_KEY)))
