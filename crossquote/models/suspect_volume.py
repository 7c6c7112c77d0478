"""Score listings for fake volume by how far their trading patterns deviate from other venues.

Organic trades vary in size over orders of magnitude, favour round numbers, follow Benford's law
and arrive in bursts. Wash trading bots tend to either lack these patterns or exaggerate them.
All features are dimensionless, so baselines can be pooled across pairs.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    greatest,
    least,
    lit,
    log10,
    max_by,
    pmod,
    rint,
    sin,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from crossquote.functions.times import MINUTE, SECOND, to_micros, utc_day, window_number
from crossquote.keys import LISTING_KEY
from crossquote.operators.relational import join_lookup
from crossquote.session import materialise

FEATURES = (
    "size_spread",
    "round_sizes",
    "digit_bias",
    "minute_rhythm",
    "second_rhythm",
    "burstiness",
)

# Weights saturate at about this trade count, where real differences between listings outweigh sampling noise.
_SETTLED_TRADES = 200

# Weight, in trades, of the prior that a listing matches the baseline.
_PRIOR_TRADES = 20

# The deviation, in standard errors, that gives a score of 0.5.
_HALF_SCORE_DEVIATION = 6.0

_DAILY_LISTING_KEY = ["trade_day", *LISTING_KEY]


def _phase_in(period: timedelta) -> Column:
    return pmod(unix_micros("trade_time"), lit(to_micros(period))) / to_micros(period)


def _pairwise_phase_coherence(phase: str) -> Column:
    """Sum the cosine of the phase difference over all pairs of trades, using the precomputed sine and cosine sums."""
    return col(f"{phase}_cos") ** 2 + col(f"{phase}_sin") ** 2


def build_trading_features(trades: DataFrame) -> DataFrame:
    """Compute `FEATURES` per day and listing; those that need at least two trades or minutes are null with fewer.

    ``digit_bias`` and the two rhythm features measure pairwise phase coherence, from 0 for uniform
    phases to 1 for constant ones. Only trades in different minutes are compared, so the fills of one
    large order aren't mistaken for periodicity. ``burstiness`` is the variance-to-mean ratio of trades
    per minute, capped at 2: it is 0 for perfectly regular arrivals and 1 for Poisson arrivals.
    """
    log_quantity = log10("quantity")
    scaled_significand = F.pow(10.0, pmod(log_quantity, lit(1.0)) + 1)
    phases = {
        "digit_bias": log_quantity,
        "minute_rhythm": _phase_in(MINUTE),
        "second_rhythm": _phase_in(SECOND),
    }
    terms = {
        "trade_count": lit(1),
        "magnitudes": log_quantity,
        "squares": log_quantity * log_quantity,
        "round_trades": (
            F.abs(scaled_significand - rint(scaled_significand)) < 1e-9
        ).cast("int"),
        **{f"{name}_cos": cos(math.tau * phase) for name, phase in phases.items()},
        **{f"{name}_sin": sin(math.tau * phase) for name, phase in phases.items()},
    }
    count = col("trade_count")
    minute = window_number("trade_time", MINUTE).alias("minute")
    daily_sums = (
        trades.groupBy(utc_day("trade_time").alias("trade_day"), *LISTING_KEY, minute)
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .groupBy(*_DAILY_LISTING_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in terms],
            *[
                F.sum(_pairwise_phase_coherence(name)).alias(f"{name}_within_minutes")
                for name in phases
            ],
            F.sum(count**2).alias("squared_counts"),
            (F.max("minute") - F.min("minute") + 1).alias("span"),
        )
    )
    size_variance = try_divide(
        greatest(col("squares") - col("magnitudes") ** 2 / count, lit(0.0)), count - 1
    )
    cross_minute_pairs = count**2 - col("squared_counts")
    dispersion = col("squared_counts") / count - count / col("span")
    features = {
        "size_spread": sqrt(size_variance),
        "round_sizes": col("round_trades") / count,
        **{
            name: try_divide(
                _pairwise_phase_coherence(name) - col(f"{name}_within_minutes"),
                cross_minute_pairs,
            )
            for name in phases
        },
        "burstiness": when(col("span") > 1, least(dispersion, lit(2.0))),
    }
    return daily_sums.select(
        *_DAILY_LISTING_KEY,
        "trade_count",
        *[features[name].alias(name) for name in FEATURES],
    )


def _leave_one_venue_out_baselines(observations: DataFrame) -> DataFrame:
    """Compute the weighted mean (``usual``) and unit-weight ``variance`` over all other venues, per feature and venue."""
    weight, value = col("weight"), col("value")

    def sum_other_venues(term: Column) -> Column:
        return F.sum(F.sum(term)).over(Window.partitionBy("trait")) - F.sum(term)

    weighted_mean = try_divide(
        sum_other_venues(weight * value), sum_other_venues(weight)
    )
    centred_sum_squares = sum_other_venues(
        weight * value * value
    ) - weighted_mean * sum_other_venues(weight * value)
    return (
        observations.filter(value.isNotNull())
        .groupBy("trait", "venue")
        .agg(
            weighted_mean.alias("usual"),
            try_divide(centred_sum_squares, sum_other_venues(lit(1)) - 1).alias(
                "variance"
            ),
        )
    )


def score_listings(trades: DataFrame) -> DataFrame:
    """Compute a 0-1 ``suspicion`` score per day and listing, with the top feature (``main_trait``) and its deviation.

    Each venue is compared with baselines from the other venues only, so it can't bias its own baseline.
    Low trade counts shrink the score towards zero. All three outputs are null if no feature is comparable.
    """
    observations = (
        materialise(build_trading_features(trades))
        .withColumn("weight", 1 / (1 / col("trade_count") + 1 / _SETTLED_TRADES))
        .unpivot(
            [*_DAILY_LISTING_KEY, "trade_count", "weight"],
            list(FEATURES),
            "trait",
            "value",
        )
    )
    standard_error = sqrt(when(col("variance") > 0, col("variance")) / col("weight"))
    shrinkage = col("trade_count") / (col("trade_count") + _PRIOR_TRADES)
    deviation = shrinkage * (col("value") - col("usual")) / standard_error
    sum_squares = F.sum(deviation**2)
    return (
        join_lookup(
            observations,
            _leave_one_venue_out_baselines(observations),
            ["trait", "venue"],
            "left",
        )
        .groupBy(*_DAILY_LISTING_KEY, "trade_count")
        .agg(
            (sum_squares / (sum_squares + _HALF_SCORE_DEVIATION**2)).alias("suspicion"),
            max_by("trait", F.abs(deviation)).alias("main_trait"),
            max_by(deviation, F.abs(deviation)).alias("main_deviation"),
        )
    )
