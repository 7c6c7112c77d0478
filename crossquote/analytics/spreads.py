"""Size, duration and mean reversion of cross-venue spreads."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    log,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from crossquote.functions.numbers import has_multiple_values
from crossquote.functions.times import MINUTE, add_minutes, utc_day, window_number
from crossquote.keys import LISTING_KEY, PAIR_KEY, SPREAD_KEY, VENUE_PAIR_KEY
from crossquote.operators.relational import top_per_group
from crossquote.operators.series import (
    find_consecutive_runs,
    with_bounded_window_columns,
    with_adjacent_minute,
    with_ewma,
)
from crossquote.operators.spreads import compute_venue_gaps
from crossquote.session import materialise

# A slope this close to 0 or 1 gives no meaningful half-life.
_SLOPE_MARGIN = 1e-6


def compute_daily_stats(gaps: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact quantiles per spread and day (at most 1,440 gaps each)."""
    quantiles = percentile(F.abs("gap"), [0.5, 0.95])
    return gaps.groupBy(utc_day("window_start").alias("trade_day"), *SPREAD_KEY).agg(
        count("*").alias("minute_count"),
        count_if(col("gap") > 0).alias("high_dearer_minutes"),
        avg("gap").alias("mean_gap"),
        stddev_samp("gap").alias("stddev_gap"),
        quantiles[0].alias("median_abs_gap"),
        quantiles[1].alias("p95_abs_gap"),
    )


def find_widest_daily_gaps(gaps: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pairs by peak absolute gap per day and venue pair, with the minute of each peak."""
    widest_gap = F.min(
        struct((-F.abs("gap")).alias("narrowness"), "window_start", "gap")
    )
    peaks = (
        gaps.filter(col("gap") != 0)
        .groupBy(utc_day("window_start").alias("trade_day"), *SPREAD_KEY)
        .agg(widest_gap.alias("peak"))
    )
    ranked = top_per_group(
        peaks, ["trade_day", *VENUE_PAIR_KEY], ["peak.narrowness", *PAIR_KEY], top_n
    )
    return ranked.select(
        "trade_day",
        *VENUE_PAIR_KEY,
        "place",
        *PAIR_KEY,
        "peak.window_start",
        "peak.gap"
    )


def find_gap_episodes(gaps: DataFrame, min_gap: float) -> DataFrame:
    """Find runs of consecutive minutes in which one venue was cheaper than another by at least ``min_gap``."""
    cheaper_venue = when(col("gap") > 0, col("low_venue")).otherwise(col("high_venue"))
    wide_gaps = gaps.filter(F.abs("gap") >= min_gap).withColumn(
        "cheaper_venue", cheaper_venue
    )
    return find_consecutive_runs(
        wide_gaps, [*SPREAD_KEY, "cheaper_venue"], F.abs("gap")
    ).select(
        *SPREAD_KEY,
        "first_minute",
        "last_minute",
        "minute_count",
        "cheaper_venue",
        col("peak").alias("peak_gap")
    )


def compute_forward_filled_gaps(prices: DataFrame, max_age: int = 5) -> DataFrame:
    """Compute gaps after forward-filling prices for up to ``max_age`` minutes, capped at the latest input minute."""
    prices = materialise(prices.select("window_start", *LISTING_KEY, "price"))
    minute = window_number("window_start", MINUTE)
    max_minute = prices.agg(F.max(minute)).scalar()

    def build_fill_limit(window: WindowSpec) -> dict[str, Column]:
        last_minute = least(minute + max_age, lead(minute).over(window) - 1)
        return {"last_minute": last_minute}

    ages = sequence(lit(0), (least("last_minute", max_minute) - minute).cast("int"))
    filled_prices = (
        with_bounded_window_columns(prices, LISTING_KEY, max_age, build_fill_limit)
        .withColumn("ages", ages)
        .withColumn("age", explode("ages"))
        .withColumn("window_start", add_minutes("window_start", col("age")))
    )
    return compute_venue_gaps(filled_prices, carry=["age"]).select(
        "window_start", *SPREAD_KEY, "gap", "low_age", "high_age"
    )


def with_gap_ewma(gaps: DataFrame, half_life_minutes: float = 10) -> DataFrame:
    """Add the exponentially weighted moving average (EWMA) of each spread's gap as ``smoothed_gap``."""
    series = gaps.select("window_start", *SPREAD_KEY, "gap")
    return with_ewma(series, SPREAD_KEY, "smoothed_gap", "gap", half_life_minutes)


def detect_anomalous_gaps(
    gaps: DataFrame,
    lookback_minutes: int = 60,
    min_samples: int = 5,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return gaps whose absolute z-score against the preceding ``lookback_minutes`` is at least ``min_z_score``."""

    def build_z_score_columns(window: WindowSpec) -> dict[str, Column]:
        lookback = window.rangeBetween(-lookback_minutes, -1)
        z_score = try_divide(
            col("gap") - avg("gap").over(lookback), stddev_samp("gap").over(lookback)
        )
        return {"history_count": count("*").over(lookback), "z_score": z_score}

    scored = with_bounded_window_columns(
        gaps.select("window_start", *SPREAD_KEY, "gap"),
        SPREAD_KEY,
        -lookback_minutes,
        build_z_score_columns,
    )
    return scored.filter(
        (col("history_count") >= min_samples)
        & (F.round(F.abs("z_score"), 6) >= min_z_score)
    )


def fit_mean_reversion(gaps: DataFrame, min_samples: int = 10) -> DataFrame:
    """Fit a least squares AR(1) model to each spread's one-minute gaps and derive the mean reversion half-life."""
    samples = with_adjacent_minute(
        gaps.select("window_start", *SPREAD_KEY, "gap"), SPREAD_KEY, 1, next_gap="gap"
    )
    slope = col("slope")
    half_life = when(
        (slope > _SLOPE_MARGIN) & (slope < 1 - _SLOPE_MARGIN),
        math.log(0.5) / log(slope),
    )
    return (
        samples.filter(col("next_gap").isNotNull())
        .groupBy(*SPREAD_KEY)
        .agg(
            count("*").alias("sample_count"),
            regr_slope("next_gap", "gap").alias("slope"),
            regr_intercept("next_gap", "gap").alias("intercept"),
            has_multiple_values("gap").alias("varies"),
        )
        .filter((col("sample_count") >= min_samples) & col("varies"))
        .select(
            *SPREAD_KEY,
            "sample_count",
            "slope",
            "intercept",
            half_life.alias("half_life_minutes")
        )
    )
