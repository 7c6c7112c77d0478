"""Analyses of the relative gap between two venues' minute prices over the full archive."""

from pyspark.sql import DataFrame, SparkSession

from crossquote.analytics import sketches, spreads
from crossquote.plans.loading import read_gaps, read_prices

GAP_PERCENTILES = (50, 90, 99)


def spread_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gap statistics per pair and venue pair.

    Returns the count, mean and standard deviation, how often the higher-id venue had the higher price, and the
    exact median and 95th percentile of the absolute gap. Zero gaps are included.
    """
    return spreads.compute_daily_stats(read_gaps(spark, data_dir))


def widest_spreads_per_day(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank pairs by their widest gap for each day and venue pair.

    Returns the top ``count`` pairs, each with the minute and signed ``gap`` at its peak. Ties are broken by
    earliest minute, then by pair name.
    """
    return spreads.find_widest_daily_gaps(read_gaps(spark, data_dir), count)


def spread_episodes(
    spark: SparkSession, data_dir: str, *, min_gap: float = 0.005
) -> DataFrame:
    """Measure the duration of each arbitrage opportunity between two venues.

    One row per run of consecutive minutes in which the same venue was cheaper by at least ``min_gap``. A run
    ends when either price is missing for a minute, but can span midnight.
    """
    return spreads.find_gap_episodes(read_gaps(spark, data_dir), min_gap)


def carried_forward_spreads(
    spark: SparkSession, data_dir: str, *, max_age_minutes: int = 5
) -> DataFrame:
    """Compute spreads from forward-filled venue prices so that thinly traded pairs are also covered.

    One row per minute, pair and venue pair whose prices are both at most ``max_age_minutes`` old, with the
    ``gap`` and both price ages. Prices are not filled past the archive's last minute.
    """
    return spreads.compute_forward_filled_gaps(
        read_prices(spark, data_dir), max_age_minutes
    )


def smoothed_spreads(
    spark: SparkSession, data_dir: str, *, half_life_minutes: float = 10.0
) -> DataFrame:
    """Smooth each gap series with a time-based exponentially weighted moving average (EWMA).

    One row per gap. ``smoothed_gap`` includes all earlier gaps for the pair and venue pair, with weights that
    halve every ``half_life_minutes``. Weights also decay during minutes with no data.
    """
    return spreads.with_gap_ewma(read_gaps(spark, data_dir), half_life_minutes)


def unusual_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps that deviate from their trailing one-hour mean, using a threshold of three standard deviations.

    One row per anomalous gap, with its ``z_score``. The preceding hour must contain at least five gaps with
    non-zero variance.
    """
    return spreads.detect_anomalous_gaps(read_gaps(spark, data_dir))


def spread_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gap's mean reversion speed per pair and venue pair.

    ``slope`` and ``intercept`` come from a least squares regression of each gap on the previous minute's, with at
    least ten samples. ``half_life_minutes`` is null unless the slope is between 0 and 1.
    """
    return spreads.fit_mean_reversion(read_gaps(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute gap percentiles for each venue pair, across all pairs and the full history.

    One row per venue pair and percentile (50, 90, 99). ``abs_gap`` has a rank error of at most
    0.1%.
    """
    return sketches.estimate_gap_quantiles(read_gaps(spark, data_dir), GAP_PERCENTILES)
