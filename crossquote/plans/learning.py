"""Models trained on the trade archive. Predictive models use a chronological 75/25 train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crossquote.functions.tickers import DOLLAR
from crossquote.models import (
    discovery,
    factors,
    liquidity,
    price_estimates,
    suspect_volume,
    trade_counts,
    wide_spreads,
)
from crossquote.operators.prices import compute_minute_prices
from crossquote.plans.loading import read_prices, read_trades


def wide_spread_classifier(
    spark: SparkSession, data_dir: str, *, wide_gap: float = 0.005
) -> DataFrame:
    """Predict whether a spread will be wide in the next minute, when a trader could act on it.

    Returns one row per test-set gap with a next-minute observation, with the predicted ``probability`` and the
    label ``wide_next``. The model is a logistic regression on the spread's current and recent width.
    """
    return wide_spreads.predict_wide_spreads(read_prices(spark, data_dir), wide_gap)


def venue_price_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a venue's price from other venues and its own history, as a fallback when its feed has no data.

    Returns one row per test-set minute price that is also quoted on another venue. ``estimated_price`` is the
    other venues' median, ``others_price``, adjusted by a regression on the venue's past premiums.
    """
    return price_estimates.estimate_prices(read_prices(spark, data_dir))


def trade_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's trade count for the next minute.

    Returns one row per test-set minute, including those with no trades, for each pair that traded before the
    test period. The model is a single autoregression pooled across pairs, with a two-hour lookback.
    """
    return trade_counts.forecast_trade_counts(read_trades(spark, data_dir))


def liquidity_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster listings by trading activity and frequency, to separate reliable prices from illiquid ones.

    Returns one row per listing, with its three features and a ``cluster_no`` from k-means on their z-scores.
    Cluster 0 has the fewest trades.
    """
    return liquidity.cluster_listings(read_prices(spark, data_dir), clusters)


def common_return_factors(
    spark: SparkSession, data_dir: str, *, quote: str = DOLLAR, count: int = 3
) -> DataFrame:
    """Extract the common return factors of assets quoted in one currency using PCA.

    Returns one row per principal component and base asset with at least five one-minute returns, with the
    asset's ``loading`` and the component's ``variance_share``. Returns are clipped to 2%, and missing returns
    are imputed as zero.
    """
    trades = read_trades(spark, data_dir).filter(col("quote") == quote)
    return factors.compute_factor_loadings(
        compute_minute_prices(trades, ["base"]), count
    )


def price_discovery_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each venue's contribution to a pair's price discovery from how the venues' prices converge.

    Returns one row per listing. ``adjustment_speed`` is the fraction of its deviation from the other venues that
    it corrects per minute. Slower adjustment gives a higher ``discovery_share``, its weight in the common price.
    ``information_share`` is its contribution to that price's movements, and ``volume_share`` is a baseline for
    comparison. All metrics except ``volume_share`` are null for a venue with no price moves observed alongside
    another venue.
    """
    return discovery.compute_discovery_shares(read_prices(spark, data_dir))


def suspect_volume_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing and day for fake volume by comparing its trade sizes and timing with other venues.

    ``suspicion`` ranges from 0 to 1, and ``main_trait`` names the most anomalous feature. The score is not based
    on labelled data, so a high value warrants investigation but is not proof.
    """
    return suspect_volume.score_listings(read_trades(spark, data_dir))
