"""Market-wide price, turnover and activity queries."""

from pyspark.sql import DataFrame, SparkSession

from crossquote.analytics import (
    best_venue,
    dollars,
    feed_health,
    prices,
    returns,
    sketches,
)
from crossquote.keys import PAIR_KEY
from crossquote.operators.prices import compute_minute_prices
from crossquote.plans.loading import DEFAULT_VENUE, read_prices, read_trades
from crossquote.sources.inputs import read_input
from crossquote.sources.layout import BREADTH_SKETCHES
from crossquote.sources.store import Store

CANDLE_MINUTES = (1, 5, 60, 1440)
LATENCY_PERCENTILES = (50, 95, 99)


def best_venue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the venues with the best buy and sell prices for each pair and minute.

    One row per minute and pair with at least two venues. ``edge`` is the fraction by which the best sell price
    exceeds the best buy price. Ties are broken by the lowest venue id.
    """
    return best_venue.find_best_venues(read_prices(spark, data_dir))


def best_venue_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each venue had the lowest or highest price, per day and pair.

    Only minutes with at least two venues are included, and all tied venues are counted. ``mean_markup`` is the
    venue's mean premium over the lowest price, as a fraction.
    """
    return best_venue.count_best_price_minutes(read_prices(spark, data_dir))


def missed_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum what buyers would have saved on the cheapest other venue in the same minute.

    One row per day and listing, covering trades with a price on another venue: the number of overpaid trades,
    plus ``turnover`` and ``savings`` in the quote currency.
    """
    return best_venue.compute_missed_savings(
        read_trades(spark, data_dir), read_prices(spark, data_dir)
    )


def arbitrage_after_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arbitrage profit net of trading fees, limited by the volume traded on both venues.

    One row per day, pair, ``buy_venue`` and ``sell_venue`` with a profitable minute. ``profit`` is in the quote
    currency and is an upper bound: it assumes execution at both minute prices with no market impact. Venues
    without a fee rate are excluded.
    """
    return best_venue.compute_arbitrage_profits(
        read_prices(spark, data_dir), read_input(spark, data_dir, "venue_fees")
    )


def backtest_venue_choice(
    spark: SparkSession, data_dir: str, *, lag_minutes: int = 4
) -> DataFrame:
    """Backtest whether the cheapest venue, including fees, is still the cheapest after ``lag_minutes``.

    The default lag matches the latency of the spreads. One row per day, pair and recommended venue: ``test_count``,
    how often it was ``still_cheapest``, and ``mean_cost_ratio``, its later cost divided by the other venues' mean.
    """
    fees = read_input(spark, data_dir, "venue_fees")
    return best_venue.backtest_cheapest_venue(
        read_prices(spark, data_dir), fees, lag_minutes
    )


def consolidated_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-wide price index per pair and minute, with a median that is robust to an outlier venue.

    ``vwap`` weights all trades by quantity, while ``median_price`` weights venues equally.
    ``top_venue_share`` is the largest venue's share of the volume.
    """
    return prices.compute_price_index(read_prices(spark, data_dir))


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute, hourly and daily OHLCV candles for each listing.

    One row per interval, UTC window and listing with a trade. Open and close are determined by the venue's
    event time, with ties broken by id.
    """
    return prices.build_candles(read_trades(spark, data_dir), CANDLE_MINUTES)


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's trailing 15-minute and day-to-date VWAP.

    One row per minute price. The 15-minute window is time-based and can span midnight; ``vwap_day``
    resets each UTC day.
    """
    return prices.compute_trailing_vwaps(read_prices(spark, data_dir))


def trade_deviation_asof(
    spark: SparkSession, data_dir: str, *, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """As-of join each trade to the reference venue's latest trade of the same pair, without waiting for averages.

    One row per usable trade on another venue, with the reference trade's id and age and the ``deviation``
    from its price. All three are null if the reference trade is more than a minute old.
    """
    return prices.compute_trade_deviations(read_trades(spark, data_dir), venue)


def approx_weighted_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's hourly quantity-weighted median price, which is robust to erroneous trades.

    One row per hour and pair, across all venues. The result is exact: at most half of the ``volume`` lies on
    either side of ``median_price``.
    """
    return prices.compute_weighted_median_prices(read_trades(spark, data_dir))


def usd_turnover_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert turnover in all quote currencies to USD and compute each venue's hourly market share.

    Each quote currency is converted at its hourly USD rate, falling back to a cross rate through bitcoin.
    Trades with neither rate are counted as ``unvalued_trades``.
    """
    return dollars.compute_turnover_shares(read_trades(spark, data_dir))


def stablecoin_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the USD value of USDT per minute, which is needed to compare USDT-quoted and USD-quoted venues.

    Each asset that trades against both gives an implied rate. ``implied_usd`` is the median over these
    ``base_count`` assets, and ``direct_usd`` is the USDT/USD price if that pair traded.
    """
    return dollars.compute_tether_basis(read_trades(spark, data_dir))


def dollar_adjusted_deviation(
    spark: SparkSession, data_dir: str, *, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Compare USDT-quoted venues with the reference venue's USD price.

    One row per minute, base and other venue. Before ``deviation`` is computed, the USDT price is converted at
    ``usdt_rate``, the latest market-wide USDT/USD minute price, with no staleness limit.
    """
    return dollars.compute_tether_adjusted_deviations(
        read_trades(spark, data_dir), venue
    )


def signed_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow per minute from bitfinex's raw amounts, whose sign is lost in normalisation.

    One row per minute and pair, with the quantities ``bought`` and ``sold`` and the ``buy_share``. Duplicate
    frames are counted once.
    """
    return feed_health.compute_order_flow(
        read_input(spark, data_dir, "bitfinex_frames")
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's hourly realised volatility from its minute prices.

    Log returns require prices in two consecutive minutes. ``volatility`` is the square root of the sum of
    squared returns and is not annualised.
    """
    return returns.compute_hourly_volatility(read_prices(spark, data_dir))


def venue_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag return correlations between venues; a peak at a positive lag means the lower-id venue leads.

    One row per pair, venue pair and lag with at least ten samples. Lags range up to three minutes in either
    direction.
    """
    return returns.compute_lead_lag_correlations(read_prices(spark, data_dir))


def asset_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of minute returns between assets with the same quote currency.

    One row per quote and pair of base assets with returns in at least ten overlapping minutes. Only those minutes
    are used, and ``correlation`` is null if either series is constant over them.
    """
    return returns.compute_asset_correlations(
        compute_minute_prices(read_trades(spark, data_dir), PAIR_KEY)
    )


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly feed latency percentiles for each venue.

    One row per venue, arrival hour and percentile (50, 95, 99), with a rank error of at most 0.1%. Count
    and maximum are exact. Clock skew produces negative latencies when a venue's clock runs ahead.
    """
    return sketches.estimate_latency_quantiles(
        read_input(spark, data_dir, "trades"), LATENCY_PERCENTILES
    )


def approx_market_breadth(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Estimate each venue's daily and cumulative distinct counts of pairs and price levels from stored daily sketches.

    One row per venue and day. The sketches are mergeable, so cumulative counts don't require rescanning the trades;
    the standard error is under 1%.
    """
    table = Store.open(spark, store_dir).table(BREADTH_SKETCHES)
    table.replace(sketches.build_breadth_sketches(read_trades(spark, data_dir)))
    return sketches.estimate_market_breadth(table.read())


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter pairs that account for at least 2% of a venue's daily trades, with approximate counts.

    There are no false negatives, and no pair below 1% is returned. ``venue_trades`` is exact, and the error in
    ``pair_trades`` is less than 0.2% of ``venue_trades``.
    """
    return sketches.find_heavy_hitter_pairs(read_trades(spark, data_dir))
