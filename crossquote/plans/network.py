"""Asset conversion queries over the graph of traded pairs."""

from pyspark.sql import DataFrame, SparkSession

from crossquote.analytics import conversions
from crossquote.functions.times import HOUR
from crossquote.operators.prices import compute_window_prices
from crossquote.plans.loading import read_prices, read_trades


def triangular_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each direct price with the cross rate through a third currency on the same venue.

    One row per minute, venue and asset triple with prices for base/via, via/quote and base/quote. Pairs are
    used as listed and never inverted.
    """
    return conversions.compute_triangular_gaps(read_prices(spark, data_dir))


def convertible_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each venue's assets into connected components and flag those convertible to USD.

    One row per venue and asset. A component contains all assets reachable through the venue's traded pairs
    and is labelled with its first ticker. ``has_dollar`` also counts USDT.
    """
    return conversions.find_asset_components(read_trades(spark, data_dir))


def usd_valuation_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily USD value along its shortest path of traded pairs.

    One row per day and asset, with its ``hops`` to USD and the ``next_asset`` on the path, chosen by highest
    trade count. Assets with no path to USD have nulls.
    """
    return conversions.find_valuation_routes(read_trades(spark, data_dir))


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's best hourly USD rate using up to four conversions.

    One row per hour and asset, with the best ``route`` across all venues and the single-conversion rate
    ``direct_usd``. Routes never revisit an asset, and fees are ignored.
    """
    rates = conversions.find_best_usd_rates(
        compute_window_prices(read_trades(spark, data_dir), HOUR)
    )
    return rates.withColumnRenamed("window_start", "hour_start")


def arbitrage_cycles(
    spark: SparkSession, data_dir: str, *, min_yield: float = 1.005
) -> DataFrame:
    """Find each minute's most profitable cross-venue arbitrage cycles that start and end in USD.

    One row per minute and number of ``legs`` (two to four) whose best ``route`` has a gross return above
    ``min_yield``. Fees and trade sizes are ignored.
    """
    return conversions.find_arbitrage_cycles(read_prices(spark, data_dir), min_yield)


def asset_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each venue's assets by PageRank over its graph of traded pairs.

    One row per venue and asset. Edges are weighted by trade count, and each venue's scores sum
    to one.
    """
    return conversions.compute_asset_pagerank(read_trades(spark, data_dir))


def consistent_asset_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one consistent USD value per asset to all prices in each hour.

    One row per hour and asset connected to USD by a path of listings. The values are the best fit to the
    log prices, weighted by trade count.
    """
    usd_values = conversions.fit_usd_values(read_trades(spark, data_dir), HOUR)
    return usd_values.withColumnRenamed("window_start", "hour_start")
