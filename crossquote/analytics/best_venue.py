"""Find the best venues to buy and sell each pair, and measure the cost of trading elsewhere."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from crossquote.functions.numbers import PRICE_TOLERANCE, relative_gap
from crossquote.functions.times import MINUTE, floor_time, utc_day
from crossquote.keys import LISTING_KEY, PAIR_KEY
from crossquote.operators.relational import join_lookup
from crossquote.operators.series import with_bounded_window_columns
from crossquote.operators.spreads import cross_venue_window, build_venue_pairs


def _filter_multi_venue_prices(prices: DataFrame) -> DataFrame:
    """Keep prices whose pair traded on multiple venues that minute, adding the ``lowest`` and ``highest`` price."""
    aggregates = {
        "venue_count": count("*"),
        "lowest": F.min("price"),
        "highest": F.max("price"),
    }
    with_stats = prices.withColumns(
        {name: expr.over(cross_venue_window()) for name, expr in aggregates.items()}
    )
    return with_stats.filter(col("venue_count") > 1)


def find_best_venues(prices: DataFrame) -> DataFrame:
    """Return the best buy and sell venues per pair and multi-venue minute, breaking ties by lowest venue id."""
    price = col("price")
    lowest = col("lowest")
    highest = col("highest")
    return (
        _filter_multi_venue_prices(prices)
        .groupBy("window_start", *PAIR_KEY)
        .agg(
            count("*").cast("int").alias("venue_count"),
            F.min(when(price <= lowest * (1 + PRICE_TOLERANCE), col("venue"))).alias(
                "buy_venue"
            ),
            F.min(price).alias("buy_price"),
            F.min(when(price >= highest * (1 - PRICE_TOLERANCE), col("venue"))).alias(
                "sell_venue"
            ),
            F.max(price).alias("sell_price"),
        )
        .withColumn("edge", relative_gap("sell_price", "buy_price"))
    )


def count_best_price_minutes(prices: DataFrame) -> DataFrame:
    """Count the multi-venue minutes per day in which each listing had the lowest or highest price."""
    return (
        _filter_multi_venue_prices(prices)
        .withColumn("markup", relative_gap("price", "lowest"))
        .groupBy(utc_day("window_start").alias("trade_day"), *LISTING_KEY)
        .agg(
            count("*").alias("contested_minutes"),
            count_if(col("markup") == 0).alias("cheapest_minutes"),
            count_if(relative_gap("highest", "price") == 0).alias("dearest_minutes"),
            avg("markup").alias("mean_markup"),
        )
    )


def compute_missed_savings(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum what buyers paid above the lowest price on any other venue in the same minute, per day and listing."""
    price_window = cross_venue_window().orderBy("price")
    is_cheapest = row_number().over(price_window) == 1
    min_other_price = when(is_cheapest, lead("price").over(price_window)).otherwise(
        F.min("price").over(price_window)
    )
    benchmarks = prices.select(
        "window_start", *LISTING_KEY, min_other_price.alias("rival")
    ).filter(col("rival").isNotNull())

    price = col("price")
    quantity = col("quantity")
    benchmark_price = col("rival")
    is_overpaid = price > benchmark_price * (1 + PRICE_TOLERANCE)
    return (
        join_lookup(
            trades.withColumn("window_start", floor_time("trade_time", MINUTE)),
            benchmarks,
            ["window_start", *LISTING_KEY],
        )
        .groupBy(utc_day("window_start").alias("trade_day"), *LISTING_KEY)
        .agg(
            count("*").alias("compared_trades"),
            count_if(is_overpaid).alias("overpaid_trades"),
            F.sum(price * quantity).alias("turnover"),
            F.sum(
                when(is_overpaid, (price - benchmark_price) * quantity).otherwise(0.0)
            ).alias("savings"),
        )
    )


def _with_fee_rate(prices: DataFrame, fees: DataFrame) -> DataFrame:
    """Join prices to fees, dropping venues whose ``fee_rate`` is missing or outside [0, 1]."""
    return prices.join(fees.filter(col("fee_rate").between(0, 1)), "venue")


def compute_arbitrage_profits(prices: DataFrame, fees: DataFrame) -> DataFrame:
    """Compute the potential arbitrage profit per day, pair, buy venue and sell venue.

    Each leg pays its venue's ``fee_rate`` as a fraction of its turnover. Trade size is capped at the
    smaller of the two venues' volumes in that minute. ``profit`` is in quote units.
    """
    low, high = (
        struct(
            *[
                col(f"{side}_{name}").alias(name)
                for name in ("price", "venue", "fee_rate")
            ]
        )
        for side in ("low", "high")
    )
    buy = least(low, high)
    sell = greatest(low, high)
    size = least("low_volume", "high_volume")
    cost = buy["price"] * (1 + buy["fee_rate"])
    proceeds = sell["price"] * (1 - sell["fee_rate"])
    direction_cols = [
        buy["venue"].alias("buy_venue"),
        sell["venue"].alias("sell_venue"),
    ]
    return (
        build_venue_pairs(
            _with_fee_rate(prices, fees),
            ("window_start", *PAIR_KEY),
            ("price", "volume", "fee_rate"),
        )
        .withColumn("margin", relative_gap(proceeds, cost))
        .filter(col("margin") > 0)
        .groupBy(utc_day("window_start").alias("trade_day"), *PAIR_KEY, *direction_cols)
        .agg(
            count("*").alias("profitable_minutes"),
            F.sum(size).alias("volume"),
            F.sum(size * (proceeds - cost)).alias("profit"),
            F.max("margin").alias("best_margin"),
        )
    )


def backtest_cheapest_venue(
    prices: DataFrame, fees: DataFrame, lag_minutes: int
) -> DataFrame:
    """Compare the cheapest venue after fees with the others ``lag_minutes`` later, per day, pair and venue."""
    cost = col("price") * (1 + col("fee_rate"))
    group_keys = ["window_start", *PAIR_KEY]
    offers = sort_array(collect_list(struct("venue", cost.alias("cost"))))
    markets = (
        _with_fee_rate(prices, fees)
        .groupBy(*group_keys)
        .agg(offers.alias("offers"))
        .filter(F.size("offers") > 1)
    )
    cheapest_offers = F.filter(
        "offers",
        lambda offer: offer["cost"] <= array_min("offers.cost") * (1 + PRICE_TOLERANCE),
    )
    markets = markets.withColumn("cheapest", cheapest_offers["venue"])

    def get_lagged_cheapest_venue(window: WindowSpec) -> dict[str, Column]:
        return {
            "venue": F.min(col("cheapest")[0]).over(
                window.rangeBetween(-lag_minutes, -lag_minutes)
            )
        }

    def sum_costs(for_selected_venue: bool) -> Column:
        matching_offers = F.filter(
            "offers",
            lambda offer: (offer["venue"] == col("venue")) == for_selected_venue,
        )
        return aggregate(matching_offers["cost"], lit(0.0), lambda acc, x: acc + x)

    return (
        with_bounded_window_columns(
            markets, PAIR_KEY, -lag_minutes, get_lagged_cheapest_venue
        )
        .filter(array_contains("offers.venue", col("venue")))
        .groupBy(utc_day("window_start").alias("trade_day"), *LISTING_KEY)
        .agg(
            count("*").alias("test_count"),
            count_if(array_contains("cheapest", col("venue"))).alias("still_cheapest"),
            avg(sum_costs(True) / (sum_costs(False) / (F.size("offers") - 1))).alias(
                "mean_cost_ratio"
            ),
        )
    )
