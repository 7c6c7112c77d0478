"""Analyse the conversion graph, where assets are nodes and traded pairs are edges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    exp,
    lit,
    log,
    stack,
    try_divide,
)

from crossquote.functions.numbers import relative_gap, rounded
from crossquote.functions.tickers import DOLLAR, TETHER
from crossquote.functions.times import DAY, HOUR, utc_day
from crossquote.keys import LISTING_KEY, PAIR_KEY
from crossquote.operators.graphs.components import connected_components
from crossquote.operators.graphs.linear import fit_levels, page_rank
from crossquote.operators.graphs.paths import find_best_cycles, find_best_paths
from crossquote.operators.graphs.routes import find_shortest_routes
from crossquote.operators.prices import price_aggregates, compute_window_prices
from crossquote.operators.triangles import find_price_triangles
from crossquote.session import materialise_with_stats


def _build_conversion_edges(prices: DataFrame) -> DataFrame:
    """Build a forward and an inverse edge per price. One unit of ``node`` is worth ``rate`` units of ``neighbour``."""
    forward = ("base", "quote", "price", lit(False))
    inverse = ("quote", "base", try_divide(lit(1.0), "price"), lit(True))
    edge_cols = stack(lit(2), *forward, *inverse).alias(
        "node", "neighbour", "rate", "inverted"
    )
    return prices.select("*", edge_cols).drop(*PAIR_KEY, "price", "volume", "turnover")


def _drop_self_pairs(df: DataFrame) -> DataFrame:
    return df.filter(col("base") != col("quote"))


def _build_venue_edges(trades: DataFrame) -> DataFrame:
    """Build each venue's edges over the full history, weighted by trade count."""
    edges = _build_conversion_edges(
        trades.groupBy(*LISTING_KEY).agg(*price_aggregates())
    )
    return materialise_with_stats(
        edges.groupBy("venue", "node", "neighbour").agg(
            F.sum("trade_count").alias("weight")
        )
    )


def compute_triangular_gaps(prices: DataFrame) -> DataFrame:
    """Compute the ``gap`` between each price and the cross rate implied by two other pairs, per venue and minute."""
    return find_price_triangles(prices).withColumn(
        "gap", relative_gap("implied_price", "direct_price")
    )


def find_asset_components(trades: DataFrame) -> DataFrame:
    """Group each venue's assets into the connected components of its traded pairs."""
    members = connected_components(_build_venue_edges(trades), ["venue"])
    component_stats = members.groupBy("venue", "component").agg(
        count("*").alias("group_size"),
        bool_or(col("node").isin(DOLLAR, TETHER)).alias("has_dollar"),
    )
    return members.join(component_stats, ["venue", "component"]).select(
        "venue",
        col("node").alias("asset"),
        col("component").alias("group_asset"),
        "group_size",
        "has_dollar",
    )


def compute_asset_pagerank(trades: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each venue's assets, with edges weighted by trade count."""
    return page_rank(
        _build_venue_edges(_drop_self_pairs(trades)), ["venue"], damping
    ).select(
        "venue",
        col("node").alias("asset"),
        "score",
        col("degree").alias("neighbour_count"),
    )


def find_valuation_routes(trades: DataFrame) -> DataFrame:
    """Compute each asset's daily USD value along its shortest path, preferring the most traded edge at each hop."""
    daily_prices = compute_window_prices(_drop_self_pairs(trades), DAY, PAIR_KEY)
    edges = materialise_with_stats(
        _build_conversion_edges(daily_prices).withColumn(
            "quietness", -col("trade_count")
        )
    )
    routes = find_shortest_routes(
        edges,
        ["window_start"],
        DOLLAR,
        preference=["quietness", "neighbour", "inverted"],
    )
    assets = edges.select("window_start", "node").distinct()
    return assets.join(routes, ["window_start", "node"], "left").select(
        utc_day("window_start").alias("trade_day"),
        col("node").alias("asset"),
        "hops",
        col("next_node").alias("next_asset"),
        col("value").alias("usd_value"),
    )


def fit_usd_values(trades: DataFrame, window_duration: timedelta = HOUR) -> DataFrame:
    """Estimate each asset's USD value per window with a least-squares fit to the log prices of all listings."""
    edges = materialise_with_stats(
        _build_conversion_edges(
            compute_window_prices(_drop_self_pairs(trades), window_duration)
        ).select(
            "window_start",
            "node",
            "neighbour",
            log("rate").alias("difference"),
            col("trade_count").alias("weight"),
        )
    )
    listing_counts = edges.groupBy("window_start", "node").agg(
        count("*").alias("listing_count")
    )
    return (
        fit_levels(edges, ["window_start"], DOLLAR)
        .join(listing_counts, ["window_start", "node"])
        .select(
            "window_start",
            col("node").alias("asset"),
            exp("level").alias("usd_value"),
            "listing_count",
        )
    )


def find_best_usd_rates(prices: DataFrame) -> DataFrame:
    """Find the best USD rate per price window and asset, using up to four conversions across any venues."""
    return find_best_paths(
        _build_conversion_edges(prices), ["window_start"], DOLLAR
    ).select(
        "window_start",
        col("node").alias("asset"),
        col("gain").alias("best_usd"),
        col("direct_gain").alias("direct_usd"),
        array_join("route", ">").alias("route"),
    )


def find_arbitrage_cycles(prices: DataFrame, min_yield: float = 1.005) -> DataFrame:
    """Find the best USD-to-USD cycle per price window and leg count, keeping those above ``min_yield``."""
    return (
        find_best_cycles(_build_conversion_edges(prices), ["window_start"], DOLLAR)
        .filter(rounded("gain") > min_yield)
        .select(
            "window_start",
            "legs",
            col("gain").alias("best_yield"),
            array_join("route", ">").alias("route"),
        )
    )
