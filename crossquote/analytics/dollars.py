"""Convert prices and turnover from other currencies, mainly tether, to USD."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from crossquote.functions.numbers import relative_gap
from crossquote.functions.tickers import BITCOIN, DOLLAR, TETHER
from crossquote.functions.times import HOUR
from crossquote.keys import PAIR_KEY
from crossquote.operators.medians import weighted_median
from crossquote.operators.prices import compute_minute_prices, compute_window_prices
from crossquote.operators.series import with_running_aggregate
from crossquote.session import materialise


def _vwap_if(condition: Column) -> Column:
    """Return the VWAP aggregate over pre-aggregated rows matching ``condition``, or null if none match."""
    return F.sum(when(condition, col("turnover"))) / F.sum(
        when(condition, col("volume"))
    )


def compute_turnover_shares(trades: DataFrame) -> DataFrame:
    """Compute hourly USD turnover and market share per venue. Quote assets convert directly, or else via bitcoin."""
    base, quote = col("base"), col("quote")
    hourly_prices = materialise(
        compute_window_prices(trades, HOUR).withColumnRenamed(
            "window_start", "hour_start"
        )
    )
    is_base = col("side") == 0
    rates = (
        hourly_prices.select("*", posexplode(array(*PAIR_KEY)).alias("side", "asset"))
        .groupBy("hour_start", "asset")
        .agg(
            _vwap_if(is_base & (quote == DOLLAR)).alias("in_dollars"),
            _vwap_if(is_base & (quote == BITCOIN)).alias("in_bitcoin"),
            _vwap_if(~is_base & (base == BITCOIN)).alias("per_bitcoin"),
        )
        .withColumnRenamed("asset", "quote")
    )
    btc_usd_rates = hourly_prices.groupBy("hour_start").agg(
        _vwap_if((base == BITCOIN) & (quote == DOLLAR)).alias("bitcoin")
    )
    usd_rate = coalesce(
        when(quote == DOLLAR, 1.0),
        "in_dollars",
        col("in_bitcoin") * col("bitcoin"),
        try_divide("bitcoin", "per_bitcoin"),
    )
    hour_total = F.sum("usd_turnover").over(Window.partitionBy("hour_start"))
    return (
        hourly_prices.join(
            rates.join(btc_usd_rates, "hour_start"), ["hour_start", "quote"]
        )
        .groupBy("hour_start", "venue")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum(when(usd_rate.isNull(), col("trade_count")).otherwise(0)).alias(
                "unvalued_trades"
            ),
            zeroifnull(F.sum(col("turnover") * usd_rate)).alias("usd_turnover"),
        )
        .withColumn("market_share", try_divide("usd_turnover", hour_total))
    )


def compute_tether_basis(trades: DataFrame) -> DataFrame:
    """Compute tether's direct USD rate and the median rate implied by assets quoted in both currencies, per minute."""
    base, quote = col("base"), col("quote")
    rates = materialise(
        compute_minute_prices(trades.filter(quote.isin(DOLLAR, TETHER)), PAIR_KEY)
        .groupBy("window_start", "base")
        .agg(
            _vwap_if(quote == DOLLAR).alias("in_dollars"),
            _vwap_if(quote == TETHER).alias("in_tether"),
        )
    )
    implied_rates = (
        rates.filter(~base.isin(DOLLAR, TETHER))
        .select(
            "window_start",
            try_divide("in_dollars", "in_tether").alias("implied"),
            lit(1).alias("bases"),
        )
        .filter(col("implied").isNotNull())
    )
    direct_rates = rates.filter(base == TETHER).select(
        "window_start", col("in_dollars").alias("direct_usd")
    )
    return (
        weighted_median(implied_rates, ["window_start"], "implied", "bases")
        .select(
            "window_start",
            col("total").cast("int").alias("base_count"),
            col("median").alias("implied_usd"),
        )
        .join(direct_rates, "window_start", "left")
    )


def compute_tether_adjusted_deviations(
    trades: DataFrame, selected_venue: str
) -> DataFrame:
    """Convert other venues' tether prices at the last traded rate and compare with ``selected_venue``'s USD price."""
    base = col("base")
    quote = col("quote")
    venue = col("venue")
    is_other_usdt = (quote == TETHER) & (venue != selected_venue)
    is_selected_usd = (quote == DOLLAR) & (venue == selected_venue)
    is_usdt_usd = (quote == DOLLAR) & (base == TETHER)
    prices = materialise(
        compute_minute_prices(
            trades.filter(is_other_usdt | is_selected_usd | is_usdt_usd)
        )
    )

    minute_rates = prices.groupBy("window_start").agg(
        _vwap_if(is_usdt_usd).alias("rate")
    )
    timestamped_rate = when(col("rate").isNotNull(), struct("window_start", "rate"))
    forward_filled_rates = (
        with_running_aggregate(minute_rates, [], "latest", "max", timestamped_rate)
        .select("window_start", col("latest.rate").alias("usdt_rate"))
        .filter(col("usdt_rate").isNotNull())
    )
    selected_prices = prices.filter(is_selected_usd).select(
        "window_start", "base", col("price").alias("own_price")
    )
    usd_price = col("price") * col("usdt_rate")
    return (
        prices.filter(is_other_usdt)
        .join(selected_prices, ["window_start", "base"])
        .join(forward_filled_rates, "window_start")
        .select(
            "window_start",
            "base",
            "venue",
            "usdt_rate",
            usd_price.alias("usd_price"),
            relative_gap(usd_price, "own_price").alias("deviation"),
        )
    )
