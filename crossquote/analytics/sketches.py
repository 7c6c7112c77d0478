"""Approximate aggregations using mergeable sketches, which need a single pass and fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    left,
    length,
    lit,
    percentile_approx,
    substr,
    substring_index,
    unix_micros,
    xxhash64,
)

from crossquote.functions.times import HOUR, floor_time, utc_day
from crossquote.keys import PAIR_KEY, VENUE_PAIR_KEY

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers give a standard error of 0.8% in 8 KiB.
_DISTINCT_PRECISION = 14

# Number of top-k counters; keeps the count error below 0.2% of the total.
_TRACKED_PAIRS = 2000


def _approx_percentiles(
    value: Column, percentiles: Sequence[int], field_name: str
) -> Column:
    """Aggregate approximate percentiles into an array of (``percent_level``, ``field_name``) structs."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return arrays_zip(
        lit(list(percentiles)).alias("percent_level"), estimates.alias(field_name)
    )


def estimate_gap_quantiles(gaps: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the absolute gap per venue pair, across all trading pairs and minutes."""
    return (
        gaps.groupBy(*VENUE_PAIR_KEY)
        .agg(
            count("*").alias("gap_count"),
            _approx_percentiles(F.abs("gap"), percentiles, "abs_gap").alias(
                "estimates"
            ),
        )
        .select("*", inline("estimates"))
        .select(*VENUE_PAIR_KEY, "percent_level", "gap_count", "abs_gap")
    )


def estimate_latency_quantiles(
    archive: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of trade-to-arrival latency per venue and arrival hour."""
    latency_micros = unix_micros("received_at") - unix_micros("trade_time")
    return (
        archive.filter(col("venue").isNotNull() & col("trade_time").isNotNull())
        .groupBy("venue", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("trade_count"),
            F.max(latency_micros).alias("max_delay_micros"),
            _approx_percentiles(latency_micros, percentiles, "delay_micros").alias(
                "estimates"
            ),
        )
        .select("*", inline("estimates"))
        .select(
            "venue",
            "hour_start",
            "percent_level",
            "trade_count",
            "max_delay_micros",
            "delay_micros",
        )
    )


def build_breadth_sketches(trades: DataFrame) -> DataFrame:
    """Count trades and build HyperLogLog sketches of distinct pairs and price levels per venue and day."""
    return trades.groupBy("venue", utc_day("trade_time").alias("trade_day")).agg(
        count("*").alias("trade_count"),
        hll_sketch_agg(xxhash64(*PAIR_KEY), _DISTINCT_PRECISION).alias("pair_sketch"),
        hll_sketch_agg(xxhash64(*PAIR_KEY, "price"), _DISTINCT_PRECISION).alias(
            "level_sketch"
        ),
    )


def estimate_market_breadth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the output of `build_breadth_sketches`."""
    cumulative = (
        Window.partitionBy("venue")
        .orderBy("trade_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "venue",
        "trade_day",
        "trade_count",
        hll_sketch_estimate("pair_sketch").alias("day_pairs"),
        hll_sketch_estimate("level_sketch").alias("day_levels"),
        hll_sketch_estimate(hll_union_agg("pair_sketch").over(cumulative)).alias(
            "total_pairs"
        ),
        hll_sketch_estimate(hll_union_agg("level_sketch").over(cumulative)).alias(
            "total_levels"
        ),
    )


def find_heavy_hitter_pairs(trades: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find all pairs with at least ``min_share`` of a venue's daily trades.

    The result may include false positives, but none with a share below half of ``min_share``.
    """
    if min_share < 0.01:
        raise ValueError("Shares below 1% are within the sketch's error.")
    share_threshold = 0.75 * min_share
    # The sketch counts plain strings, so encode each pair with the length of its base as a prefix.
    encoded_pair = concat(length("base").cast("string"), lit(":"), *PAIR_KEY)
    top_pairs = call_function(
        "approx_top_k", encoded_pair, lit(int(2 / min_share)), lit(_TRACKED_PAIRS)
    )
    base_length = substring_index("item", ":", 1).cast("int")
    tickers = substr("item", instr("item", ":") + 1)
    return (
        trades.groupBy("venue", utc_day("trade_time").alias("trade_day"))
        .agg(count("*").alias("venue_trades"), top_pairs.alias("frequent"))
        .select("*", inline("frequent"))
        .filter(col("count") >= share_threshold * col("venue_trades"))
        .select(
            "venue",
            "trade_day",
            left(tickers, base_length).alias("base"),
            substr(tickers, base_length + 1).alias("quote"),
            "venue_trades",
            col("count").alias("pair_trades"),
        )
    )
