"""Compare venue listings with trading activity, and detect ticker collisions and aliases."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    try_add,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from crossquote.functions.numbers import PRICE_TOLERANCE, rounded
from crossquote.functions.times import MINUTE, floor_time, window_number
from crossquote.keys import LISTING_KEY, PAIR_KEY, SPREAD_KEY, VENUE_PAIR_KEY
from crossquote.operators.medians import weighted_median
from crossquote.operators.relational import join_lookup
from crossquote.operators.spreads import (
    filter_by_venues,
    build_venue_pairs,
    build_venue_combinations,
)
from crossquote.session import materialise, materialise_with_stats


def find_shared_pairs(catalogue: DataFrame, min_venues: int = 2) -> DataFrame:
    """Return the pairs listed on at least ``min_venues`` venues, with those venues' ids."""
    venues = sort_array(collect_set("venue"))
    return (
        catalogue.groupBy(*PAIR_KEY)
        .agg(
            size(venues).alias("venue_count"),
            array_join(venues, " ").alias("venue_ids"),
        )
        .filter(col("venue_count") >= min_venues)
    )


def compute_venue_overlap(
    catalogue: DataFrame, trades: DataFrame, venues: DataFrame
) -> DataFrame:
    """For each venue pair, count the pairs listed on both, and the pairs and minutes in which both traded."""
    listed_overlap = (
        build_venue_pairs(catalogue.select(*LISTING_KEY).distinct(), PAIR_KEY)
        .groupBy(*VENUE_PAIR_KEY)
        .agg(count("*").alias("listed_pairs"))
    )
    active_minutes = trades.select(
        floor_time("trade_time", MINUTE).alias("window_start"), *LISTING_KEY
    ).distinct()
    traded_overlap = (
        build_venue_pairs(
            filter_by_venues(active_minutes, venues), ("window_start", *PAIR_KEY)
        )
        .groupBy(*VENUE_PAIR_KEY)
        .agg(
            count_distinct(*PAIR_KEY).alias("traded_pairs"),
            count("*").alias("shared_minutes"),
        )
    )
    return (
        build_venue_combinations(venues)
        .join(listed_overlap, [*VENUE_PAIR_KEY], "left")
        .join(traded_overlap, [*VENUE_PAIR_KEY], "left")
        .fillna(0)
    )


def classify_listing_coverage(catalogue: DataFrame, trades: DataFrame) -> DataFrame:
    """Classify listings as ``active``, ``silent`` (listed but never traded) or ``unlisted`` (traded but not listed)."""
    listings = (
        catalogue.select(*LISTING_KEY).distinct().withColumn("is_listed", lit(True))
    )
    trade_stats = trades.groupBy(*LISTING_KEY).agg(
        count("*").alias("trades"), F.max("trade_time").alias("last_trade_time")
    )
    coverage = (
        when(col("trades").isNull(), "silent")
        .when(col("is_listed"), "active")
        .otherwise("unlisted")
    )
    return listings.join(trade_stats, [*LISTING_KEY], "full").select(
        *LISTING_KEY,
        coverage.alias("coverage"),
        zeroifnull("trades").alias("trade_count"),
        "last_trade_time",
    )


def _price_ratio() -> Column:
    return try_divide(
        greatest("low_price", "high_price"), least("low_price", "high_price")
    )


def find_ticker_collisions(
    gaps: DataFrame, min_ratio: float = 1.2, min_minutes: int = 3
) -> DataFrame:
    """Find pairs whose median price ratio between two venues is too high for the ticker to be the same asset."""
    ratios = materialise(
        gaps.select(*SPREAD_KEY, _price_ratio().alias("ratio"), lit(1).alias("minutes"))
    )
    # Prefilter before sorting: the median can only reach the threshold if at least half of the ratios do.
    high_ratio_count = count_if(col("ratio") >= min_ratio - PRICE_TOLERANCE)
    candidates = (
        ratios.groupBy(*SPREAD_KEY)
        .agg((2 * high_ratio_count >= count("*")).alias("possible"))
        .filter("possible")
    )
    medians = weighted_median(
        materialise(ratios.join(candidates, [*SPREAD_KEY], "left_semi")),
        SPREAD_KEY,
        "ratio",
        "minutes",
    )
    summary = medians.select(
        *SPREAD_KEY,
        col("total").alias("shared_minutes"),
        rounded("median").alias("median_ratio"),
    )
    return summary.filter(
        (col("shared_minutes") >= min_minutes) & (col("median_ratio") >= min_ratio)
    )


def _prefix_columns(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in columns})


def find_alias_candidates(
    prices: DataFrame,
    max_ratio: float = 1.02,
    min_minutes: int = 5,
    min_percent: int = 80,
    block_size: int = 200,
) -> DataFrame:
    """Find listings with different bases on different venues whose prices are consistently within ``max_ratio``.

    Prices are bucketed into logarithmic bands as wide as that ratio, and only the same or adjacent bands
    are compared. Bands with more than ``block_size`` listings are salted into blocks to limit join skew.
    Shared minutes are then counted only for the few remaining candidates.
    """
    prices = materialise(prices.select("window_start", *LISTING_KEY, "price"))
    base_venues = collect_set("venue").over(Window.partitionBy("base"))
    listing_stats = (
        prices.groupBy(*LISTING_KEY).count().withColumn("homes", base_venues)
    )
    banded_prices = join_lookup(
        prices,
        listing_stats.filter(col("count") >= min_minutes).drop("count"),
        LISTING_KEY,
    ).withColumn(
        "band", floor(log("price") / math.log(max_ratio + 2 * PRICE_TOLERANCE))
    )
    replicated_prices = banded_prices.withColumn(
        "band", explode(array(*[try_add("band", lit(offset)) for offset in (-1, 0, 1)]))
    )

    band_keys = ["window_start", "quote", "band"]
    num_blocks = coalesce("blocks", lit(1))
    skewed_bands = materialise_with_stats(
        banded_prices.groupBy(*band_keys)
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    low = banded_prices.join(skewed_bands, band_keys, "left").withColumn(
        "block", pmod(xxhash64("base", "venue"), num_blocks)
    )
    high = replicated_prices.join(skewed_bands, band_keys, "left").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    side_cols = ("base", "venue", "price", "homes")
    candidate_keys = ["quote", "low_venue", "low_base", "high_venue", "high_base"]
    candidates = (
        _prefix_columns(low, "low", *side_cols)
        .join(_prefix_columns(high, "high", *side_cols), [*band_keys, "block"])
        .filter(
            (col("low_venue") < col("high_venue"))
            & ~arrays_overlap("low_homes", "high_homes")
        )
        .filter(rounded(_price_ratio()) <= max_ratio)
        .groupBy(*candidate_keys)
        .agg(count("*").alias("close_minutes"))
        .filter(col("close_minutes") >= min_minutes)
    )

    minute_index = window_number("window_start", MINUTE)
    minute_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(minute_index, lit(64)).cast("int")
    )
    bitmaps = prices.groupBy(
        *LISTING_KEY, shiftright(minute_index, 6).alias("block")
    ).agg(bit_or(minute_bit).alias("bits"))
    return (
        candidates.join(
            _prefix_columns(bitmaps, "low", "base", "venue", "bits"),
            ["quote", "low_venue", "low_base"],
        )
        .join(
            _prefix_columns(bitmaps, "high", "base", "venue", "bits"),
            ["quote", "high_venue", "high_base", "block"],
        )
        .groupBy(*candidate_keys, "close_minutes")
        .agg(
            F.sum(bit_count(col("low_bits").bitwiseAND(col("high_bits")))).alias(
                "shared_minutes"
            )
        )
        .filter(100 * col("close_minutes") >= min_percent * col("shared_minutes"))
        .select(*candidate_keys, "shared_minutes", "close_minutes")
    )
