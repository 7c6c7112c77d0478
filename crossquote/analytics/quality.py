"""Data quality checks for trades and averages, and the downstream impact of bad records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    max_by,
    nullifzero,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from crossquote.functions.numbers import is_finite, relative_gap
from crossquote.functions.times import HOUR, floor_time, utc_day
from crossquote.keys import LISTING_KEY, PAIR_KEY, TRADE_COLS, VENUE_PAIR_KEY
from crossquote.operators.medians import weighted_median
from crossquote.operators.relational import first_failed_check, join_lookup
from crossquote.operators.spreads import filter_by_venues, build_venue_combinations
from crossquote.operators.trades import truncate_trade_time, filter_usable_trades
from crossquote.session import materialise


def with_verdict(archive: DataFrame, venues: DataFrame) -> DataFrame:
    """Add a ``verdict`` with each trade's first failed check, or ``ok``. Among duplicates, the lowest ID is the original."""
    duplicates = (
        filter_usable_trades(archive)
        .groupBy(*TRADE_COLS)
        .agg(F.min("trade_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    checks = {
        "no_time": col("trade_time").isNotNull(),
        "no_listing": (col("base") != "") & (col("quote") != "") & (col("venue") != ""),
        "unknown_venue": col("is_known"),
        "no_number": is_finite("price") & is_finite("quantity"),
        "not_positive": (col("price") > 0) & (col("quantity") > 0),
        "repeat": col("trade_id") == coalesce("original_id", "trade_id"),
    }
    return (
        join_lookup(archive, duplicates, TRADE_COLS, "left")
        .join(venues.select("venue", lit(True).alias("is_known")), "venue", "left")
        .select(
            *archive.columns,
            coalesce(first_failed_check(checks), lit("ok")).alias("verdict"),
        )
    )


def count_verdicts(checked_trades: DataFrame) -> DataFrame:
    """Count the trades returned by `with_verdict` per arrival date, venue and verdict."""
    return checked_trades.groupBy(
        utc_day("received_at").alias("received_day"),
        coalesce("venue", lit("")).alias("venue"),
        "verdict",
    ).agg(count("*").alias("trade_count"), F.min("trade_id").alias("first_trade_id"))


def compute_key_collision_losses(trades: DataFrame) -> DataFrame:
    """Compute the trades and volume lost per listing to millisecond key collisions in the trades table."""
    distinct_trades = trades.groupBy(*TRADE_COLS).agg(
        count("*").alias("copies"), F.max("trade_id").alias("trade_id")
    )
    key_stats = (
        truncate_trade_time(distinct_trades)
        .groupBy(*LISTING_KEY, "trade_time")
        .agg(
            F.sum("copies").alias("trades"),
            F.sum(col("copies") * col("quantity")).alias("volume"),
            max_by("copies", "trade_id").alias("winner_copies"),
            max_by("quantity", "trade_id").alias("winner_quantity"),
        )
    )
    return key_stats.groupBy(*LISTING_KEY).agg(
        F.sum("trades").alias("trade_count"),
        F.sum(col("trades") - 1).alias("lost_trades"),
        F.sum(col("winner_copies") - 1).alias("lost_repeats"),
        (F.sum(col("volume") - col("winner_quantity")) / F.sum("volume")).alias(
            "lost_volume_share"
        ),
        F.max("trades").alias("worst_collision"),
    )


def detect_outliers(
    trades: DataFrame,
    min_deviation: float = 0.05,
    mad_factor: float = 10.0,
    min_trades: int = 5,
) -> DataFrame:
    """Find price outliers per listing and hour using the median absolute deviation (MAD).

    An outlier's relative deviation from the median exceeds both ``min_deviation`` and ``mad_factor``
    times the relative MAD. Both medians are exact, computed over distinct prices weighted by trade
    count rather than over individual trades.
    """
    group_cols = ["hour_start", *LISTING_KEY]
    hourly = trades.withColumn("hour_start", floor_time("trade_time", HOUR))
    # The median lies within a group's price range, so groups with a narrow range cannot have outliers.
    candidate_groups = (
        hourly.groupBy(*group_cols)
        .agg(
            count("*").alias("size"),
            relative_gap(F.max("price"), F.min("price")).alias("range"),
        )
        .filter((col("size") >= min_trades) & (col("range") > min_deviation))
        .select(*group_cols)
    )
    price_counts = materialise(
        join_lookup(hourly, candidate_groups, group_cols)
        .groupBy(*group_cols, "price")
        .agg(count("*").alias("trades"))
    )
    medians = weighted_median(price_counts, group_cols, "price", "trades").select(
        *group_cols, col("median").alias("median_price")
    )

    deviation = F.abs(relative_gap("price", "median_price")).alias("distance")
    deviations = materialise(
        join_lookup(price_counts, medians, group_cols).select(
            *group_cols, "median_price", deviation, "trades"
        )
    )
    median_deviations = weighted_median(
        deviations, [*group_cols, "median_price"], "distance", "trades"
    )
    return (
        join_lookup(hourly, median_deviations, group_cols)
        .filter(deviation > greatest(lit(min_deviation), mad_factor * col("median")))
        .select("trade_id", *LISTING_KEY, "price", "median_price", deviation)
    )


def find_redelivery_errors(deliveries: DataFrame, venues: DataFrame) -> DataFrame:
    """For redelivered averages, compare the diff from a signed sum of all deliveries with the deduplicated diff."""
    group_cols = [*PAIR_KEY, "window_start"]
    venue_stats = (
        filter_by_venues(deliveries.filter(col("price").isNotNull()), venues)
        .groupBy(*group_cols, "venue")
        .agg(
            struct(
                count("*").alias("messages"),
                F.sum("price").alias("total"),
                F.min(F.abs("price")).alias("least"),
                F.max(F.abs("price")).alias("greatest"),
                max_by("price", "message_id").alias("last"),
            ).alias("seen")
        )
    )
    combinations = (
        build_venue_combinations(venues)
        .agg(collect_list(struct(*VENUE_PAIR_KEY)))
        .scalar()
    )
    paired_stats = (
        venue_stats.groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct("venue", "seen"))).alias("by_venue"),
            F.max("seen.messages").alias("most"),
        )
        .filter(col("most") > 1)
        .withColumn("combinations", combinations)
        .select(*group_cols, "by_venue", inline("combinations"))
        .withColumns(
            {
                side: try_element_at("by_venue", f"{side}_venue")
                for side in ("low", "high")
            }
        )
        .filter(greatest("low.messages", "high.messages") > 1)
    )
    magnitudes_differ = least("low.least", "high.least") < greatest(
        "low.greatest", "high.greatest"
    )
    return paired_stats.select(
        *group_cols,
        concat_ws(" ", *VENUE_PAIR_KEY).alias("venue_pair"),
        when(
            magnitudes_differ, zeroifnull("high.total") - zeroifnull("low.total")
        ).alias("summed_diff"),
        nullifzero(col("high.last") - col("low.last")).alias("clean_diff"),
        (zeroifnull("low.messages") + zeroifnull("high.messages")).alias(
            "message_count"
        ),
    )
