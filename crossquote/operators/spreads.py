"""Cross-venue price comparisons for the same pair and minute.

Every input has one row per minute and listing. Group size is therefore bounded by the number of
venues regardless of trade count, and a single shuffle covers all venue combinations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    posexplode,
    sort_array,
    struct,
    when,
)

from crossquote.functions.numbers import relative_gap
from crossquote.keys import LISTING_KEY, PAIR_KEY, SPREAD_KEY, VENUE_PAIR_KEY


def cross_venue_window() -> WindowSpec:
    """Return a window over all venues, partitioned by minute and pair."""
    return Window.partitionBy("window_start", *PAIR_KEY)


def filter_by_venues(df: DataFrame, venues: DataFrame | None) -> DataFrame:
    """Return the rows whose venue is in ``venues``, or all rows if ``venues`` is None."""
    return (
        df if venues is None else df.join(venues.select("venue"), "venue", "left_semi")
    )


def build_venue_pairs(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``keys`` group and venue pair, with ``low_`` and ``high_`` versions of ``value_cols``.

    The prefixes refer to the sort order of the venue ids.
    """
    fields = ("venue", *value_cols)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("venue")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.select(
            *keys,
            *fields,
            collect_list(struct(*fields)).over(preceding_window).alias("lower"),
        )
        .withColumn("low", explode("lower"))
        .select(
            *keys,
            *[col(f"low.{name}").alias(f"low_{name}") for name in fields],
            *[col(name).alias(f"high_{name}") for name in fields],
        )
    )


def compute_venue_gaps(prices: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return both prices and the ``gap`` of ``high_price`` relative to ``low_price`` per minute, pair and venue pair."""
    venue_pairs = build_venue_pairs(
        prices, ("window_start", *PAIR_KEY), ("price", *carry)
    )
    return venue_pairs.withColumn("gap", relative_gap("high_price", "low_price"))


def compute_all_spreads(prices: DataFrame) -> DataFrame:
    """Return `compute_venue_gaps` with ``diff`` in price units, which is exactly zero when ``gap`` is zero."""
    diff = when(col("gap") == 0, 0.0).otherwise(col("high_price") - col("low_price"))
    return compute_venue_gaps(prices).select(
        "window_start",
        *SPREAD_KEY,
        "low_price",
        "high_price",
        diff.alias("diff"),
        "gap",
    )


def compute_price_diffs(prices: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Compute the diffs table: ``high_price`` minus ``low_price`` for each venue pair whose prices differ.

    Prices within ``tolerance``, relative to the larger magnitude, are treated as equal.
    """
    non_null_prices = prices.select("window_start", *LISTING_KEY, "price").filter(
        col("price").isNotNull()
    )
    venue_pair = concat_ws(" ", *VENUE_PAIR_KEY)
    diff = col("high_price") - col("low_price")
    return (
        build_venue_pairs(non_null_prices, ("window_start", *PAIR_KEY), ["price"])
        .filter(
            F.abs(diff) > tolerance * greatest(F.abs("low_price"), F.abs("high_price"))
        )
        .select(
            *PAIR_KEY,
            "window_start",
            venue_pair.alias("venue_pair"),
            *VENUE_PAIR_KEY,
            diff.alias("diff"),
        )
    )


def with_other_prices(prices: DataFrame) -> DataFrame:
    """Add ``other_prices``, a sorted array of all other venues' prices for the same pair and minute."""
    quotes = collect_list(struct("venue", "price")).over(cross_venue_window())
    other_quotes = F.filter(
        "other_prices", lambda entry: entry["venue"] != col("venue")
    )
    return prices.withColumn("other_prices", quotes).withColumn(
        "other_prices", sort_array(other_quotes["price"])
    )


def build_venue_combinations(venues: DataFrame) -> DataFrame:
    """Return every unordered pair of distinct venues in the manually maintained ``venues`` table."""
    venue_ids = venues.agg(sort_array(collect_set("venue")).alias("ids"))
    indexed_venues = venue_ids.select(
        "ids", posexplode("ids").alias("position", "high_venue")
    )
    return indexed_venues.select(
        explode(F.slice("ids", 1, "position")).alias("low_venue"), "high_venue"
    )
