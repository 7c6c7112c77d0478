"""Build the data for the deviation chart, which compares other venues' prices with a selected venue's."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from crossquote.functions.times import MINUTE, add_minutes, floor_time
from crossquote.keys import PAIR_KEY
from crossquote.operators.relational import filter_accepted
from crossquote.operators.spreads import cross_venue_window, build_venue_pairs


def list_pair_options(symbol_lines: DataFrame, venues: DataFrame) -> DataFrame:
    """Return each venue's accepted symbol lines as ``base/quote``, numbered in sorted order."""
    venue_window = Window.partitionBy("venue").orderBy("pair_text")
    return (
        filter_accepted(symbol_lines)
        .join(venues, "venue")
        .withColumn("pair_text", concat_ws("/", *PAIR_KEY))
        .select(
            "venue",
            row_number().over(venue_window).alias("option_no"),
            "pair_text",
            "display_name",
        )
    )


def _is_pair(pair: tuple[str, str]) -> Column:
    return (col("base") == pair[0]) & (col("quote") == pair[1])


def _row_number_newest_first(*partition_cols: str) -> Column:
    """Number one pair's series points, newest first. A partition has at most one row per minute at any trade volume."""
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("window_start"))
    )


def get_pair_history(
    df: DataFrame, pair: tuple[str, str], time_col: str = "window_start"
) -> DataFrame:
    """Return one pair's rows from a stored table, such as averages or diffs, newest first."""
    return df.filter(_is_pair(pair)).drop(*PAIR_KEY).orderBy(desc(time_col))


def build_pair_series(
    averages: DataFrame, diffs: DataFrame, pair: tuple[str, str]
) -> DataFrame:
    """Union one pair's averages and diffs into a ``series`` per venue and per venue pair, numbered newest first."""

    def select_points(
        df: DataFrame, table_name: str, series_col: str, amount_col: str
    ) -> DataFrame:
        pair_rows = df.filter(_is_pair(pair)).select(
            lit(table_name), series_col, "window_start", amount_col
        )
        return pair_rows.toDF("source_table", "series", "window_start", "amount")

    points = select_points(averages, "averages", "venue", "price").unionByName(
        select_points(diffs, "diffs", "venue_pair", "diff")
    )
    return points.withColumn(
        "point_no", _row_number_newest_first("source_table", "series")
    )


def build_chart_series(
    averages: DataFrame,
    diffs: DataFrame,
    venues: DataFrame,
    pair: tuple[str, str],
    selected_venue: str,
    display_offset: timedelta = timedelta(0),
) -> DataFrame:
    """Build one pair's chart from stored averages and diffs: a series for each other venue, numbered newest first."""
    matches_pair = _is_pair(pair)
    selected_prices = averages.filter(
        matches_pair & (col("venue") == selected_venue) & (col("price") != 0)
    )
    selected_is_low = col("low_venue") == selected_venue
    selected_diffs = diffs.filter(
        matches_pair & (selected_is_low | (col("high_venue") == selected_venue))
    ).select(
        "window_start",
        when(selected_is_low, col("high_venue"))
        .otherwise(col("low_venue"))
        .alias("venue"),
        when(selected_is_low, col("diff")).otherwise(-col("diff")).alias("diff"),
    )
    points = selected_diffs.join(
        selected_prices.select("window_start", "price"), "window_start"
    )
    return (
        points.withColumn("point_no", _row_number_newest_first("venue"))
        .join(venues, "venue")
        .select(
            "venue",
            add_minutes("window_start", display_offset // MINUTE).alias("display_time"),
            "display_name",
            "point_no",
            (col("diff") / col("price")).alias("deviation"),
        )
    )


def compute_all_deviations(prices: DataFrame) -> DataFrame:
    """Compute price deviations for every pair and every possible selected venue, omitting equal prices."""
    deviation_structs = [
        struct(
            col(f"{side}_venue").alias("selected_venue"),
            col(f"{other_side}_venue").alias("other_venue"),
            try_divide(
                col(f"{other_side}_price") - col(f"{side}_price"), f"{side}_price"
            ).alias("deviation"),
        )
        for side, other_side in (("low", "high"), ("high", "low"))
    ]
    return (
        build_venue_pairs(
            prices.filter(col("price").isNotNull()),
            ("window_start", *PAIR_KEY),
            ["price"],
        )
        .filter(col("low_price") != col("high_price"))
        .select(*PAIR_KEY, "window_start", inline(array(*deviation_structs)))
        .filter(col("deviation").isNotNull())
    )


def compute_venue_deviations(prices: DataFrame, selected_venue: str) -> DataFrame:
    """Compute price deviations from ``selected_venue`` for every pair."""
    price = col("price")
    selected_price = col("own_price")
    return (
        prices.withColumn(
            "own_price",
            F.max(when(col("venue") == selected_venue, price)).over(
                cross_venue_window()
            ),
        )
        .filter((price != selected_price) & (selected_price != 0))
        .select(
            *PAIR_KEY,
            "venue",
            "window_start",
            ((price - selected_price) / selected_price).alias("deviation"),
        )
    )


def downsample(deviations: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Reduce each time bucket to its first, last, min and max deviation, which is enough to draw a line chart."""
    return deviations.groupBy(
        *PAIR_KEY,
        "venue",
        floor_time("window_start", bucket_width).alias("bucket_start"),
    ).agg(
        count("*").alias("point_count"),
        min_by("deviation", "window_start").alias("first_deviation"),
        max_by("deviation", "window_start").alias("last_deviation"),
        F.min("deviation").alias("min_deviation"),
        F.max("deviation").alias("max_deviation"),
    )


def pivot_prices_by_venue(prices: DataFrame, venue_ids: tuple[str, ...]) -> DataFrame:
    """Pivot to one row per minute and pair, with a price column for each of ``venue_ids``."""
    price_cols = [
        F.max(when(col("venue") == venue, col("price"))).alias(venue)
        for venue in venue_ids
    ]
    return (
        prices.filter(col("venue").isin(*venue_ids) & col("price").isNotNull())
        .groupBy("window_start", *PAIR_KEY)
        .agg(*price_cols, count("*").cast("int").alias("venue_count"))
    )
