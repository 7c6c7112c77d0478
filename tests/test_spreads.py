"""Tests for minute prices, cross-venue spreads and chart series against hand-calculated expected values."""

import pytest

from crossquote.analytics.best_venue import compute_arbitrage_profits
from crossquote.analytics.charts import (
    compute_all_deviations,
    build_chart_series,
    compute_venue_deviations,
    get_pair_history,
)
from crossquote.functions.times import HOUR
from crossquote.operators.prices import compute_minute_prices
from crossquote.operators.spreads import (
    compute_all_spreads,
    filter_by_venues,
    compute_price_diffs,
)
from tests.builders import time_at, make_df, make_prices, trades, make_venues
from tests.compare import assert_same_rows, collect_rows


def test_minute_price_is_volume_weighted_and_null_for_zero_volume(spark):
    rows = [
        (time_at(0), "x", 100, 1),
        (time_at(0, 59.999999), "x", 110, 3),
        (time_at(1), "x", 5, 2),
        (time_at(1), "x", 7, -2),
    ]
    averages_df = compute_minute_prices(trades(spark, rows)).select(
        "window_start", "price", "trade_count"
    )
    assert_same_rows(averages_df, [(time_at(0), 107.5, 2), (time_at(1), None, 2)])


@pytest.mark.parametrize(
    ("quotes", "expected"),
    [
        ({"y": 103, "x": 100}, [("x y", 3)]),
        ({"x": 100, "y": 100}, []),
        ({"x": 100}, []),
        ({"x": 100, "y": None}, []),
        ({"x": 4, "y": 2, "z": 0}, [("x y", -2), ("x z", -4), ("y z", -2)]),
    ],
)
def test_price_diffs_follow_venue_sort_order_and_skip_equal_prices(
    spark, quotes, expected
):
    diffs_df = compute_price_diffs(
        make_prices(spark, [(0, *quote) for quote in quotes.items()])
    )
    assert_same_rows(diffs_df.select("venue_pair", "diff"), expected)


def test_price_diffs_can_be_filtered_to_two_venues(spark):
    prices_df = make_prices(spark, [(0, "x", 1), (0, "x_us", 2), (0, "z", 4)])
    assert collect_rows(
        compute_price_diffs(
            filter_by_venues(prices_df, make_venues(spark, "x", "z"))
        ).select("venue_pair", "diff")
    ) == [("x z", 3)]


def test_spreads_ignore_floating_point_error(spark):
    prices_df = make_prices(spark, [(0, "x", 0.3), (0, "y", 0.1 + 0.2)])
    assert compute_price_diffs(prices_df, tolerance=1e-9).isEmpty()
    assert collect_rows(compute_all_spreads(prices_df).select("diff", "gap")) == [
        (0, 0)
    ]


def test_chart_implementations_agree_regardless_of_venue_sort_order(spark):
    selected_rows = [(1, "k", 10), (2, "k", 10), (4, "k", None), (5, "k", 0)]
    other_rows = [
        (1, "b", 12),
        (1, "z", 10),
        (2, "b", 11),
        (2, "z", 5),
        (3, "b", 1),
        (4, "b", 2),
        (5, "b", 2),
    ]
    averages_df = make_prices(spark, selected_rows + other_rows)

    chart_df = build_chart_series(
        averages_df,
        compute_price_diffs(averages_df),
        make_venues(spark, "b", "k", "z"),
        ("XBT", "USD"),
        "k",
        -5 * HOUR,
    )
    assert_same_rows(
        chart_df,
        [
            ("b", time_at(-298), "B", 1, 0.1),
            ("b", time_at(-299), "B", 2, 0.2),
            ("z", time_at(-298), "Z", 1, -0.5),
        ],
    )

    expected = [(time_at(1), "b", 0.2), (time_at(2), "b", 0.1), (time_at(2), "z", -0.5)]
    assert_same_rows(
        compute_venue_deviations(averages_df, "k").select(
            "window_start", "venue", "deviation"
        ),
        expected,
    )
    precomputed_df = compute_all_deviations(averages_df).filter("selected_venue = 'k'")
    assert_same_rows(
        precomputed_df.select("window_start", "other_venue", "deviation"), expected
    )


def test_pair_history_is_sorted_newest_first_and_empty_for_unknown_pair(spark):
    averages_df = make_prices(spark, [(0, "x", 1), (2, "x", 3), (1, "x", 2)])
    assert collect_rows(get_pair_history(averages_df, ("XBT", "USD"))) == [
        (time_at(2), "x", 3),
        (time_at(1), "x", 2),
        (time_at(0), "x", 1),
    ]
    assert get_pair_history(averages_df, ("USD", "XBT")).isEmpty()


def test_arbitrage_deducts_fees_on_both_legs_and_uses_minimum_volume(spark):
    rows = [
        (time_at(0), "x", 110, 5),
        (time_at(0), "y", 100, 2),
        (time_at(1), "x", 100, 1),
        (time_at(1), "y", 102, 1),
    ]
    fees_df = make_df(
        spark, "venue string, fee_rate double", [("x", 0.01), ("y", 0.02)]
    )
    profits_df = compute_arbitrage_profits(
        compute_minute_prices(trades(spark, rows)), fees_df
    )
    assert_same_rows(
        profits_df.select("buy_venue", "sell_venue", "volume", "profit"),
        [("y", "x", 2, 2 * (108.9 - 102))],
    )
