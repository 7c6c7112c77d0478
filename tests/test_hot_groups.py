"""Test that skew-handling operators match a pure-Python reference, with and without splitting oversized groups.

Each operator runs with its default size limits and with limits low enough to treat the small input as a hot group.
"""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest

from crossquote.analytics.listings import find_alias_candidates
from crossquote.functions.times import MINUTE, SECOND
from crossquote.keys import PAIR_KEY
from crossquote.operators.asof import asof_join
from crossquote.operators.correlations import compute_correlation_matrices
from crossquote.operators.matches import find_higher_price_matches
from crossquote.operators.medians import weighted_median
from tests.builders import time_at, make_df, trades
from tests.compare import assert_same_rows


def generate_skewed_trades(seconds: int) -> list[tuple]:
    """Generate trades where a third are duplicates, a third fall within three seconds and the rest span ``seconds``."""
    rng = random.Random(5)

    def generate_trade(span_seconds):
        time = time_at(0, rng.randrange(span_seconds) + rng.choice([0, 0, 1e-6, 0.5]))
        return time, rng.choice("xyz"), rng.choice([100, 100.4, 100.5, 101, 102]), 1

    return (
        [(time_at(0, 1), "y", 100.5, 1)] * 150
        + [generate_trade(3) for _ in range(150)]
        + [generate_trade(seconds) for _ in range(150)]
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_quiet_cell": 1000}, {"max_quiet_cell": 4, "tile_side": 25}]
)
def test_higher_price_matches(spark, limits):
    rows = generate_skewed_trades(seconds=80)
    expected = []
    for trade_id, (time, venue, price, _) in enumerate(rows, 1):
        candidates = [
            row
            for row in rows
            if time <= row[0] <= time + 2 * SECOND and row[1] != venue
        ]
        if higher_prices := [
            row[2] for row in candidates if round(row[2] / price, 9) >= 1.005
        ]:
            expected.append((trade_id, time, len(higher_prices), max(higher_prices)))

    result_df = find_higher_price_matches(
        trades(spark, rows), 2 * SECOND, 1.005, **limits
    )
    assert_same_rows(
        result_df.select("trade_id", "trade_time", "match_count", "best_price"),
        expected,
    )


@pytest.mark.parametrize("limits", [{}, {"max_slice_rows": 7}])
def test_asof_join(spark, limits):
    rows = generate_skewed_trades(seconds=4000) + [
        (time_at(99), "x", 1, 1),
        (time_at(100), "y", 1, 1),
        (time_at(100, 1e-6), "y", 1, 1),
    ]
    right_rows = [
        (time, trade_id)
        for trade_id, (time, venue, *_) in enumerate(rows, 1)
        if venue == "x"
    ]
    expected = [
        (
            trade_id,
            max(
                (row for row in right_rows if time - MINUTE <= row[0] <= time),
                default=(None, None),
            )[1],
        )
        for trade_id, (time, venue, *_) in enumerate(rows, 1)
        if venue != "x"
    ]

    trades_df = trades(spark, rows)
    left_df = trades_df.filter("venue <> 'x'")
    right_df = trades_df.filter("venue = 'x'")
    joined_df = asof_join(
        left_df,
        right_df,
        PAIR_KEY,
        "trade_time",
        ["trade_id"],
        MINUTE,
        "trade_id",
        **limits,
    )
    assert_same_rows(
        joined_df.select("trade_id", joined_df["latest.trade_id"].alias("mark")),
        expected,
    )


@pytest.mark.parametrize("limits", [{}, {"max_sorted_rows": 2}])
def test_weighted_median(spark, limits):
    rng = random.Random(5)
    groups = {
        "wide": [(rng.lognormvariate(0, 5), rng.randint(1, 9)) for _ in range(300)],
        "narrow": [(1000 + rng.random() / 100, 1) for _ in range(300)],
        "evenly split": [(1, 2), (2, 3), (50, 5)],
        "mostly zero": [(0, 9), (3, 1)],
        "half zero": [(0, 1), (3, 1)],
        "single": [(7, 1)],
    }
    expected = []
    for key, levels in groups.items():
        values = [value for value, weight in levels for _ in range(weight)]
        expected.append((key, statistics.median(values), len(values)))

    rows = [(key, *level) for key, levels in groups.items() for level in levels]
    input_df = make_df(spark, "key string, price double, size bigint", rows)
    assert_same_rows(
        weighted_median(input_df, ["key"], "price", "size", **limits), expected
    )


@pytest.mark.parametrize("limits", [{}, {"block_members": 3, "span_minutes": 16}])
def test_correlation_matrices(spark, limits):
    rng = random.Random(5)
    series = defaultdict(dict)
    for minute in range(60):
        series["steady"][minute] = 0.001
        series["steps once"][minute] = 0.001 if minute < 8 else 0.003
        if minute >= 8:
            series["starts after the step"][minute] = round(rng.gauss(0, 0.01), 9)
        for member in rng.sample("ABCDEFG", 3):
            series[member][minute] = round(rng.gauss(0.5, 0.001), 9)
    expected = []
    for first, second in combinations(sorted(series), 2):
        shared_minutes = sorted(series[first].keys() & series[second].keys())
        aligned_series = [
            [series[member][minute] for minute in shared_minutes]
            for member in (first, second)
        ]
        if len(shared_minutes) >= 10:
            both_have_variance = all(len(set(values)) > 1 for values in aligned_series)
            expected.append(
                (
                    "USD",
                    first,
                    second,
                    len(shared_minutes),
                    (
                        statistics.correlation(*aligned_series)
                        if both_have_variance
                        else None
                    ),
                )
            )

    rows = [
        ("USD", member, time_at(minute), value)
        for member in series
        for minute, value in series[member].items()
    ]
    rows += [("EUR", "alone", time_at(minute), minute / 100) for minute in range(60)]
    input_df = make_df(
        spark, "quote string, base string, window_start timestamp, move double", rows
    )
    assert_same_rows(
        compute_correlation_matrices(input_df, "quote", "base", "move", 10, **limits),
        expected,
    )


@pytest.mark.parametrize("limits", [{}, {"block_size": 4}])
def test_alias_candidates_in_hot_price_band(spark, limits):
    rng = random.Random(7)
    series = {
        (rng.choice("wxyz"), f"coin {rng.randrange(30)}"): {
            minute: rng.choice([1, 1, 1.01, 1.02, 1.03])
            for minute in rng.sample(range(12), rng.randint(3, 12))
        }
        for _ in range(50)
    }
    expected = []
    for left, right in combinations(sorted(series), 2):
        price_pairs = [
            sorted((series[left][minute], series[right][minute]))
            for minute in series[left].keys() & series[right]
        ]
        close_minutes = sum(
            round(high_price / low_price, 9) <= 1.02
            for low_price, high_price in price_pairs
        )
        has_shared_venue = any(
            (venue, left[1]) in series and (venue, right[1]) in series
            for venue in "wxyz"
        )
        if (
            not has_shared_venue
            and close_minutes >= 5
            and 5 * close_minutes >= 4 * len(price_pairs)
        ):
            expected.append(("USD", *left, *right, len(price_pairs), close_minutes))

    rows = [
        (time_at(minute), "USD", *listing, price)
        for listing in series
        for minute, price in series[listing].items()
    ]
    prices_df = make_df(
        spark,
        "window_start timestamp, quote string, venue string, base string, price double",
        rows,
    )
    assert expected
    assert_same_rows(find_alias_candidates(prices_df, **limits), expected)
