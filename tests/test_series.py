"""Partitioning by day does not affect results: each operator matches a plain Python loop over a multi-day series."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crossquote.operators import series
from tests.builders import time_at, make_df
from tests.compare import assert_same_rows

MIDNIGHT_OFFSET_MINUTES = 14 * 60

_rng = random.Random(3)
# The dense series spans two full days; the sparse one has gaps at midnight and a multi-day gap.
_MINUTES_BY_KEY = {
    "dense": [
        5,
        *range(MIDNIGHT_OFFSET_MINUTES - 3, MIDNIGHT_OFFSET_MINUTES + 2 * 1440 + 2),
    ],
    "sparse": [
        0,
        1,
        3,
        MIDNIGHT_OFFSET_MINUTES - 1,
        MIDNIGHT_OFFSET_MINUTES + 1,
        MIDNIGHT_OFFSET_MINUTES + 1439,
        MIDNIGHT_OFFSET_MINUTES + 1440,
        MIDNIGHT_OFFSET_MINUTES + 9 * 1440,
    ],
}
SERIES = {
    key: {minute: _rng.uniform(-1, 1) for minute in minutes}
    for key, minutes in _MINUTES_BY_KEY.items()
}


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "key string, window_start timestamp, value double",
        [row[:3] for row in build_expected_rows(dict.get)],
    )


def build_expected_rows(reference_fn):
    return [
        (key, time_at(minute), points[minute], reference_fn(points, minute))
        for key, points in SERIES.items()
        for minute in points
    ]


@pytest.mark.parametrize("step", [-1, 1])
def test_adjacent_minutes(rows, step):
    actual = series.with_adjacent_minute(rows, ["key"], step, other="value")
    assert_same_rows(
        actual, build_expected_rows(lambda points, minute: points.get(minute + step))
    )


def test_trailing_window_is_range_based_in_minutes(rows):
    def build_trailing_sum(window):
        return {"sum": F.sum("value").over(window.rangeBetween(-5, 0))}

    actual = series.with_bounded_window_columns(rows, ["key"], -5, build_trailing_sum)
    assert_same_rows(
        actual,
        build_expected_rows(
            lambda points, minute: sum(points.get(minute - lag, 0) for lag in range(6))
        ),
    )


def test_running_aggregates_in_both_directions(rows):
    def compute_running_sum(points, current_minute):
        return sum(
            value for minute, value in points.items() if minute <= current_minute
        )

    def compute_following_max(points, current_minute):
        return max(
            (value for minute, value in points.items() if minute > current_minute),
            default=None,
        )

    assert_same_rows(
        series.with_running_aggregate(rows, ["key"], "total", "sum", "value"),
        build_expected_rows(compute_running_sum),
    )
    peaks = series.with_running_aggregate(
        rows, ["key"], "peak", "max", "value", backwards=True, inclusive=False
    )
    assert_same_rows(peaks, build_expected_rows(compute_following_max))


@pytest.mark.parametrize("half_life", [1, 10, 5000])
def test_ewma(rows, half_life):
    def compute_ewma(points, current_minute):
        weights = {
            minute: 0.5 ** ((current_minute - minute) / half_life)
            for minute in points
            if minute <= current_minute
        }
        return sum(weight * points[minute] for minute, weight in weights.items()) / sum(
            weights.values()
        )

    assert_same_rows(
        series.with_ewma(rows, ["key"], "mean", "value", half_life),
        build_expected_rows(compute_ewma),
    )


def test_consecutive_runs_are_merged_across_multiple_day_boundaries(rows):
    expected = []
    for key, points in SERIES.items():
        run_starts = [m for m in points if m - 1 not in points]
        run_ends = [m for m in points if m + 1 not in points]
        for start, end in zip(run_starts, run_ends):
            values = [points[minute] for minute in range(start, end + 1)]
            expected.append(
                (key, time_at(start), time_at(end), len(values), max(values))
            )
    assert_same_rows(
        series.find_consecutive_runs(rows, ["key"], col("value")), expected
    )
