"""Tests for the time, number, ticker and JSON column expressions. Malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, parse_json

from crossquote.functions import json_values, numbers, tickers, times
from tests.builders import make_df
from tests.compare import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that ``column_fn`` maps each key of ``cases``, typed as ``sql_type``, to its value."""

    def assert_cases(column_fn, sql_type, cases):
        results = collect_rows(
            make_df(spark, f"x {sql_type}", [(key,) for key in cases]).select(
                column_fn(col("x"))
            )
        )
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_parse_number_is_strict(check):
    valid = {"1": 1.0, "+2.50": 2.5, "-3": -3.0, "1e-07": 1e-7, "4.9E-5": 4.9e-5}
    invalid = [
        None,
        "",
        " 1",
        "1\n",
        "nan",
        "Infinity",
        "1e999",
        ".5",
        "5.",
        "1d",
        "0x1p3",
        "١",
    ]
    check(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_time_defaults_to_utc_without_explicit_offset(check):
    valid = {
        "2020-01-31 10:00:00": datetime(2020, 1, 31, 10),
        "2020-01-31T10:00:00.5Z": datetime(2020, 1, 31, 10, 0, 0, 500_000),
        "2020-01-31 10:00:00.000001+05:30": datetime(2020, 1, 31, 4, 30, 0, 1),
        "2020-02-29 23:00:00-01:00": datetime(2020, 3, 1),
    }
    invalid = [
        None,
        "2021-02-29 10:00:00",
        "2020-01-31 24:00:00",
        "2020-01-31",
        "2020-1-31 10:00:00",
        "epoch",
    ]
    check(times.parse_time, "string", valid | dict.fromkeys(invalid))


def test_format_instant_omits_zero_fractional_seconds(check):
    cases = {
        datetime(2023, 11, 5, 4, 15): "2023-11-05 04:15:00+00:00",
        datetime(2020, 1, 31, 10, 0, 0, 120_000): "2020-01-31 10:00:00.120000+00:00",
        datetime(1969, 12, 31, 23, 59, 59, 1): "1969-12-31 23:59:59.000001+00:00",
    }
    check(times.format_instant, "timestamp", cases)


def test_windows_and_days_are_floored_in_utc_including_before_epoch(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    midnight = datetime(2020, 1, 1)
    hour_cases = {pre_epoch: datetime(1969, 12, 31, 23), midnight: midnight}
    check(lambda time: times.floor_time(time, times.HOUR), "timestamp", hour_cases)
    check(
        times.utc_day,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), midnight: date(2020, 1, 1)},
    )


def test_epoch_conversion_preserves_precision_and_returns_null_on_overflow(check):
    valid = {
        "1580464800.000001": datetime(2020, 1, 31, 10, 0, 0, 1),
        "1.5804648e9": datetime(2020, 1, 31, 10),
    }
    check(
        times.from_epoch_seconds, "string", valid | dict.fromkeys(["1e30", " 1", "nan"])
    )
    check(
        times.from_epoch_millis,
        "bigint",
        {1: datetime(1970, 1, 1, 0, 0, 0, 1000), 2**62: None},
    )


def test_rounding_removes_floating_point_noise_and_negative_zero(check):
    check(
        numbers.rounded,
        "double",
        {0.1 + 0.2: 0.3, 1.005 - 1: 0.005, 6e-10: 1e-9, math.inf: math.inf, None: None},
    )
    check(
        numbers.rounded,
        "double",
        {2**-10: 0.000976563, -(2**-10): -0.000976563, 1e300: 1e300},
    )
    check(
        lambda ratio: numbers.rounded(ratio).cast("string"), "double", {-1e-16: "0.0"}
    )


def test_median_of_sorted_array(check):
    check(
        numbers.sorted_median,
        "array<double>",
        {(): None, (1.0,): 1.0, (1.0, 2.0): 1.5, (1.0, 2.0, 9.0): 2.0},
    )


def test_usd_is_normalised_to_usdt_only_for_hitbtc(check):
    common_cases = {"BTC": "XBT", "DOGE": "XDG", "btc": "btc", "DSH": "DSH", None: None}
    check(
        lambda ticker: tickers.normalise_ticker(ticker, lit("kraken")),
        "string",
        common_cases | {"USD": "USD"},
    )
    check(
        lambda ticker: tickers.normalise_ticker(ticker, lit("hitbtc")),
        "string",
        common_cases | {"USD": "USDT"},
    )


def test_six_character_bitfinex_symbols_split_in_half(check):
    valid = {
        "BTCUSD": ["BTC", "USD"],
        "DOGE:USD": ["DOGE", "USD"],
        "AB:CDE": ["AB:", "CDE"],
    }
    invalid = dict.fromkeys(["DOGEUSD", "A:B:C", ":USD", "", None])
    check(
        lambda symbol: tickers.split_symbol(symbol, "bitfinex"),
        "string",
        valid | invalid,
    )


def test_json_extraction_returns_null_on_type_mismatch(check):
    null_cases = dict.fromkeys(['"7"', "7", "7.5", "true", "null", "[7]", '{"a": 7}'])
    check(
        lambda text: json_values.string_at(parse_json(text)),
        "string",
        null_cases | {'"7"': "7"},
    )
    check(
        lambda text: json_values.integer_at(parse_json(text), "$"),
        "string",
        null_cases | {"7": 7},
    )
