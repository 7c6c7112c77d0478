"""Boundary-condition tests that compare query results on small inputs with hand-computed values."""

import pytest

from crossquote.plans import audits, live, market, spreads
from crossquote.sources.inputs import ARCHIVE_SCHEMA
from tests.builders import (
    time_at,
    average_messages,
    make_df,
    trade_messages,
    trades,
    make_venues,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and drops ``base`` and ``quote`` from the result."""

    def run_query(query, **tables):
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return query(spark, str(tmp_path)).drop("base", "quote")

    return run_query


def make_pair_trades(spark, rows):
    """Build a trade archive from (minute, pair, venue, price) tuples, each with quantity 1."""
    archive_rows = [
        (n, time_at(0), time_at(minute), *pair.split("/"), *rest, 1)
        for n, (minute, pair, *rest) in enumerate(rows)
    ]
    return make_df(spark, ARCHIVE_SCHEMA, archive_rows)


def test_outage_requires_gap_over_two_minutes_and_excludes_boundary_trades(spark, run):
    venue_rows = [
        (time, "x", 1, 1) for time in (time_at(837), time_at(839), time_at(841, 1e-6))
    ]
    other_venue_rows = [
        (time, "y", 1, 1)
        for time in (
            time_at(839),
            time_at(840),
            time_at(840),
            time_at(841),
            time_at(841, 1e-6),
        )
    ]
    result_df = run(
        audits.venue_outages,
        trades=trades(
            spark, [*other_venue_rows, *venue_rows, (time_at(840), "x", 0, 1)]
        ),
    )
    assert_same_rows(result_df, [("x", time_at(839), time_at(841, 1e-6), 3)])


def test_trade_is_late_once_watermark_reaches_window_end(spark, run):
    trades_df = trades(
        spark,
        [
            (time_at(1, 30), "x", 1, 1),
            (time_at(0, 59), "x", 1, 1),
            (time_at(1), "x", 1, 1),
            (time_at(99), "x", 1, 1),
        ],
    )
    late_counts_by_delay = {0: 1, 10: 1, 30: 1, 60: 0, 120: 0, 300: 0, 900: 0}
    expected = [("x", delay, 4, count) for delay, count in late_counts_by_delay.items()]
    assert_same_rows(run(audits.watermark_delay_sweep, trades=trades_df), expected)


def test_price_drift_cutoff_is_exactly_two_minutes_after_window_start(spark, run):
    on_time_rows = [
        (time_at(1, 59.999999), "y", 1, 1),
        (time_at(0), "x", 10, 1),
        (time_at(2), "y", 1, 1),
    ]
    late_rows = [(time_at(0), "x", 30, 3), (time_at(0), "z", 7, 1)]
    result_df = run(
        audits.late_trade_price_drift, trades=trades(spark, on_time_rows + late_rows)
    )
    assert_same_rows(
        result_df, [(time_at(0), "x", 2, 1, 10, 25), (time_at(0), "z", 1, 1, None, 7)]
    )


def test_alias_requires_five_close_minutes_80_percent_match_and_no_shared_venue(
    spark, run
):
    rows = [(minute, "A/USD", "x", 100) for minute in range(10)] + [
        (0, "E/EUR", "x", 1)
    ]
    for base, close_minutes, far_minutes in (
        ("B", 8, 2),
        ("C", 7, 2),
        ("D", 4, 0),
        ("E", 10, 0),
        ("F", 5, 0),
    ):
        rows += [
            (minute, f"{base}/USD", "y", 102 if minute < close_minutes else 102.001)
            for minute in range(close_minutes + far_minutes)
        ]
    result_df = run(
        audits.ticker_alias_candidates, trades=make_pair_trades(spark, rows)
    )
    assert_same_rows(
        result_df, [("x", "A", "y", "B", 10, 8), ("x", "A", "y", "F", 5, 5)]
    )


def test_redelivery_double_counts_one_side_of_signed_sum(spark, run):
    messages_df = average_messages(
        spark,
        [(0, "x", 100), (0, "x", 100), (0, "y", 103), (0, "y", None), (1, "x", 5)],
    )
    result_df = run(
        audits.redelivery_spread_audit,
        average_messages=messages_df,
        venues=make_venues(spark, "x", "y", "z"),
    )
    assert_same_rows(
        result_df, [(time_at(0), "x y", -97, 3, 3), (time_at(0), "x z", None, None, 2)]
    )


def test_outlier_must_exceed_both_thresholds_in_hour_with_at_least_five_trades(
    spark, run
):
    prices = {
        "x": [100, 100, 100, 105, 94],
        "y": [100, 100, 100, 900],
        "z": [99, 99, 99, 101, 110, 111],
    }
    trades_df = trades(
        spark,
        [(time_at(0), venue, price, 1) for venue in prices for price in prices[venue]],
    )
    assert_same_rows(
        run(audits.outlier_trades, trades=trades_df),
        [(5, "x", 94, 100, 0.06), (15, "z", 111, 100, 0.11)],
    )


def test_candles_order_by_time_then_id_and_exclude_window_end(spark, run):
    rows = [
        (time_at(0, 30), "x", 3, 1),
        (time_at(0), "x", 2, 1),
        (time_at(0), "x", 9, 1),
        (time_at(0, 30), "x", 6, 1),
        (time_at(5), "x", 1, 4),
    ]
    first_candle = (2, 9, 2, 6, 4, 5, 4)
    last_candle = (1, 1, 1, 1, 4, 1, 1)
    merged_candle = (2, 9, 1, 1, 8, 3, 5)
    expected = [
        (width, time_at(start), "x", *candle)
        for width in (1, 5)
        for start, candle in ((0, first_candle), (5, last_candle))
    ]
    expected += [
        (60, time_at(0), "x", *merged_candle),
        (1440, time_at(-600), "x", *merged_candle),
    ]
    assert_same_rows(
        run(market.ohlcv_candles, trades=trades(spark, rows, first_id=-2)), expected
    )


def test_forward_fill_stops_after_five_minutes_or_at_last_trade(spark, run):
    trades_df = trades(
        spark,
        [
            (time_at(0), "x", 100, 1),
            (time_at(4), "y", 110, 1),
            (time_at(8), "x", 110, 1),
        ],
    )
    expected = [
        (time_at(4), "x", "y", 0.1, 4, 0),
        (time_at(5), "x", "y", 0.1, 5, 1),
        (time_at(8), "x", "y", 0, 0, 4),
    ]
    assert_same_rows(run(spreads.carried_forward_spreads, trades=trades_df), expected)


def test_quote_currency_converts_to_usd_directly_or_via_bitcoin_or_is_unpriced(
    spark, run
):
    rate_rows = [
        (0, "XBT/USD", "x", 100),
        (0, "ETH/XBT", "x", 0.5),
        (0, "XBT/EUR", "x", 25),
        (60, "USDT/USD", "x", 1),
    ]
    trade_rows = [
        (59, "A/ETH", "y", 7),
        (0, "A/EUR", "y", 100),
        (0, "A/USDT", "y", 9),
        (120, "A/EUR", "y", 1),
    ]
    expected = [
        (time_at(0), "x", 3, 0, 250, 0.25),
        (time_at(0), "y", 3, 1, 750, 0.75),
        (time_at(60), "x", 1, 0, 1, 1),
        (time_at(120), "y", 1, 1, 0, None),
    ]
    assert_same_rows(
        run(
            market.usd_turnover_share,
            trades=make_pair_trades(spark, rate_rows + trade_rows),
        ),
        expected,
    )


def test_tether_rate_applies_from_its_own_minute_without_expiry(spark, run):
    rows = [(1, "USDT/USD", "y", 0.5), (5001, "USDT/USD", "y", 2)]
    for minute, price in ((0, 200), (1, 200), (5000, 220)):
        rows += [(minute, "XBT/USD", "coinbase", 100), (minute, "XBT/USDT", "x", price)]
    result_df = run(
        market.dollar_adjusted_deviation, trades=make_pair_trades(spark, rows)
    )
    assert_same_rows(
        result_df, [(time_at(1), "x", 0.5, 100, 0), (time_at(5000), "x", 0.5, 110, 0.1)]
    )


def test_sliding_window_closes_exactly_one_minute_after_window_end(spark, run):
    trades_df = trades(
        spark,
        [
            (time_at(0, 59.999999), "x", 10, 1),
            (time_at(1), "x", 30, 3),
            (time_at(3), "x", 99, 1),
        ],
    )
    assert_same_rows(
        run(live.stream_sliding_vwap, trades=trades_df),
        [(time_at(-4), "x", 10, 1, 1), (time_at(-3), "x", 25, 4, 2)],
    )


def test_average_is_overdue_if_first_delivered_after_four_minutes(spark, run):
    messages_df = average_messages(
        spark, [(0, "x", 1), (0, "y", 1), (0, "x", 2), (1, "x", None)], first_id=240
    )
    result_df = run(audits.average_publication_delay, average_messages=messages_df)
    assert_same_rows(
        result_df,
        [("x", time_at(0), 2, 0, 211.5, 240), ("y", time_at(0), 1, 1, 241, 241)],
    )


def test_reconciliation_detects_every_discrepancy_type(spark, run):
    trade_rows = [
        (time_at(0), venue, 100, 1) for venue in ("close", "lost", "off", "blanked")
    ]
    trade_rows += [
        (time_at(0), "idle", 5, 0),
        (time_at(1), "open", 100, 1),
        (time_at(2), "open", 100, 1),
        (time_at(9), "invalid", "nan", 1),
    ]
    average_rows = [
        (0, "close", 7),
        (0, "close", 100.00000001),
        (0, "off", 100.000001),
        (0, "idle", None),
    ]
    average_rows += [(0, "blanked", 100), (0, "blanked", None), (0, "stray", 1)]
    result_df = run(
        audits.reconcile_published_averages,
        audit_trade_messages=trade_messages(spark, trade_rows),
        audit_average_messages=average_messages(spark, average_rows),
    )
    expected = [
        (time_at(0), "close", 1, 2, 100, 100.00000001, "ok"),
        (time_at(0), "idle", 1, 1, None, None, "ok"),
        (time_at(0), "lost", 1, 0, 100, None, "missing"),
        (time_at(0), "off", 1, 1, 100, 100.000001, "wrong"),
        (time_at(0), "blanked", 1, 2, 100, None, "wrong"),
        (time_at(0), "stray", 0, 1, None, 1, "orphan"),
        *[(time_at(minute), "open", 1, 0, 100, None, "pending") for minute in (1, 2)],
    ]
    assert_same_rows(result_df, expected)
