"""Tests for the wire format of the trade and average topics. The malformed messages are synthetic test data."""

from crossquote.keys import TRADE_COLS
from crossquote.operators.messages import (
    decode_averages,
    decode_trades,
    encode_averages,
    get_latest_averages,
)
from crossquote.plans.upkeep import replay_trades_to_topic
from crossquote.sources.layout import UNENCODABLE_TRADES
from tests.builders import time_at, average_messages, make_messages, make_prices
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

MESSAGE_KEY = "2020-01-31 10:00:00+00:00,XBT,USD,kraken"


def test_malformed_trade_message_gets_first_matching_reject_reason(spark):
    cases = [
        (None, None, "bad_key"),
        ("soon,XBT,,kraken", "1,1", "bad_key"),
        ("soon,XBT,USD", "1,1", "bad_key"),
        (MESSAGE_KEY.encode() + b"\xff", "1,1", "bad_key"),
        ("soon,XBT,USD,kraken", None, "bad_time"),
        (MESSAGE_KEY, "nan", "bad_value"),
        (MESSAGE_KEY, b"1,1,\xff", "bad_value"),
        (MESSAGE_KEY, "1,nan", "bad_number"),
    ]
    decoded = decode_trades(make_messages(spark, [case[:2] for case in cases]))
    assert collect_rows(decoded.select(*TRADE_COLS, "reject_reason")) == [
        (*[None] * 6, case[2]) for case in cases
    ]


def test_extra_fields_are_ignored_and_strings_are_not_normalised(spark):
    decoded = decode_trades(
        make_messages(
            spark, [("2020-01-31T10:00:00Z,BTC, usd,kraken,,more", "1e-07,-2,")]
        )
    )
    assert collect_rows(decoded.select(*TRADE_COLS, "reject_reason")) == [
        (time_at(0), "BTC", " usd", "kraken", 1e-7, -2.0, None)
    ]


def test_averages_round_trip_exactly(spark):
    averages = make_prices(
        spark,
        [(0, "x", 0.1 + 0.2), (1, "x", None), (2, "x", 5e-324), (3, "x", -1.7e308)],
    )
    decoded = decode_averages(encode_averages(averages).select("msg_key", "msg_value"))
    assert collect_rows(decoded.select(*averages.columns)) == collect_rows(averages)


def test_latest_valid_message_is_kept_even_with_null_price(spark):
    messages = average_messages(
        spark,
        [(0, "x", 1), (0, "x", 2), (0, "x", "nan"), (0, "y", 3), (0.5, "y", None)],
    )
    assert_same_rows(
        get_latest_averages(messages).select("venue", "price"), [("x", 2), ("y", None)]
    )


def test_replayed_archive_round_trips_exactly(spark, data_dir, store):
    published = replay_trades_to_topic(spark, data_dir, store_dir=store.root)
    encodable = fetch_sql_rows(
        data_dir,
        f"""SELECT trade_id, {", ".join(TRADE_COLS)} FROM complete_trades
            WHERE '' NOT IN (base, quote, venue) AND NOT contains(base || quote || venue, ',')""",
    )
    assert sorted(
        collect_rows(decode_trades(published).select("trade_id", *TRADE_COLS))
    ) == sorted(encodable)

    [(archived_count,)] = fetch_sql_rows(data_dir, "SELECT count(*) FROM trades")
    assert store.dataset(UNENCODABLE_TRADES).read().count() == archived_count - len(
        encodable
    )
    assert replay_trades_to_topic(spark, data_dir, store_dir=store.root).count() == len(
        encodable
    )
