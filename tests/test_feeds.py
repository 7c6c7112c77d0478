"""Tests for symbol lists, normalisers and the ingest job. All frames, including malformed ones, are synthetic."""

import json

import pytest

from crossquote.functions.times import MINUTE
from crossquote.keys import TRADE_COLS
from crossquote.operators.feeds import FEEDS, normalise
from crossquote.plans.audits import feed_reject_report
from crossquote.plans.ingestion import (
    ingest_bitfinex_feed,
    load_symbol_catalogue,
    recover_unlisted_trades,
)
from crossquote.sources.inputs import INPUT_SCHEMAS
from crossquote.sources.layout import BAD_FRAMES, SYMBOL_LINE_ISSUES, TRADE_TOPIC
from crossquote.streaming.deployment import Deployment
from tests.builders import time_at, make_df
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

EPOCH_MILLIS = 1_580_464_800_250


def build_frames_df(spark, feed, rows):
    return make_df(
        spark,
        INPUT_SCHEMAS[f"{feed}_frames"],
        [(n, time_at(0), *row) for n, row in enumerate(rows)],
    )


def get_parse_results(spark, feed, rows):
    """Return each candidate trade's reject reason, or its six fields if valid, in arrival order."""
    catalogue_rows = [
        ("binance_us", "BTCUSD", "XBT", "USD"),
        ("hitbtc", "BTCUSD", "XBT", "USDT"),
    ]
    catalogue_df = make_df(
        spark, "venue string, symbol string, base string, quote string", catalogue_rows
    )
    normalised_df = normalise(
        feed, build_frames_df(spark, feed, rows), catalogue_df
    ).orderBy("frame_id", "part_no")
    return [
        row[0] or row[1:]
        for row in collect_rows(normalised_df.select("reject_reason", *TRADE_COLS))
    ]


def build_match_message(**overrides):
    fields = {
        "type": "match",
        "time": "2020-01-31T10:00:00Z",
        "price": "9.50",
        "size": "2",
        "product_id": "BTC-USD",
    }
    return (json.dumps(fields | overrides),)


def test_binance_resolves_symbols_per_site(spark):
    def build_payload(**overrides):
        return json.dumps(
            {
                "data": {
                    "t": 7,
                    "T": EPOCH_MILLIS,
                    "s": "BTCUSD",
                    "p": "9.50",
                    "q": "1e-07",
                }
                | overrides
            }
        )

    rows = [
        ("us", build_payload()),
        ("com", build_payload()),
        ("eu", build_payload()),
        ("us", build_payload(T=None)),
        ("us", build_payload(p=9.5)),
    ]
    assert get_parse_results(spark, "binance", [*rows, ("us", '{"result": null}')]) == [
        (time_at(0, 0.25), "XBT", "USD", "binance_us", "9.50", "1e-07"),
        "unknown_symbol",
        "unknown_site",
        "bad_time",
        "bad_number",
    ]


def test_bitfinex_strips_amount_sign_and_symbol_prefix(spark):
    sell_trade = {
        "mts": EPOCH_MILLIS,
        "price": 9.5,
        "amount": -2.0,
        "symbol": "tDOGE:BTC",
    }
    rows = [
        ("new_trade", sell_trade),
        ("past_trade", sell_trade),
        ("new_trade", sell_trade | {"price": float("inf")}),
    ]
    assert get_parse_results(spark, "bitfinex", rows) == [
        (time_at(0, 0.25), "XDG", "XBT", "bitfinex", "9.5", "2.0"),
        "bad_number",
    ]


def test_coinbase_accepts_only_well_formed_match_messages(spark):
    (valid_payload,) = build_match_message()
    rows = [
        build_match_message(),
        build_match_message(type="last_match"),
        build_match_message(product_id="BTC"),
        (None,),
        (valid_payload[:-1],),
        (valid_payload + "]",),
    ]
    expected = [
        (time_at(0), "XBT", "USD", "coinbase", "9.50", "2"),
        "unknown_symbol",
        *["broken_payload"] * 3,
    ]
    assert get_parse_results(spark, "coinbase", rows) == expected


def test_hitbtc_rejects_only_the_malformed_array_element(spark):
    trade = {"timestamp": "2020-01-31T10:00:00.250Z", "price": "9.50", "quantity": "2"}
    payloads = [json.dumps({"data": data}) for data in ([7, trade], [], None)]
    rows = [
        ("snapshotTrades", "BTCUSD", payloads[0]),
        *[("updateTrades", "BTCUSD", payload) for payload in payloads],
    ]
    expected = [
        "bad_time",
        (time_at(0, 0.25), "XBT", "USDT", "hitbtc", "9.50", "2"),
        "broken_payload",
    ]
    assert get_parse_results(spark, "hitbtc", rows) == expected


def test_kraken_timestamps_preserve_microsecond_precision(spark):
    trades = [["9.50", "2", "1580464800.000001", "b"], ["9.50", "2"]]
    messages = [
        [1, trades, "trade", "XBT/USD"],
        [1, trades, "spread", "XBT/USD"],
        {"event": "heartbeat"},
    ]
    expected = [(time_at(0, 1e-6), "XBT", "USD", "kraken", "9.50", "2"), "bad_time"]
    assert (
        get_parse_results(
            spark, "kraken", [(json.dumps(message),) for message in messages]
        )
        == expected
    )


def test_feeds_with_undelimited_symbols_require_catalogue(spark):
    with pytest.raises(ValueError, match="catalogue"):
        normalise("hitbtc", build_frames_df(spark, "hitbtc", []))


def test_ingestion_resumes_without_losing_or_duplicating_messages(
    spark, store, tmp_path
):
    deployment = Deployment(
        store,
        str(tmp_path),
        feeds=["coinbase"],
        aliases={"DSH": "DASH"},
        max_clock_lead=MINUTE,
    )
    invalid_price_row = build_match_message(price="None")
    future_time_row = build_match_message(time="2020-01-31T10:01:01Z")
    for batch in (
        [build_match_message(), invalid_price_row],
        [build_match_message(product_id="DSH-USD"), future_time_row],
        [],
    ):
        build_frames_df(spark, "coinbase", batch).write.mode("append").parquet(
            str(tmp_path / "coinbase_frames.parquet")
        )
        deployment.run(["ingest"])

    expected_keys = [
        (f"2020-01-31 10:00:00+00:00,{base},USD,coinbase".encode(),)
        for base in ("XBT", "DASH")
    ]
    assert_same_rows(store.topic(TRADE_TOPIC).read().select("msg_key"), expected_keys)
    quarantined_df = store.dataset(BAD_FRAMES).read().select("content", "reject_reason")
    assert_same_rows(
        quarantined_df,
        [(*invalid_price_row, "bad_number"), (*future_time_row, "future_time")],
    )


def test_feed_can_be_added_as_separate_job_but_not_regrouped(store, odd_data):
    Deployment(store, odd_data, feeds=["bitfinex"]).run(["ingest"])
    assert Deployment(store, odd_data, feeds=["kraken"]).outputs("ingest")
    with pytest.raises(ValueError, match="twice"):
        Deployment(store, odd_data, feeds=["bitfinex", "kraken"]).run(["ingest"])


def test_reject_report_published_counts_match_ingestion(spark, odd_data):
    report_df = feed_reject_report(spark, odd_data)
    counts_sql = " UNION ALL ".join(
        f"SELECT '{feed}', count(*) FROM {feed}_trades" for feed in FEEDS
    )
    published_df = (
        report_df.filter("outcome = 'published'").groupBy("feed").sum("trade_count")
    )
    assert_same_rows(published_df, fetch_sql_rows(odd_data, counts_sql))
    shares_df = report_df.groupBy("feed", "received_day").sum("trade_share")
    assert [row[-1] for row in collect_rows(shares_df)] == pytest.approx(
        [1] * 2 * len(FEEDS)
    )


def test_symbol_catalogue_loads_text_files_and_reports_line_issues(
    spark, store, tmp_path
):
    files = {
        "hitbtc.pair": "BTCUSD\nETHBTC\nETHBTC\nLONELY\n",
        "hitbtc.base": "BTC\nET\nETH\n",
        "hitbtc.quote": "USD\nHBTC\nBTC\n",
        "kraken.pair": "XBTUSD\n\nDOGE/USD\n",
        "stray.pair": "A/B\n",
    }
    (tmp_path / "symbol_files").mkdir()
    for name, text in files.items():
        (tmp_path / "symbol_files" / name).write_text(text)

    assert_same_rows(
        load_symbol_catalogue(spark, str(tmp_path), store_dir=store.root),
        [
            ("hitbtc", "BTCUSD", "XBT", "USDT", 1),
            ("hitbtc", "ETHBTC", "ETH", "XBT", 3),
            ("kraken", "DOGE/USD", "XDG", "USD", 3),
        ],
    )
    assert_same_rows(
        store.dataset(SYMBOL_LINE_ISSUES).read(),
        [
            ("hitbtc", 2, "ETHBTC", "repeated"),
            ("hitbtc", 4, "LONELY", "unequal_files"),
            ("kraken", 1, "XBTUSD", "no_tickers"),
            ("kraken", 2, "", "no_symbol"),
        ],
    )


def test_json_parsing_allows_duplicate_keys_but_rejects_closing_the_wrapper_array(
    spark,
):
    (payload,) = build_match_message()
    rows = [
        ('{"id": 1, "id": 2, "size": "7", ' + payload[1:],),
        (payload + ',"end"] junk',),
    ]
    assert get_parse_results(spark, "coinbase", rows) == [
        (time_at(0), "XBT", "USD", "coinbase", "9.50", "2"),
        "broken_payload",
    ]


def test_bitfinex_numbers_round_trip_when_key_contains_extra_delimiter(spark, tmp_path):
    trade = {"mts": EPOCH_MILLIS, "price": 9.5, "amount": -2.0, "symbol": "tAB,USD"}
    build_frames_df(spark, "bitfinex", [("new_trade", trade)]).write.parquet(
        f"{tmp_path}/bitfinex_frames.parquet"
    )
    assert collect_rows(ingest_bitfinex_feed(spark, str(tmp_path)).drop("msg_key")) == [
        (9.5, 2)
    ]


def test_unlisted_trades_are_recovered_once_and_inferred_symbols_persist(
    spark, store, tmp_path
):
    def append_frames(*trades):
        payloads = [
            json.dumps({"data": {"T": EPOCH_MILLIS, "s": symbol, "p": price, "q": "1"}})
            for symbol, price in trades
        ]
        frames_df = build_frames_df(
            spark, "binance", [("com", payload) for payload in payloads]
        )
        frames_df.write.mode("append").parquet(f"{tmp_path}/binance_frames.parquet")

    def build_key(listing):
        return f"2020-01-31 10:00:00.250000+00:00,{listing}"

    append_frames(
        ("ETHBTC", "1"),
        *[("DOGEBUSD", "2")] * 2,
        ("BTC", "3"),
        ("A,BTC", "4"),
        ("NEWBTC", "nan"),
        (None, "5"),
    )
    update_payload = json.dumps(
        {
            "data": [
                {"timestamp": "2020-01-31T10:00:00.25Z", "price": "6", "quantity": "1"}
            ]
        }
    )
    build_frames_df(
        spark, "hitbtc", [("updateTrades", "NEWUSD", update_payload)]
    ).write.parquet(f"{tmp_path}/hitbtc_frames.parquet")
    files = {"binance.pair": "ETHBTC\n", "binance.base": "ETH\n"}
    files |= {"binance.quote": "BTC\nUSD\n\nBUSD\n", "hitbtc.quote": "USD"}
    make_df(spark, INPUT_SCHEMAS["symbol_files"], files.items()).write.parquet(
        f"{tmp_path}/symbol_files.parquet"
    )

    expected = [("binance", "DOGEBUSD", build_key("XDG,BUSD,binance"), "2,1")] * 2
    expected += [("hitbtc", "NEWUSD", build_key("NEW,USDT,hitbtc"), "6,1")]
    expected += [("binance", symbol, None, None) for symbol in ("BTC", "A,BTC")]
    assert_same_rows(
        recover_unlisted_trades(spark, str(tmp_path), store_dir=store.root), expected
    )

    append_frames(("DOGEBUSD", "7"))
    assert_same_rows(
        recover_unlisted_trades(spark, str(tmp_path), store_dir=store.root),
        expected[3:],
    )
    assert_same_rows(
        store.topic(TRADE_TOPIC).read().select("msg_value"),
        [(b"%d,1" % n,) for n in (1, 2, 2, 6, 7)],
    )
    assert_same_rows(
        store.dataset(BAD_FRAMES).read().select("price"),
        [("3",), ("4",), ("5",), ("nan",)],
    )
