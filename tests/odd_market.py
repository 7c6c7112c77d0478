"""Generate all input tables for a small market dataset covering ties, boundary values and invalid records.

All data, including the corrupted messages and frames, is synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crossquote.functions.tickers import BINANCE_SITES, VENUE_IDS

# The data spans midnight UTC on the night daylight saving time ends in North America.
_START_TIME = datetime(2023, 11, 4, 23, 44, tzinfo=UTC)
_DURATION_SECONDS = 32 * 60
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_FEE_RATES = (0.001, None, 1.5, 0.002, 0.001, 0.0, 0.001)

# Base, quote, reference price, venues and relative trade frequency.
_LISTINGS = [
    ("XBT", "USD", 32000, [*VENUE_IDS, "stray", ""], 60),
    ("XBT", "USDT", 32000, ["binance", "hitbtc", "coinbase"], 10),
    ("ETH", "USD", 2000, ["coinbase", "kraken"], 10),
    ("ETH", "USDT", 2000, ["binance", "kraken"], 8),
    ("ETH", "XBT", 0.0625, ["coinbase", "kraken"], 10),
    ("USDT", "USD", 1, ["kraken", "coinbase"], 0.5),
    # Inverted pairs, and pairs with the same base and quote.
    ("USD", "XBT", 1 / 32000, ["kraken"], 2),
    ("XBT", "EUR", 30000, ["kraken"], 2),
    ("USD", "USD", 1, ["kraken", "stray"], 2),
    # A ticker alias (one coin, two tickers) and a ticker collision (two coins, one ticker).
    ("DSH", "USD", 64, ["bitfinex"], 5),
    ("DASH", "USD", 64, ["kraken"], 5),
    ("TWIN", "USD", 2, ["binance"], 3),
    ("TWIN", "USD", 5, ["hitbtc"], 3),
    # A long conversion path to USD, and a pair disconnected from all other assets.
    *[(f"LINK{n}", f"LINK{n - 1}" if n else "ETH", 2, ["kraken"], 1) for n in range(6)],
    ("ISLE", "REEF", 4, ["binance", "binance_us"], 2),
    # Tickers that sort differently by code point than by UTF-16, and ones that are empty, very long or contain delimiters.
    *[
        (base, "USD", 8, ["coinbase", "kraken"], 4)
        for base in ("ｚ", "\U0001d51b", "xbt")
    ],
    *[
        (base, "USD", 16, ["coinbase", "kraken"], 1)
        for base in ("", "A,B", "A B", "1:2", "O'X" * 40)
    ],
]

_INVALID_VALUES = {
    "trade_time": [None],
    "base": [None],
    "quote": [None],
    "venue": [None],
    "price": [None, 0.0, -4.0, math.nan, math.inf, -math.inf],
    "quantity": [None, 0.0, -1.0, math.nan, math.inf],
}
_INVALID_TIMES = [
    "2023-02-30 10:00:00",
    "2023-11-04 25:00:00",
    "2023-11-04",
    "2023-11-04 23:50:00.1234567",
    "",
    "now",
]
_INVALID_NUMBERS = [
    "nan",
    "inf",
    "None",
    "",
    " 1",
    "1\n",
    "1e999",
    ".5",
    "5.",
    "0x10",
    "1d",
]

_SYMBOL_FILES = {
    "binance.pair": "BTCUSD\nETHBTC\nETHBTC\nDOGEUSD\nNOBASE\n\nSURPLUS\n",
    "binance.base": "BTC\nET\nETH\nDOGE\n\nX\n",
    "binance.quote": "USD\nHBTC\nBTC\nUSD\nUSD\nY\n",
    "binance_us.pair": "BTCUSD",
    "binance_us.base": "BTC",
    "binance_us.quote": "USD",
    "binance_jersey.pair": "BTCUSD\n",
    "hitbtc.pair": "BTCUSD\nETHBTC\nUSDBTC\nBTCUSD\n",
    "hitbtc.base": "BTC\nETH\nUSD\n\n",
    "hitbtc.quote": "USD\nBTC\nBTC\nUSD\n",
    "bitfinex.pair": "BTCUSD\nDOGE:USD\nAB:CDE\nTOOLONG\nA:B:C\n:USD\nBTCUSD\n",
    "coinbase.pair": "BTC-USD\nbtc-usd\nXBT-USD\nETH-BTC \nETH\n",
    "kraken.pair": "XBT/USD\nXDG/USD\nｚ/USD\n\U0001d51b/USD\nXBT/\n",
    "stray.pair": "XBT/USD\n",
}


def write_edge_case_inputs(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)
    trades = _trades(rng)
    tables = {
        "trades": _add_arrival_metadata(
            [_maybe_corrupt_trade(trade, rng) for trade in trades], "trade_id", trades
        ),
        "trade_messages": _add_arrival_metadata(
            [_make_trade_message(trade, rng) for trade in trades], "message_id", trades
        ),
        "average_messages": _add_arrival_metadata(
            [_make_average_message(trade, rng) for trade in trades],
            "message_id",
            trades,
        )[::3],
        "symbol_files": [
            {"file_name": name, "file_text": text}
            for name, text in _SYMBOL_FILES.items()
        ],
        "venues": [
            {"venue": venue, "display_name": venue.title()} for venue in VENUE_IDS
        ],
        "venue_fees": [
            {"venue": venue, "fee_rate": rate}
            for venue, rate in zip(VENUE_IDS, _FEE_RATES)
        ],
    }
    tables |= {
        f"audit_{topic}": tables[topic]
        for topic in ("trade_messages", "average_messages")
    }
    for feed_index, (feed, make_frame) in enumerate(_FRAME_FACTORIES.items()):
        feed_trades = trades[feed_index :: len(_FRAME_FACTORIES)]
        frames = _add_arrival_metadata(
            [make_frame(trade, rng) for trade in feed_trades], "frame_id", feed_trades
        )
        tables[f"{feed}_frames"] = frames + frames[::20]
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )


def _trades(rng: random.Random) -> list[dict]:
    """Generate trades in arrival order, sampling from small value sets so duplicate times, prices and rows are common."""
    arrivals = []
    for base, quote, reference_price, venues, _ in rng.choices(
        _LISTINGS, [listing[-1] for listing in _LISTINGS], k=3500
    ):
        offset_seconds, venue = rng.randrange(_DURATION_SECONDS), rng.choice(venues)
        if (
            venue == "kraken"
            and 840 < offset_seconds < 1080
            or 300 < offset_seconds < 450
        ):
            continue
        for _ in range(rng.choice([1, 1, 1, 3])):
            trade = {
                "trade_time": _START_TIME
                + timedelta(
                    seconds=offset_seconds,
                    microseconds=rng.choice([0, 0, 1, 999, 999_999]),
                ),
                "base": base,
                "quote": quote,
                "venue": venue,
                "price": reference_price
                * rng.choices(
                    [1, 1 + 2**-9, 1 - 2**-8, 1 + 2**-6, 8], [50, 20, 20, 8, 1]
                )[0]
                * 1.0,
                "quantity": rng.choice([0.25, 1.0, 1.0, 3.0]),
            }
            delays = rng.choices(
                [0, 45, 70, 200, 1000],
                [90, 3, 3, 3, 1],
                k=rng.choices([1, 2, 30], [200, 8, 1])[0],
            )
            arrivals += [(offset_seconds + delay, trade) for delay in delays]
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        {**trade, "received_at": _START_TIME + timedelta(seconds=offset_seconds)}
        for offset_seconds, trade in arrivals
    ]


def _add_arrival_metadata(
    rows: list[dict], id_column: str, trades: list[dict]
) -> list[dict]:
    return [
        {id_column: 3 * n, "received_at": trades[n]["received_at"], **row}
        for n, row in enumerate(rows)
    ]


def _maybe_replace(value, replacements: list, rng: random.Random):
    return rng.choice(replacements) if rng.random() < 0.03 else value


def _maybe_corrupt_trade(trade: dict, rng: random.Random) -> dict:
    return _maybe_replace(
        trade,
        [
            {**trade, name: value}
            for name, values in _INVALID_VALUES.items()
            for value in values
        ],
        rng,
    )


def _make_time_text(timestamp: datetime, rng: random.Random) -> str:
    naive_timestamp = timestamp.replace(tzinfo=None)
    variants = [
        str(timestamp),
        str(naive_timestamp),
        f"{naive_timestamp.isoformat()}Z",
        f"{naive_timestamp - timedelta(hours=3, minutes=30)}-03:30",
    ]
    return _maybe_replace(rng.choice(variants), _INVALID_TIMES, rng)


def _make_number_text(number: float, rng: random.Random) -> str:
    text = rng.choice([repr(number), f"{number:.17E}", f"+{number!r}"])
    return _maybe_replace(text, [*_INVALID_NUMBERS, "0", "-0.0", f"-{number!r}"], rng)


def _encode_fields(fields: list[str], rng: random.Random) -> bytes | None:
    encoded = ",".join(fields).encode()
    return _maybe_replace(
        encoded,
        [
            None,
            b"",
            encoded + b",extra",
            encoded + b"\xff",
            b"," + encoded,
            encoded.rpartition(b",")[0],
        ],
        rng,
    )


def _make_message_key(
    trade: dict, timestamp: datetime, rng: random.Random
) -> bytes | None:
    return _encode_fields(
        [
            _make_time_text(timestamp, rng),
            trade["base"],
            trade["quote"],
            trade["venue"],
        ],
        rng,
    )


def _make_trade_message(trade: dict, rng: random.Random) -> dict:
    return {
        "msg_key": _make_message_key(trade, trade["trade_time"], rng),
        "msg_value": _encode_fields(_make_numeric_fields(trade, rng), rng),
    }


def _make_average_message(trade: dict, rng: random.Random) -> dict:
    window_start = _maybe_replace(
        trade["trade_time"].replace(second=0, microsecond=0), [trade["trade_time"]], rng
    )
    return {
        "msg_key": _make_message_key(trade, window_start, rng),
        "msg_value": _encode_fields([_make_number_text(trade["price"], rng)], rng),
    }


def _make_numeric_fields(trade: dict, rng: random.Random) -> list[str]:
    return [_make_number_text(trade[name], rng) for name in ("price", "quantity")]


def _make_symbol(trade: dict, delimiter: str, rng: random.Random) -> str | None:
    symbol = f"{trade['base']}{delimiter}{trade['quote']}".replace("XBT", "BTC")
    return _maybe_replace(
        symbol,
        [None, "", "NOBASE", f"DOGE{delimiter}USD", f"{symbol}{delimiter}X"],
        rng,
    )


def _epoch_micros(trade: dict) -> int:
    return (trade["trade_time"] - _EPOCH) // timedelta(microseconds=1)


def _make_payload(message, replacements: list, rng: random.Random) -> str | None:
    text = json.dumps(_maybe_replace(message, replacements, rng))
    return _maybe_replace(
        text,
        [
            None,
            "",
            "null",
            "7",
            "[]",
            "{}",
            text[:-2],
            f"{text} tail",
            text + text,
            f"[{text}]",
        ],
        rng,
    )


def _make_binance_frame(trade: dict, rng: random.Random) -> dict:
    price, quantity = _make_numeric_fields(trade, rng)
    epoch_millis = _maybe_replace(
        _epoch_micros(trade) // 1000, [None, "soon", 1.5], rng
    )
    data = {
        "t": 5,
        "T": epoch_millis,
        "s": _make_symbol(trade, "", rng),
        "p": price,
        "q": quantity,
    }
    payload = _make_payload(
        {"data": data},
        [{"result": None}, {"data": [data]}, {"Data": data}, {"data": {}}],
        rng,
    )
    return {
        "site": _maybe_replace(rng.choice(list(BINANCE_SITES)), ["eu"], rng),
        "payload": payload,
    }


def _make_bitfinex_frame(trade: dict, rng: random.Random) -> dict:
    symbol = _make_symbol(
        trade, "" if len(trade["base"] + trade["quote"]) == 6 else ":", rng
    )
    fields = {
        "mts": _maybe_replace(_epoch_micros(trade) // 1000, [None], rng),
        "price": _maybe_replace(trade["price"], _INVALID_VALUES["price"], rng),
        "amount": _maybe_replace(
            rng.choice([-1, 1]) * trade["quantity"], _INVALID_VALUES["quantity"], rng
        ),
        "symbol": symbol and f"t{symbol}",
    }
    return {
        "kind": _maybe_replace("new_trade", ["past_trade", "error"], rng),
        "trade": _maybe_replace(fields, [None], rng),
    }


def _make_coinbase_frame(trade: dict, rng: random.Random) -> dict:
    price, size = _make_numeric_fields(trade, rng)
    time_text = _make_time_text(trade["trade_time"], rng)
    product_id = _make_symbol(trade, "-", rng)
    match = {
        "type": "match",
        "time": time_text,
        "price": price,
        "size": size,
        "product_id": product_id,
    }
    type_variants = [
        {**match, "type": message_type}
        for message_type in ("last_match", "Match", 5, None)
    ]
    return {"payload": _make_payload(match, [*type_variants, {"type": "match"}], rng)}


def _make_hitbtc_frame(trade: dict, rng: random.Random) -> dict:
    def make_trade_entry():
        fields = [
            _make_time_text(trade["trade_time"], rng),
            *_make_numeric_fields(trade, rng),
        ]
        return _maybe_replace(
            dict(zip(("timestamp", "price", "quantity"), fields)),
            [None, 4, {}, fields],
            rng,
        )

    payload = _make_payload(
        {"data": [make_trade_entry() for _ in range(rng.randrange(4))]},
        [{"data": make_trade_entry()}],
        rng,
    )
    kind = _maybe_replace("updateTrades", ["snapshotTrades", "Response"], rng)
    return {"kind": kind, "symbol": _make_symbol(trade, "", rng), "payload": payload}


def _make_kraken_frame(trade: dict, rng: random.Random) -> dict:
    def make_trade_entry():
        fields = [
            *_make_numeric_fields(trade, rng),
            _maybe_replace(
                "{}.{:06d}".format(*divmod(_epoch_micros(trade), 10**6)),
                ["nan", ""],
                rng,
            ),
        ]
        return _maybe_replace(
            [*fields, "b"], [fields, fields[:2], None, "text", {}], rng
        )

    entries = [make_trade_entry() for _ in range(rng.randrange(4))]
    pair = _make_symbol(trade, "/", rng)
    event_messages = [{"event": "heartbeat"}, {"event": "trade"}]
    array_messages = [
        [0, entries, "spread", pair],
        [0, entries, 1, "trade", pair],
        ["trade", pair],
        [0],
    ]
    return {
        "payload": _make_payload(
            [0, entries, "trade", pair], event_messages + array_messages, rng
        )
    }


_FRAME_FACTORIES = {
    "binance": _make_binance_frame,
    "bitfinex": _make_bitfinex_frame,
    "coinbase": _make_coinbase_frame,
    "hitbtc": _make_hitbtc_frame,
    "kraken": _make_kraken_frame,
}
