"""Normalisers that convert each venue's raw frames to the standard trade schema.

Non-trade frames (heartbeats, acknowledgements, snapshots) are filtered out. Every trade or possible
trade produces one row with its raw ``content``, and a ``reject_reason`` if it fails validation.
Prices and quantities remain strings, exactly as the venue formatted them.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    sha1,
    size,
    substr,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)

from crossquote.functions.json_values import (
    has_object_at,
    integer_at,
    array_at,
    string_at,
)
from crossquote.functions.numbers import parse_number
from crossquote.functions.tickers import (
    BINANCE_SITES,
    split_symbol,
    normalise_pair,
    translate,
)
from crossquote.functions.times import from_epoch_millis, from_epoch_seconds, parse_time
from crossquote.keys import PAIR_KEY, TRADE_COLS
from crossquote.operators.relational import evaluate_once, first_failed_check

FEEDS = ("binance", "bitfinex", "coinbase", "hitbtc", "kraken")

# Feeds whose symbols must be looked up in the catalogue.
CATALOGUE_FEEDS = ("binance", "hitbtc")

# The frame kind that contains new trades, per feed.
TRADE_KINDS = {
    "binance": "trade",
    "bitfinex": "new_trade",
    "coinbase": "match",
    "hitbtc": "updateTrades",
    "kraken": "trade",
}

BROKEN = "broken"


def _with_parsed_payload(frames: DataFrame) -> DataFrame:
    """Add the parsed payload as ``document``, null unless the payload is exactly one JSON value.

    Duplicate JSON keys resolve to the last value. Spark only supports this as a session-wide setting.
    """
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value. To detect trailing content, wrap the payload in an
    # array that ends with a sentinel the payload can't contain: its own hash.
    hashed_df = evaluate_once(frames, seal=sha1("payload"))
    wrapped_json = concat(lit("["), "payload", lit(',"'), "seal", lit('"]'))
    parsed_df = evaluate_once(
        hashed_df, document=array_at(try_parse_json(wrapped_json))
    )
    is_single_value = (size("document") == 2) & (
        string_at(get("document", 1)) == col("seal")
    )
    return evaluate_once(
        parsed_df, document=when(is_single_value, get("document", 0))
    ).drop("seal")


def _extract_frame_kind(feed: str) -> Column:
    document = col("document")
    if feed == "binance":
        return when(has_object_at(document, "$.data"), "trade")
    if feed == "coinbase":
        return string_at(document, "$.type")
    return coalesce(
        string_at(document, "$.event"),
        string_at(try_element_at(array_at(document), lit(-2))),
    )


def classify_frames(feed: str, frames: DataFrame) -> DataFrame:
    """Add a ``kind`` column: the venue's message type, ``broken`` if unparseable, or ``other`` if it has no type."""
    if feed in ("bitfinex", "hitbtc"):
        return frames
    kind = when(col("document").isNull(), BROKEN).otherwise(
        coalesce(_extract_frame_kind(feed), lit("other"))
    )
    return evaluate_once(_with_parsed_payload(frames), kind=kind)


def _filter_trade_frames(feed: str, frames: DataFrame) -> DataFrame:
    """Return trade frames and malformed frames that can't be classified."""
    return classify_frames(feed, frames).filter(
        col("kind").isin(TRADE_KINDS[feed], BROKEN)
    )


def _with_catalogue_pair(frames: DataFrame, catalogue: DataFrame) -> DataFrame:
    return frames.join(
        catalogue.select("venue", "symbol", *PAIR_KEY), ["venue", "symbol"], "left"
    )


def _with_split_pair(frames: DataFrame, symbol: Column, venue: str) -> DataFrame:
    split_df = evaluate_once(
        frames.withColumn("symbol", symbol), tickers=split_symbol(col("symbol"), venue)
    )
    return split_df.withColumns(
        {"venue": lit(venue), **normalise_pair(col("tickers"), lit(venue))}
    )


def _parse_and_validate_trades(
    feed: str,
    trades: DataFrame,
    time_parser: Callable[[Column], Column],
    time: Column,
    price: Column,
    quantity: Column,
) -> DataFrame:
    """Extract each candidate trade's time, price and quantity, validate it, and select the standard trade schema."""
    checks = {
        "broken_payload": col("kind") != BROKEN,
        "unknown_site": col("venue").isNotNull(),
        "unknown_symbol": col("base").isNotNull(),
        "bad_time": col("trade_time").isNotNull(),
        "bad_number": parse_number(col("price")).isNotNull()
        & parse_number(col("quantity")).isNotNull(),
    }
    part_no, content = lit(0), col("payload")
    if "element" in trades.columns:
        part_no = col("part_no")
        content = coalesce(to_json("element"), "payload")
    extracted_df = evaluate_once(
        trades, trade_time=time, price=price, quantity=quantity
    )
    parsed_df = extracted_df.withColumn("trade_time", time_parser(col("trade_time")))
    return evaluate_once(parsed_df, reject_reason=first_failed_check(checks)).select(
        lit(feed).alias("feed"),
        "frame_id",
        part_no.alias("part_no"),
        "received_at",
        "symbol",
        content.alias("content"),
        *TRADE_COLS,
        "reject_reason",
    )


def extract_binance_symbols(frames: DataFrame) -> DataFrame:
    """Return Binance trade frames and malformed frames with their ``symbol`` and their site's ``venue``."""
    venue = translate(col("site"), BINANCE_SITES)
    return evaluate_once(
        _filter_trade_frames("binance", frames),
        venue=venue,
        symbol=string_at(col("document"), "$.data.s"),
    )


def extract_hitbtc_symbols(frames: DataFrame) -> DataFrame:
    """Return HitBTC trade updates with their ``venue`` and ``symbol``."""
    return frames.filter(col("kind") == TRADE_KINDS["hitbtc"]).withColumn(
        "venue", lit("hitbtc")
    )


def normalise_binance(frames: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Normalise the trade under each frame's ``data``. Each of the three sites is a venue with its own symbols."""
    document = col("document")
    return _parse_and_validate_trades(
        "binance",
        _with_catalogue_pair(extract_binance_symbols(frames), catalogue),
        from_epoch_millis,
        time=integer_at(document, "$.data.T"),
        price=string_at(document, "$.data.p"),
        quantity=string_at(document, "$.data.q"),
    )


def extract_bitfinex_trades(frames: DataFrame) -> DataFrame:
    """Return new Bitfinex trades with their listing, parsed from the symbol after its one-character prefix."""
    new_trades = frames.filter(col("kind") == TRADE_KINDS["bitfinex"])
    return _with_split_pair(new_trades, substr("trade.symbol", lit(2)), "bitfinex")


def normalise_bitfinex(frames: DataFrame) -> DataFrame:
    """Normalise one trade per frame, dropping the amount's sign, which indicates buy or sell."""
    return _parse_and_validate_trades(
        "bitfinex",
        extract_bitfinex_trades(frames).withColumn("payload", to_json("trade")),
        from_epoch_millis,
        time=col("trade.mts"),
        price=col("trade.price").cast("string"),
        quantity=F.abs("trade.amount").cast("string"),
    )


def normalise_coinbase(frames: DataFrame) -> DataFrame:
    """Normalise one trade per ``match`` frame. A ``last_match`` repeats an old trade and is skipped."""
    document = col("document")
    return _parse_and_validate_trades(
        "coinbase",
        _with_split_pair(
            _filter_trade_frames("coinbase", frames),
            string_at(document, "$.product_id"),
            "coinbase",
        ),
        parse_time,
        time=string_at(document, "$.time"),
        price=string_at(document, "$.price"),
        quantity=string_at(document, "$.size"),
    )


def normalise_hitbtc(frames: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Explode each update into normalised trades, validating each one independently."""
    updates = _with_parsed_payload(
        _with_catalogue_pair(extract_hitbtc_symbols(frames), catalogue)
    )
    element = col("element")
    return _parse_and_validate_trades(
        "hitbtc",
        _explode_trades(updates, array_at(col("document"), "$.data")),
        parse_time,
        time=string_at(element, "$.timestamp"),
        price=string_at(element, "$.price"),
        quantity=string_at(element, "$.quantity"),
    )


def normalise_kraken(frames: DataFrame) -> DataFrame:
    """Normalise ``[channel, trades, "trade", pair]`` frames. Each trade is ``[price, volume, epoch seconds, ...]``."""
    document = col("document")
    element = col("element")
    symbol = string_at(try_element_at(array_at(document), lit(-1)))
    return _parse_and_validate_trades(
        "kraken",
        _explode_trades(
            _with_split_pair(_filter_trade_frames("kraken", frames), symbol, "kraken"),
            array_at(document, "$[1]"),
        ),
        from_epoch_seconds,
        time=string_at(element, "$[2]"),
        price=string_at(element, "$[0]"),
        quantity=string_at(element, "$[1]"),
    )


def _explode_trades(frames: DataFrame, trade_array: Column) -> DataFrame:
    """Explode each frame's trade array into ``element`` rows. Frames with no array are kept and marked as broken."""
    is_missing = col("elements").isNull()
    return (
        evaluate_once(frames, elements=trade_array)
        .filter(is_missing | (size("elements") > 0))
        .withColumn("kind", when(is_missing, BROKEN).otherwise(col("kind")))
        .select("*", posexplode_outer("elements").alias("part_no", "element"))
    )


_NORMALISERS = {
    "binance": normalise_binance,
    "bitfinex": normalise_bitfinex,
    "coinbase": normalise_coinbase,
    "hitbtc": normalise_hitbtc,
    "kraken": normalise_kraken,
}


def normalise(
    feed: str, frames: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Apply the normaliser for ``feed``."""
    if feed not in CATALOGUE_FEEDS:
        return _NORMALISERS[feed](frames)
    if catalogue is None:
        raise ValueError(f"The {feed} feed needs the symbol catalogue.")
    return _NORMALISERS[feed](frames, catalogue)


def normalise_all(
    frames: Mapping[str, DataFrame], catalogue: DataFrame | None = None
) -> DataFrame:
    """Normalise and union the trades of all feeds in ``frames``, which is keyed by feed name."""
    return reduce(
        DataFrame.unionByName,
        [normalise(feed, frames[feed], catalogue) for feed in sorted(frames)],
    )
