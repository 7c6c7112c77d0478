"""Venue-specific symbol parsing and ticker normalisation."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    length,
    lit,
    size,
    split,
    substring,
    when,
)

DOLLAR = "USD"
TETHER = "USDT"
BITCOIN = "XBT"

# Maps ticker aliases to the standard tickers used downstream.
STANDARD_TICKERS = {"BTC": BITCOIN, "DOGE": "XDG"}

# Venue-specific ticker overrides: hitbtc uses USD for tether.
VENUE_TICKERS = {"hitbtc": {DOLLAR: TETHER}}

# Maps each binance site to its venue ID.
BINANCE_SITES = {"com": "binance", "je": "binance_jersey", "us": "binance_us"}

# Delimiter between base and quote. Bitfinex omits it when both tickers have three letters.
SYMBOL_DELIMITERS = {"bitfinex": ":", "coinbase": "-", "kraken": "/"}

# Venues whose symbols have no delimiter and can only be split using a lookup table.
UNDELIMITED_VENUES = (*BINANCE_SITES.values(), "hitbtc")

VENUE_IDS = tuple(sorted([*UNDELIMITED_VENUES, *SYMBOL_DELIMITERS]))


def translate(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    result = lit(None).cast("string")
    for source, target in mapping.items():
        result = when(key == source, target).otherwise(result)
    return result


def normalise_ticker(ticker: Column, venue: Column) -> Column:
    """Map a venue's ``ticker`` to the standard ticker. Matching is case-sensitive."""
    overrides = [
        when(venue == venue_id, translate(ticker, mapping))
        for venue_id, mapping in VENUE_TICKERS.items()
    ]
    return coalesce(*overrides, translate(ticker, STANDARD_TICKERS), ticker)


def ticker_pair_or_null(parts: Column) -> Column:
    """Return the array ``parts`` if it contains exactly two non-empty tickers, otherwise null."""
    return when(
        (size(parts) == 2) & (get(parts, 0) != "") & (get(parts, 1) != ""), parts
    )


def split_symbol(symbol: Column, venue: str) -> Column:
    """Split a delimited venue's symbol into raw ``[base, quote]`` tickers, returning null if it is malformed."""
    parts = split(symbol, re.escape(SYMBOL_DELIMITERS[venue]))
    if venue == "bitfinex":
        fixed_width_parts = array(substring(symbol, 1, 3), substring(symbol, 4, 3))
        parts = when(length(symbol) == 6, fixed_width_parts).otherwise(parts)
    return ticker_pair_or_null(parts)


def normalise_pair(tickers: Column, venue: Column) -> dict[str, Column]:
    """Return normalised ``base`` and ``quote`` columns from an array of two venue-specific tickers."""
    return {
        "base": normalise_ticker(get(tickers, 0), venue),
        "quote": normalise_ticker(get(tickers, 1), venue),
    }
