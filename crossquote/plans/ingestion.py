"""Queries that ingest venue feeds into the trade topic and run the pipeline end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from crossquote.keys import VENUE_PAIR_KEY
from crossquote.maintenance.catalogue import load_catalogue
from crossquote.maintenance.recovery import recover_quarantined_trades
from crossquote.operators.feeds import CATALOGUE_FEEDS
from crossquote.sources.inputs import read_symbol_files
from crossquote.sources.layout import DIFFS, TRADE_TOPIC
from crossquote.sources.store import Store
from crossquote.streaming.deployment import MAIN_PIPELINE_JOBS, Deployment


def _ingest(
    feed: str, spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    """Stream one feed's frames into the trade topic and return the topic's messages as strings."""
    store = Store.open(spark, store_dir)
    Deployment(store, data_dir, feeds=[feed]).run(["ingest"])
    return (
        store.topic(TRADE_TOPIC)
        .read()
        .select(col("msg_key").cast("string"), col("msg_value").cast("string"))
    )


def ingest_binance_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish trades from the three binance sites, resolving each symbol against its site's symbol lists.

    Returns one message per trade: ``msg_key`` holds the time, base, quote and venue, and ``msg_value`` holds
    the price and quantity. Frames are not deduplicated. Invalid trades, such as those with an unlisted
    symbol, are quarantined.
    """
    return _ingest("binance", spark, data_dir, store_dir)


def ingest_bitfinex_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish new bitfinex trades and return the messages with their numeric fields parsed.

    Returns each message's ``msg_key`` with ``price`` and ``quantity`` as doubles, the type this feed sends.
    Sells arrive with a negative amount, so the absolute value is used. Invalid trades are quarantined.
    """
    fields = split("msg_value", ",")
    numeric_cols = [
        fields[index].cast("double").alias(name)
        for index, name in enumerate(("price", "quantity"))
    ]
    return _ingest("bitfinex", spark, data_dir, store_dir).select(
        "msg_key", *numeric_cols
    )


def ingest_coinbase_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish coinbase matches, skipping heartbeats and replays of old matches.

    Returns each message's ``msg_key`` and ``msg_value``, preserving the venue's number formatting.
    Invalid matches are quarantined.
    """
    return _ingest("coinbase", spark, data_dir, store_dir)


def ingest_hitbtc_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish trades from hitbtc updates, mapping the venue's USD ticker to Tether, which it represents.

    Returns each message's ``msg_key`` and ``msg_value``. Snapshots of old trades are skipped. A malformed
    trade is quarantined without affecting other trades in the same update.
    """
    return _ingest("hitbtc", spark, data_dir, store_dir)


def ingest_kraken_feed(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish trades from kraken's positional arrays, preserving microsecond precision.

    Returns each message's ``msg_key`` and ``msg_value``. Events and other channels are skipped. A
    malformed trade is quarantined without affecting other trades in the same frame.
    """
    return _ingest("kraken", spark, data_dir, store_dir)


def load_symbol_catalogue(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate the manually maintained symbol lists, report errors, and store them as one normalised catalogue.

    Returns one row per venue and symbol, with its pair and source ``line_no``. Later lines override earlier
    ones. Lines that are rejected, overridden, or missing from one of a venue's three files are recorded in
    the store's quarantine.
    """
    return load_catalogue(
        read_symbol_files(spark, data_dir), Store.open(spark, store_dir)
    )


def recover_unlisted_trades(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest the feeds that require symbol lists, infer missing symbols, and publish their quarantined trades.

    A new symbol is split into base and quote using the longest suffix that is a known quote on its venue.
    Returns one row per trade quarantined only because of its ``symbol``, with ``msg_key`` and ``msg_value``,
    which are null if the symbol can't be split. New symbols persist for later ingestion into the same store.
    """
    store = Store.open(spark, store_dir)
    Deployment(store, data_dir, feeds=CATALOGUE_FEEDS).run(["ingest"])
    return recover_quarantined_trades(read_symbol_files(spark, data_dir), store)


def feeds_to_spreads(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Stream all five feeds through both topics into the trades, averages and diffs tables, and return the diffs.

    Returns one row per pair, minute and ``venue_pair`` whose averages differ by more than rounding error. Each
    of the two stages keeps its latest two minutes open, so the diffs end about four minutes before the
    feeds do.
    """
    store = Store.open(spark, store_dir)
    Deployment(store, data_dir).run(MAIN_PIPELINE_JOBS)
    return store.table(DIFFS).read().drop(*VENUE_PAIR_KEY)
