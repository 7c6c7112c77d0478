"""Batch jobs that rebuild, merge, repair and compact the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crossquote.functions.tickers import DOLLAR, TETHER
from crossquote.keys import AVERAGE_COLS, TRADE_COLS
from crossquote.maintenance.averages import (
    get_average_changes,
    backfill_averages,
    load_average_messages,
    revise_averages,
)
from crossquote.maintenance.tickers import rename_ticker_with_report
from crossquote.maintenance.trades import (
    build_archive_report,
    archive_trades,
    compact_with_report,
    get_merge_outcomes,
    publish_archive,
    upsert_trades,
)
from crossquote.maintenance.validation import decode_average_dump, decode_trade_dump
from crossquote.operators.deliveries import (
    get_arrival_boundaries,
    split_by_id_range,
    split_at_midpoint,
)
from crossquote.operators.spreads import compute_all_spreads
from crossquote.operators.trades import filter_usable_trades
from crossquote.plans.loading import read_prices
from crossquote.sources import layout
from crossquote.sources.inputs import get_input_label, read_input
from crossquote.sources.store import Store


def decode_trade_messages(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Decode a dump of the trade topic, quarantining invalid messages with their raw bytes and reject reason.

    One row per message. Rejected messages have null fields and the first ``reject_reason`` that applies:
    ``bad_key``, ``bad_time``, ``bad_value`` or ``bad_number``.
    """
    decoded = decode_trade_dump(
        read_input(spark, data_dir, "trade_messages"), Store.open(spark, store_dir)
    )
    return decoded.select("message_id", *TRADE_COLS, "reject_reason")


def decode_average_messages(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Decode a dump of the average topic, quarantining invalid messages with their raw bytes and reject reason.

    One row per message. Rejected messages have null fields and the first ``reject_reason`` that applies:
    ``bad_key``, ``bad_time`` or ``bad_number``.
    """
    decoded = decode_average_dump(
        read_input(spark, data_dir, "average_messages"), Store.open(spark, store_dir)
    )
    return decoded.select("message_id", *AVERAGE_COLS, "reject_reason")


def replay_trades_to_topic(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish the archive to the trade topic so that the streaming jobs can reprocess historical data.

    Returns each message with its ``trade_id``; the encoding is lossless. Trades are quarantined if they are
    incomplete or have a name that is empty or contains a comma.
    """
    store = Store.open(spark, store_dir)
    publish_archive(
        read_input(spark, data_dir, "trades"),
        store,
        get_input_label(spark, data_dir, "trades"),
    )
    string_cols = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return (
        store.topic(layout.TRADE_TOPIC)
        .read()
        .select(col("message_id").alias("trade_id"), *string_cols)
    )


def backfill_minute_averages(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Recompute the averages table from the whole archive, late trades and the newest minutes included.

    Returns the table, with ``volume`` and ``trade_count``. Like the live job it counts zero and negative
    numbers; trades with a missing or non-finite field are quarantined. A rerun replaces the table.
    """
    store = Store.open(spark, store_dir)
    backfill_averages(read_input(spark, data_dir, "trades"), store)
    return (
        store.table(layout.AVERAGES)
        .read()
        .select(*AVERAGE_COLS, "volume", "trade_count")
    )


def backfill_spreads(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Backfill spreads for every venue pair from the archive, keeping the zero spreads that the live job drops.

    Returns the spreads table: one row per minute, pair and venue pair, with both prices, their ``diff`` and their
    relative ``gap``. A rerun overwrites the table.
    """
    table = Store.open(spark, store_dir).table(layout.SPREADS)
    table.replace(compute_all_spreads(read_prices(spark, data_dir)))
    return table.read()


def rebuild_averages_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the averages table from the average topic, showing which rows were redelivered or changed.

    One row per minute and listing, with the last valid message's price, the number of ``deliveries``, and
    whether the price ``changed`` between them. Loading the same dump again does nothing.
    """
    store = Store.open(spark, store_dir)
    label = get_input_label(spark, data_dir, "average_messages")
    load_average_messages(read_input(spark, data_dir, "average_messages"), store, label)
    return (
        store.table(layout.AVERAGES)
        .read()
        .select(*AVERAGE_COLS, "deliveries", "changed")
    )


def merge_new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first half of the archive, upsert the second half, and report the outcome for each key.

    Returns the merged table, keyed by listing and millisecond. The second half takes precedence, as does the
    highest id within a half. Each key's ``outcome`` is ``kept``, ``inserted`` or ``updated``.
    """
    table = Store.open(spark).table(layout.DELIVERED_TRADES)
    old_trades, new_trades = split_at_midpoint(read_input(spark, data_dir, "trades"))
    upsert_trades(old_trades, table, "old")
    return get_merge_outcomes(table, upsert_trades(new_trades, table, "new"))


def repair_stored_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store averages for the first half of the archive, update them with the second half, and return the changes.

    One row per minute and listing that received ``new_trades``, with its ``old_price`` and an ``outcome`` of
    ``revised`` or ``inserted``. No other rows are rewritten.
    """
    store = Store.open(spark)
    old_trades, new_trades = split_at_midpoint(read_input(spark, data_dir, "trades"))
    revise_averages(filter_usable_trades(old_trades), store, "old")
    return get_average_changes(
        store, revise_averages(filter_usable_trades(new_trades), store, "new")
    )


def compact_trade_table(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Append the archive to a trades table in batches, compact it to one row per key, and reconcile row counts.

    One row per day and pair, with the stored row counts before and after compaction, and the volume and maximum
    id of the remaining rows.
    """
    table = Store.open(spark).table(layout.TRADES)
    for batch_id, batch in enumerate(
        split_by_id_range(read_input(spark, data_dir, "trades"), "trade_id", batches)
    ):
        upsert_trades(batch, table, f"batch-{batch_id}")
    return compact_with_report(table)


def archive_old_trades(
    spark: SparkSession, data_dir: str, *, cutoff: str | None = None
) -> DataFrame:
    """Populate the trades table, move trades before a cutoff to a cold table, and reconcile row counts.

    One row per day and pair, with each table's row count and volume, and the ``oldest_live`` trade. ``cutoff`` is an
    ISO timestamp; it defaults to 75% of the way through the archive's arrival time range, truncated to the minute.
    """
    store = Store.open(spark)
    trades = read_input(spark, data_dir, "trades")
    live_table = store.table(layout.TRADES)
    cold_table = store.table(layout.COLD_TRADES)
    upsert_trades(trades, live_table, "archive")
    if cutoff:
        cutoff_time = datetime.fromisoformat(cutoff)
    else:
        cutoff_time = get_arrival_boundaries(trades, 4)[2].replace(
            second=0, microsecond=0
        )
    archive_trades(live_table, cold_table, cutoff_time)
    return build_archive_report(live_table, cold_table)


def migrate_renamed_ticker(
    spark: SparkSession, data_dir: str, *, old: str = TETHER, new: str = DOLLAR
) -> DataFrame:
    """Store the archive's averages and spreads, rename a ticker in both, and report the outcome for each spread.

    Listings whose keys now collide are merged, and pairs between the two tickers are dropped. Returns the spreads table
    with an ``outcome``: ``inserted`` for a new key, ``revised`` if a price now includes renamed trades, else ``kept``.
    """
    store = Store.open(spark)
    store.table(layout.AVERAGES).replace(read_prices(spark, data_dir))
    store.table(layout.SPREADS).replace(
        compute_all_spreads(store.table(layout.AVERAGES).read())
    )
    return rename_ticker_with_report(store, old, new)
