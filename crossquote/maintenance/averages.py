"""Fill and repair the averages table, and the diffs that are served with it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, raise_error, when

from crossquote.functions.numbers import has_multiple_values
from crossquote.functions.times import utc_day
from crossquote.keys import LISTING_KEY
from crossquote.operators.messages import decode_averages
from crossquote.operators.prices import merged_price_aggregates, compute_minute_prices
from crossquote.operators.relational import (
    filter_accepted,
    first_failed_check,
    filter_rejected,
)
from crossquote.operators.spreads import filter_by_venues, compute_price_diffs
from crossquote.operators.trades import filter_complete_trades, completeness_checks
from crossquote.session import materialise
from crossquote.sources.datasets import Commit
from crossquote.sources.layout import (
    AVERAGES,
    BAD_AVERAGE_MESSAGES,
    DIFFS,
    INCOMPLETE_TRADES,
)
from crossquote.sources.store import Store

_KEY = ["window_start", *LISTING_KEY]


def backfill_averages(trades: DataFrame, store: Store) -> None:
    """Replace the averages table with the minute prices of all complete ``trades``; quarantine the others."""
    store.table(AVERAGES).replace(
        compute_minute_prices(filter_complete_trades(trades), exact=True)
    )
    validated = trades.withColumn(
        "reject_reason", first_failed_check(completeness_checks())
    )
    store.dataset(INCOMPLETE_TRADES).replace(filter_rejected(validated))


def revise_averages(trades: DataFrame, store: Store, label: str) -> Commit:
    """Merge a batch of ``trades`` into the stored sums. Idempotent per ``label``.

    Reads only the affected days and writes only the affected minutes.
    """
    table = store.table(AVERAGES)
    if existing_commit := table.dataset.find(label):
        return existing_commit
    updates = compute_minute_prices(trades, exact=True)
    if not table.dataset.version():
        return table.absorb(updates, label)

    updates = materialise(updates)
    days = [
        row[0] for row in updates.select(utc_day("window_start")).distinct().collect()
    ]
    no_sums_error = raise_error(
        "An average that was loaded from the topic has no sums to revise; backfill it first."
    )
    stored = (
        table.read(days)
        .select(*updates.columns)
        .join(updates, _KEY, "left_semi")
        .withColumn("volume", coalesce("volume", no_sums_error))
    )
    return table.absorb(
        updates.unionByName(stored).groupBy(*_KEY).agg(*merged_price_aggregates()),
        label,
    )


def get_average_changes(store: Store, commit: Commit) -> DataFrame:
    """Return the rows written by a `revise_averages` commit, with their previous prices."""
    table = store.table(AVERAGES)
    previous = table.read(as_of=commit.version - 1).select(
        *_KEY, col("price").alias("old_price"), col("trade_count").alias("old_trades")
    )
    return (
        table.written_by(commit)
        .join(previous, _KEY, "left")
        .select(
            *_KEY,
            "old_price",
            "price",
            (col("trade_count") - coalesce("old_trades", lit(0))).alias("new_trades"),
            when(col("old_trades").isNull(), "inserted")
            .otherwise("revised")
            .alias("outcome"),
        )
    )


def load_average_messages(messages: DataFrame, store: Store, label: str) -> None:
    """Upsert a dump of the average topic and quarantine invalid messages. Idempotent per ``label``.

    Stores the latest price per key, its number of ``deliveries`` in the dump, and whether it ``changed`` across them.
    """
    decoded = decode_averages(messages)
    delivery_count = count("*")
    is_partly_null = count("price").between(1, delivery_count - 1)
    latest_prices = (
        filter_accepted(decoded)
        .groupBy(*_KEY)
        .agg(
            max_by("price", "message_id").alias("price"),
            delivery_count.alias("deliveries"),
            (is_partly_null | has_multiple_values("price"))
            .eqNullSafe(True)
            .alias("changed"),
        )
    )
    store.table(AVERAGES).upsert(latest_prices, label)
    store.dataset(BAD_AVERAGE_MESSAGES).append(filter_rejected(decoded), label)


def rebuild_diffs(
    store: Store, venues: DataFrame | None = None, label: str | None = None
) -> None:
    """Rebuild the diffs table from the stored averages, unless ``label`` has already been committed."""
    store.table(DIFFS).replace(
        compute_price_diffs(filter_by_venues(store.table(AVERAGES).read(), venues)),
        label,
    )
