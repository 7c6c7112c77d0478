"""Streaming jobs that consume the trade topic to store, deduplicate and aggregate trades."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, now, window

from crossquote.functions.numbers import PRICE_TOLERANCE
from crossquote.functions.times import HOUR, MINUTE, to_interval_string
from crossquote.keys import LISTING_KEY, TRADE_COLS
from crossquote.maintenance.averages import revise_averages
from crossquote.operators import kernels
from crossquote.operators.messages import (
    decode_trades,
    encode_averages,
    clear_accepted_bytes,
)
from crossquote.operators.prices import price_aggregates
from crossquote.operators.relational import filter_accepted, filter_rejected
from crossquote.operators.spreads import compute_price_diffs
from crossquote.operators.trades import truncate_trade_time
from crossquote.sources.layout import (
    AVERAGE_TOPIC,
    AVERAGES,
    BAD_TRADE_MESSAGES,
    DIFFS,
    TRADES,
    UNIQUE_TRADES,
)
from crossquote.sources.store import Store
from crossquote.streaming.clock import (
    EVENT_TIME,
    with_event_time_watermark,
    window_start,
)
from crossquote.streaming.runner import StreamOutput

# Default watermark delay: how long after its end a window still accepts late rows.
ALLOWED_DELAY = MINUTE


def compute_finalised_averages(
    messages: DataFrame, delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Aggregate trade messages into minute prices, emitted once the latest trade is ``delay`` past the window end."""
    return (
        with_event_time_watermark(
            filter_accepted(decode_trades(messages)).select(*TRADE_COLS),
            "trade_time",
            delay,
        )
        .groupBy(window(EVENT_TIME, to_interval_string(MINUTE)), *LISTING_KEY)
        .agg(*price_aggregates(exact=True))
        .withColumn("window_start", window_start())
        .drop("window")
    )


def trade_storage_job(messages: DataFrame, store: Store) -> list[StreamOutput]:
    """Upsert all valid trades, including late ones, and quarantine invalid messages."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        trades = truncate_trade_time(filter_accepted(batch_df)).withColumnRenamed(
            "message_id", "trade_id"
        )
        store.table(TRADES).absorb(trades, label)
        store.dataset(BAD_TRADE_MESSAGES).absorb(filter_rejected(batch_df), label)

    return [
        StreamOutput(
            "trades", clear_accepted_bytes(decode_trades(messages)), write_batch
        )
    ]


def publishing_job(
    messages: DataFrame, store: Store, delay: timedelta = ALLOWED_DELAY
) -> list[StreamOutput]:
    """Store and publish finalised averages. A single aggregation keeps the table and topic consistent."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        store.table(AVERAGES).absorb(batch_df, label)
        store.topic(AVERAGE_TOPIC).publish(
            encode_averages(batch_df).withColumn("received_at", now()), label
        )

    return [
        StreamOutput(
            "averages", compute_finalised_averages(messages, delay), write_batch
        )
    ]


def averaging_job(
    messages: DataFrame,
    store: Store,
    delay: timedelta = ALLOWED_DELAY,
    portions: DataFrame | None = None,
) -> list[StreamOutput]:
    """Store trades and publish their averages. Trades later than ``delay`` are stored but not averaged.

    If given, ``portions`` is a rate-limited stream of the same topic, used as the source for trade storage.
    """
    return [
        *trade_storage_job(messages if portions is None else portions, store),
        *publishing_job(messages, store, delay),
    ]


def direct_spread_job(
    messages: DataFrame, store: Store, delay: timedelta = ALLOWED_DELAY
) -> list[StreamOutput]:
    """Store averages and their price diffs in one query, avoiding a second topic and watermark delay.

    All venues' averages for a minute are finalised in the same batch, so the diffs need no extra state.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        store.table(AVERAGES).absorb(batch_df, label)
        store.table(DIFFS).absorb(compute_price_diffs(batch_df, PRICE_TOLERANCE), label)

    return [
        StreamOutput(
            "direct_spreads", compute_finalised_averages(messages, delay), write_batch
        )
    ]


def revising_job(messages: DataFrame, store: Store) -> list[StreamOutput]:
    """Keep the averages table current after every batch, and let trades of any age revise it.

    The sums live in the table and not in streaming state, which would grow with the whole history.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        revise_averages(batch_df, store, label)

    return [
        StreamOutput(
            "revised_averages",
            filter_accepted(decode_trades(messages)).select(*TRADE_COLS),
            write_batch,
            cache=False,
        )
    ]


def deduplicating_job(
    messages: DataFrame, store: Store, memory: timedelta = HOUR
) -> list[StreamOutput]:
    """Deduplicate trades, emitting the first occurrence and expiring its state after ``memory``.

    The watermark uses processing time rather than event time, so no trade is dropped as late.
    Each task deduplicates locally first to avoid shuffling every copy of a trade to one task.
    """
    decoded = filter_accepted(decode_trades(messages)).select(*TRADE_COLS)
    # Adding zero normalises -0.0 to 0.0.
    trades = decoded.withColumns(
        {name: col(name) + 0.0 for name in ("price", "quantity")}
    )
    deduplicated = (
        trades.mapInArrow(kernels.distinct_per_batch, trades.schema.toNullable())
        .withColumn("seen_at", now())
        .withWatermark("seen_at", to_interval_string(memory))
        .dropDuplicatesWithinWatermark(list(TRADE_COLS))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        dataset = store.dataset(UNIQUE_TRADES)
        if dataset.find(label):
            # The replayed batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            dataset.absorb(batch_df, label)

    return [StreamOutput("unique_trades", deduplicated, write_batch, cache=False)]
