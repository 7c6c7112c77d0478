"""Streaming jobs that consume the average topic to compute cross-venue price diffs and spread alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, window

from crossquote.functions.times import MINUTE, to_interval_string
from crossquote.keys import LISTING_KEY
from crossquote.operators.alerts import update_alerts, compute_minute_edges
from crossquote.operators.messages import decode_averages
from crossquote.operators.relational import filter_accepted, filter_rejected
from crossquote.operators.spreads import filter_by_venues, compute_price_diffs
from crossquote.sources.layout import ALERTS, BAD_AVERAGE_MESSAGES, DIFFS, OPEN_ALERTS
from crossquote.sources.store import Store
from crossquote.streaming.averaging import ALLOWED_DELAY
from crossquote.streaming.clock import (
    EVENT_TIME,
    with_event_time_watermark,
    window_start,
)
from crossquote.streaming.runner import StreamOutput


def compute_finalised_prices(
    messages: DataFrame, delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Emit the last delivered price per listing and minute once event time is ``delay`` past the minute's end.

    State is one price per listing and open window, so a redelivery overwrites the price instead of accumulating.
    """
    averages = filter_accepted(decode_averages(messages)).select(
        "window_start", *LISTING_KEY, "price", "message_id"
    )
    return (
        with_event_time_watermark(averages, "window_start", delay)
        .groupBy(window(EVENT_TIME, to_interval_string(MINUTE)), *LISTING_KEY)
        .agg(max_by("price", "message_id").alias("price"))
        .select(window_start(), *LISTING_KEY, "price")
    )


def spread_job(
    messages: DataFrame,
    store: Store,
    venues: DataFrame | None = None,
    tolerance: float = 0.0,
    delay: timedelta = ALLOWED_DELAY,
) -> list[StreamOutput]:
    """Store price diffs between ``venues`` per finalised minute and trading pair, and quarantine invalid messages."""

    def write_diffs(batch_df: DataFrame, label: str) -> None:
        # Filter venues after the aggregation so that messages from any venue advance the watermark.
        store.table(DIFFS).absorb(
            compute_price_diffs(filter_by_venues(batch_df, venues), tolerance), label
        )

    quarantine = store.dataset(BAD_AVERAGE_MESSAGES)
    return [
        StreamOutput("diffs", compute_finalised_prices(messages, delay), write_diffs),
        StreamOutput(
            "bad_averages",
            filter_rejected(decode_averages(messages)),
            quarantine.absorb,
            cache=False,
        ),
    ]


def alert_job(
    messages: DataFrame,
    store: Store,
    open_at: float = 0.01,
    clear_below: float = 0.005,
    delay: timedelta = ALLOWED_DELAY,
) -> list[StreamOutput]:
    """Open an alert when a pair's spread reaches ``open_at``, and update it until the spread is below ``clear_below``.

    Open alerts are persisted after each batch, so they survive a restart.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        alerts_table = store.table(ALERTS)
        open_alerts = store.dataset(OPEN_ALERTS)
        if open_alerts.find(label):
            return
        alerts = update_alerts(
            compute_minute_edges(batch_df), open_alerts.read(), open_at, clear_below
        )
        committed_alerts = alerts_table.written_by(alerts_table.absorb(alerts, label))
        open_alerts.replace(committed_alerts.filter(col("cleared_at").isNull()), label)

    return [
        StreamOutput("alerts", compute_finalised_prices(messages, delay), write_batch)
    ]
