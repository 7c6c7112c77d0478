"""Ingest raw venue frames and publish them to the trade topic as normalised messages."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, unix_micros, when

from crossquote.functions.times import to_micros
from crossquote.keys import PAIR_KEY
from crossquote.operators.feeds import normalise_all
from crossquote.operators.messages import encode_trades
from crossquote.operators.relational import filter_accepted, filter_rejected
from crossquote.sources.filesystem import HadoopPath
from crossquote.sources.layout import BAD_FRAMES, TRADE_TOPIC
from crossquote.sources.store import Store
from crossquote.streaming.runner import StreamOutput


def ingest_job(
    frames_by_feed: Mapping[str, DataFrame],
    store: Store,
    catalogue: DataFrame | None = None,
    aliases: Mapping[str, str] | None = None,
    max_clock_lead: timedelta | None = None,
) -> list[StreamOutput]:
    """Publish the valid trades from each feed's stream and quarantine invalid records.

    ``aliases`` maps tickers that standard normalisation misses. Trades timestamped more than
    ``max_clock_lead`` after their arrival are also quarantined, as they would advance downstream
    watermarks and close windows early. The job is stateless and does not shuffle the frames.
    """
    normalised = normalise_all(frames_by_feed, catalogue)
    if aliases:
        normalised = normalised.replace(dict(aliases), subset=list(PAIR_KEY))
    if max_clock_lead is not None:
        is_future_dated = unix_micros("trade_time") - unix_micros(
            "received_at"
        ) > to_micros(max_clock_lead)
        reject_reason = coalesce("reject_reason", when(is_future_dated, "future_time"))
        normalised = normalised.withColumn("reject_reason", reject_reason)

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        sorted_trades = filter_accepted(batch_df).sortWithinPartitions(
            "frame_id", "part_no"
        )
        store.topic(TRADE_TOPIC).publish(encode_trades(sorted_trades), label)
        store.dataset(BAD_FRAMES).absorb(filter_rejected(batch_df), label)

    # The raw payload dominates row size, so keep it only for quarantined rows.
    pruned = normalised.withColumn(
        "content", when(col("reject_reason").isNotNull(), col("content"))
    )
    return [
        StreamOutput(_output_name(set(frames_by_feed), store), pruned, publish_batch)
    ]


def _output_name(feeds: set[str], store: Store) -> str:
    """Return the output name for feeds sharing a checkpoint. Reject regrouping, which would reprocess a feed."""
    for partition_name in HadoopPath(
        store.spark, store.progress("ingest")
    ).partition_names("feeds"):
        checkpointed_feeds = set(partition_name.removeprefix("feeds=").split("-"))
        if checkpointed_feeds != feeds and checkpointed_feeds & feeds:
            raise ValueError(
                f"This store ingests {sorted(checkpointed_feeds)} as one job; regrouping would publish trades twice."
            )
    return f"ingest/feeds={'-'.join(sorted(feeds))}"
