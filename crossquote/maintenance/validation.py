"""Split topic dumps and the archive into accepted and quarantined rows, writing both in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from crossquote.analytics.quality import with_verdict
from crossquote.operators.messages import (
    decode_averages,
    decode_trades,
    clear_accepted_bytes,
)
from crossquote.sources.layout import (
    DECODED_AVERAGES,
    DECODED_TRADES,
    VALIDATED_TRADES,
    DatasetSpec,
)
from crossquote.sources.store import Store


def decode_trade_dump(messages: DataFrame, store: Store) -> DataFrame:
    """Write the trades decoded from a topic dump, quarantine invalid messages with raw bytes, and return both."""
    decoded = clear_accepted_bytes(decode_trades(messages))
    return _write_by_status(
        decoded, col("reject_reason").isNull(), DECODED_TRADES, store
    )


def decode_average_dump(messages: DataFrame, store: Store) -> DataFrame:
    """Write the averages decoded from a topic dump, quarantine invalid messages with raw bytes, and return both."""
    decoded = clear_accepted_bytes(decode_averages(messages))
    return _write_by_status(
        decoded, col("reject_reason").isNull(), DECODED_AVERAGES, store
    )


def validate_archive(trades: DataFrame, venues: DataFrame, store: Store) -> DataFrame:
    """Write valid trades, quarantine invalid ones with their ``verdict``, and return both."""
    return _write_by_status(
        with_verdict(trades, venues), col("verdict") == "ok", VALIDATED_TRADES, store
    )


def _write_by_status(
    df: DataFrame, is_accepted: Column, spec: DatasetSpec, store: Store
) -> DataFrame:
    dataset = store.dataset(spec)
    dataset.replace(
        df.withColumn("status", when(is_accepted, "accepted").otherwise("quarantined"))
    )
    return dataset.read()
