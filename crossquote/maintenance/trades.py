"""Move trades between the archive, the topic and the keyed tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from crossquote.functions.times import utc_day
from crossquote.keys import PAIR_KEY
from crossquote.operators.messages import encode_trades, validate_encodable
from crossquote.operators.relational import filter_accepted, filter_rejected
from crossquote.operators.trades import truncate_trade_time, filter_complete_trades
from crossquote.sources.datasets import VERSION, Commit, batch_label
from crossquote.sources.layout import TRADE_TOPIC, UNENCODABLE_TRADES
from crossquote.sources.store import Store
from crossquote.sources.tables import KeyedTable


def publish_archive(trades: DataFrame, store: Store, label: str) -> None:
    """Publish archived trades under their trade ids and quarantine unencodable ones. Idempotent per ``label``."""
    validated = validate_encodable(trades)
    messages = encode_trades(filter_accepted(validated)).withColumnRenamed(
        "trade_id", "message_id"
    )
    store.topic(TRADE_TOPIC).publish(messages, label)
    store.dataset(UNENCODABLE_TRADES).append(filter_rejected(validated), label)


def upsert_trades(trades: DataFrame, table: KeyedTable, label: str) -> Commit:
    """Upsert ``trades``, skipping incomplete ones. Idempotent per ``label``."""
    return table.upsert(truncate_trade_time(filter_complete_trades(trades)), label)


def get_merge_outcomes(table: KeyedTable, commit: Commit) -> DataFrame:
    """Return the latest trade per key with its ``outcome`` since ``commit``: ``kept``, ``inserted`` or ``updated``."""
    latest = F.max(struct(*table.spec.order, "price", "quantity"))
    outcome = (
        when(F.max(VERSION) < commit.version, "kept")
        .when(F.min(VERSION) >= commit.version, "inserted")
        .otherwise("updated")
    )
    value_cols = [
        latest[name].alias(name) for name in ("trade_id", "price", "quantity")
    ]
    return (
        table.stored_rows()
        .groupBy(*table.spec.key)
        .agg(*value_cols, outcome.alias("outcome"))
    )


def compact_with_report(table: KeyedTable) -> DataFrame:
    """Compact a trades table and report the stored row counts before and after, per day and pair."""
    day_and_pair = [utc_day("trade_time").alias("trade_day"), *PAIR_KEY]
    before = (
        table.stored_rows().groupBy(*day_and_pair).agg(count("*").alias("rows_before"))
    )
    table.compact()
    after = (
        table.stored_rows()
        .groupBy(*day_and_pair)
        .agg(
            count("*").alias("rows_after"),
            F.sum("quantity").alias("volume_after"),
            F.max("trade_id").alias("last_trade_id"),
        )
    )
    return before.join(after, ["trade_day", *PAIR_KEY], "left")


def archive_trades(live: KeyedTable, cold: KeyedTable, cutoff: datetime) -> None:
    """Move trades before ``cutoff`` (UTC if naive) from ``live`` to ``cold``, without reading later days.

    Trades are copied before they are deleted, so an interruption loses no data and a rerun completes the
    move. The live table's writer must be stopped while this runs. Its old files become `Dataset.superseded`.
    """
    cutoff = cutoff.replace(tzinfo=cutoff.tzinfo or UTC).astimezone(UTC)
    if not (old_trades := live.read_period(end=cutoff)).isEmpty():
        cold.upsert(old_trades, batch_label(f"before {cutoff}", live.dataset.version()))
        days = [day for day in live.days() if day <= cutoff.date()]
        live.rewrite(days, lambda stored: stored.filter(col("trade_time") >= cutoff))


def build_archive_report(live: KeyedTable, cold: KeyedTable) -> DataFrame:
    """Return each table's row count and volume, and the oldest live trade time, per day and pair."""
    trades = (
        live.read()
        .withColumn("is_live", lit(True))
        .unionByName(cold.read().withColumn("is_live", lit(False)))
    )
    tiers = {"live": col("is_live"), "cold": ~col("is_live")}
    return trades.groupBy(utc_day("trade_time").alias("trade_day"), *PAIR_KEY).agg(
        *[count_if(in_tier).alias(f"{tier}_rows") for tier, in_tier in tiers.items()],
        *[
            F.sum(col("quantity") * in_tier.cast("int")).alias(f"{tier}_volume")
            for tier, in_tier in tiers.items()
        ],
        F.min(when(tiers["live"], col("trade_time"))).alias("oldest_live"),
    )
