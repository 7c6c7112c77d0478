"""Infer new symbols from quarantined trades, and publish the trades whose symbols now resolve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, when

from crossquote.functions.numbers import parse_number
from crossquote.keys import PAIR_KEY
from crossquote.maintenance.catalogue import build_full_catalogue
from crossquote.operators.catalogue import split_by_known_quotes
from crossquote.operators.messages import encode_trades
from crossquote.operators.relational import join_lookup
from crossquote.sources.datasets import batch_label
from crossquote.sources.layout import BAD_FRAMES, CATALOGUE, TRADE_TOPIC
from crossquote.sources.store import Store


def _is_unknown_symbol_reject() -> Column:
    """Return whether an unknown symbol is the only reason a quarantined trade cannot be published."""
    fields = (
        col("symbol"),
        col("trade_time"),
        parse_number(col("price")),
        parse_number(col("quantity")),
    )
    return (col("reject_reason") == "unknown_symbol") & least(
        *[field.isNotNull() for field in fields]
    )


def recover_quarantined_trades(symbol_files: DataFrame, store: Store) -> DataFrame:
    """Extend the catalogue, and move trades whose symbols now resolve from the quarantine to the trade topic.

    Returns every trade rejected only for an unknown symbol, with its message (null if still quarantined).
    Ingestion must be stopped while this runs. After a failure, rerun this before resuming ingestion
    to avoid publishing duplicates.
    """
    quarantine = store.dataset(BAD_FRAMES)
    symbol_key = ["venue", "symbol"]
    rejected = quarantine.read()
    label = batch_label("recovery", quarantine.version())
    known = build_full_catalogue(symbol_files, store)
    unknown = (
        rejected.filter(_is_unknown_symbol_reject())
        .select(*symbol_key)
        .distinct()
        .join(known, symbol_key, "left_anti")
    )
    catalogue = store.table(CATALOGUE)
    catalogue.replace(
        known.unionByName(
            split_by_known_quotes(unknown, symbol_files), allowMissingColumns=True
        )
    )

    encoded = encode_trades(
        join_lookup(
            rejected,
            catalogue.read().select(*symbol_key, *PAIR_KEY),
            symbol_key,
            "left",
        )
    )
    is_recovered = _is_unknown_symbol_reject() & col("base").isNotNull()
    if not encoded.filter(is_recovered).isEmpty():
        store.topic(TRADE_TOPIC).publish(encoded.filter(is_recovered), label)
        quarantine.replace(encoded.filter(~is_recovered))
    message_cols = [
        when(is_recovered, col(name)).alias(name) for name in ("msg_key", "msg_value")
    ]
    return encoded.filter(_is_unknown_symbol_reject()).select(
        *symbol_key, *message_cols
    )
