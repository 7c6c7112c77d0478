"""Apply a new ticker normalisation rule to historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    lit,
    raise_error,
    when,
)

from crossquote.functions.times import utc_day
from crossquote.keys import LISTING_KEY, PAIR_KEY, SPREAD_KEY
from crossquote.operators.prices import merged_price_aggregates
from crossquote.operators.spreads import compute_all_spreads
from crossquote.sources.layout import AVERAGES, SPREADS
from crossquote.sources.store import Store


def _has_ticker(*tickers: str) -> Column:
    return col("base").isin(*tickers) | col("quote").isin(*tickers)


def _apply_ticker_rename(averages: DataFrame, old: str, new: str) -> DataFrame:
    """Rename the ticker in ``averages``, dropping rows whose base and quote would become identical."""
    becomes_self_pair = (
        _has_ticker(old) & col("base").isin(old, new) & col("quote").isin(old, new)
    )
    return averages.filter(~becomes_self_pair).replace(old, new, list(PAIR_KEY))


def rename_ticker(store: Store, old: str, new: str) -> None:
    """Rename a ticker in the averages and spreads tables, merging listings that end up with the same key.

    Only days containing the old ticker are rewritten. The averages table determines the remaining
    work and is updated last, so an interrupted run is safe to retry.
    """
    if old == new:
        raise ValueError("The new ticker must differ from the old one.")
    averages = store.table(AVERAGES)
    spreads = store.table(SPREADS)
    is_affected = _has_ticker(old, new)
    outdated = averages.read().filter(_has_ticker(old))
    days = [
        row[0] for row in outdated.select(utc_day("window_start")).distinct().collect()
    ]
    no_sums_error = raise_error(
        "An average that was loaded from the topic has no sums to merge; backfill it first."
    )
    merged = (
        _apply_ticker_rename(averages.read(days).filter(is_affected), old, new)
        .withColumn("volume", coalesce("volume", no_sums_error))
        .groupBy("window_start", *LISTING_KEY)
        .agg(*merged_price_aggregates())
    )
    spreads.rewrite(
        days,
        lambda stored: stored.filter(~is_affected).unionByName(
            compute_all_spreads(merged)
        ),
    )
    averages.rewrite(
        days,
        lambda stored: stored.filter(~is_affected).unionByName(
            merged, allowMissingColumns=True
        ),
    )


def rename_ticker_with_report(store: Store, old: str, new: str) -> DataFrame:
    """Run `rename_ticker` and return the spreads table with each row's ``outcome``: inserted, revised or kept."""
    spread_key = ["window_start", *SPREAD_KEY]
    pair_minute_key = ["window_start", *PAIR_KEY]
    previous = (
        store.table(SPREADS).read().select(*spread_key, lit(True).alias("was_stored"))
    )
    renamed = _apply_ticker_rename(
        store.table(AVERAGES).read().filter(_has_ticker(old)), old, new
    )
    rename_ticker(store, old, new)
    outcome = (
        when(col("was_stored").isNull(), "inserted")
        .when(
            arrays_overlap("renamed_venues", array("low_venue", "high_venue")),
            "revised",
        )
        .otherwise("kept")
    )
    return (
        store.table(SPREADS)
        .read()
        .join(previous, spread_key, "left")
        .join(
            renamed.groupBy(*pair_minute_key).agg(
                collect_set("venue").alias("renamed_venues")
            ),
            pair_minute_key,
            "left",
        )
        .select(*spread_key, "low_price", "high_price", outcome.alias("outcome"))
    )
