"""Serving queries for the front end: pair options and deviation chart data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossquote.analytics import charts
from crossquote.functions.tickers import BITCOIN, DOLLAR, VENUE_IDS
from crossquote.functions.times import HOUR, MINUTE
from crossquote.maintenance.averages import load_average_messages, rebuild_diffs
from crossquote.maintenance.catalogue import check_symbol_files
from crossquote.operators.messages import get_latest_averages
from crossquote.operators.spreads import filter_by_venues
from crossquote.plans.loading import DEFAULT_VENUE
from crossquote.sources.inputs import get_input_label, read_input, read_symbol_files
from crossquote.sources.layout import AVERAGES, DEVIATIONS, DIFFS
from crossquote.sources.store import Store


def _read_chart_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = get_latest_averages(read_input(spark, data_dir, "average_messages"))
    return filter_by_venues(prices, read_input(spark, data_dir, "venues"))


def _populate_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    """Return a store populated with the recorded topic's averages and diffs, skipping writes if already loaded."""
    store = Store.open(spark, store_dir)
    label = get_input_label(spark, data_dir, "average_messages")
    load_average_messages(read_input(spark, data_dir, "average_messages"), store, label)
    diffs_label = f"{store.table(AVERAGES).dataset.version()}-{get_input_label(spark, data_dir, 'venues')}"
    rebuild_diffs(store, read_input(spark, data_dir, "venues"), label=diffs_label)
    return store


def venue_pair_options(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return each venue's sorted, standardised pair options for charting, and record rejected lines in the store.

    One row per accepted line of the symbol files, formatted as ``base/quote`` and numbered per venue by
    ``option_no``. Duplicate lines are kept.
    """
    lines = check_symbol_files(
        read_symbol_files(spark, data_dir), Store.open(spark, store_dir)
    )
    return charts.list_pair_options(lines, read_input(spark, data_dir, "venues"))


def deviation_chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = BITCOIN,
    quote: str = DOLLAR,
    venue: str = DEFAULT_VENUE,
    utc_offset_hours: float = -5.0,
    store_dir: str | None = None,
) -> DataFrame:
    """Populate the averages and diffs tables, then build chart series of price deviations from the reference venue.

    One point per minute and other venue whose price differs from the reference price. ``deviation`` is a
    fraction of the reference price, ``display_time`` is the minute shifted by a fixed UTC offset, and ``point_no``
    numbers each venue's points, latest first.
    """
    store = _populate_store(spark, data_dir, store_dir)
    venues = read_input(spark, data_dir, "venues")
    averages = store.table(AVERAGES).read()
    diffs = store.table(DIFFS).read()
    return charts.build_chart_series(
        averages, diffs, venues, (base, quote), venue, utc_offset_hours * HOUR
    )


def read_pair_history(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = BITCOIN,
    quote: str = DOLLAR,
    start: str | None = "2023-11-04 23:50",
    end: str | None = "2023-11-11 23:50",
    store_dir: str | None = None,
) -> DataFrame:
    """Populate the averages and diffs tables, then read one pair's rows in a time range without a full scan.

    One row per stored row from ``start`` up to ``end`` (ISO timestamps in UTC, or None for unbounded). ``series`` is
    a venue or venue pair, ``amount`` is the price or diff, and ``point_no`` numbers the points, latest first.
    """
    store = _populate_store(spark, data_dir, store_dir)
    time_range = [bound and datetime.fromisoformat(bound) for bound in (start, end)]
    averages, diffs = (
        store.table(spec).read_period(*time_range) for spec in (AVERAGES, DIFFS)
    )
    return charts.build_pair_series(averages, diffs, (base, quote))


def deviation_all_pairs(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Precompute all deviation charts into a table sorted by pair and reference venue for fast lookups.

    One row per pair, minute, ``selected_venue`` and ``other_venue`` with different prices. ``deviation`` is
    a fraction of the reference price, which must be non-zero.
    """
    table = Store.open(spark, store_dir).table(DEVIATIONS)
    table.replace(charts.compute_all_deviations(_read_chart_prices(spark, data_dir)))
    return table.read()


def downsample_deviation_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    venue: str = DEFAULT_VENUE,
    bucket_minutes: int = 15,
) -> DataFrame:
    """Downsample each pair's deviation chart into buckets of ``bucket_minutes``, preserving spikes.

    One row per pair, other venue and bucket, with the point count and the first, last, minimum and maximum
    deviation from the reference ``venue``.
    """
    return charts.downsample(
        charts.compute_venue_deviations(_read_chart_prices(spark, data_dir), venue),
        bucket_minutes * MINUTE,
    )


def venue_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each pair's published minute prices across the seven venues.

    One row per minute and pair with at least one price, with a column per venue id. ``venue_count`` is the
    number of non-null prices.
    """
    return charts.pivot_prices_by_venue(
        get_latest_averages(read_input(spark, data_dir, "average_messages")), VENUE_IDS
    )
