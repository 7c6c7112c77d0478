"""Batch jobs quarantine invalid records and are idempotent. The invalid rows are synthetic test data."""

import math
from itertools import permutations

import pytest

from crossquote.maintenance.averages import (
    get_average_changes,
    backfill_averages,
    load_average_messages,
    revise_averages,
)
from crossquote.maintenance.tickers import rename_ticker
from crossquote.maintenance.trades import (
    archive_trades,
    get_merge_outcomes,
    upsert_trades,
)
from crossquote.maintenance.validation import decode_trade_dump, validate_archive
from crossquote.operators.deliveries import split_by_id_range, split_at_midpoint
from crossquote.operators.prices import compute_minute_prices
from crossquote.operators.spreads import compute_all_spreads
from crossquote.sources.layout import (
    AVERAGES,
    BAD_AVERAGE_MESSAGES,
    COLD_TRADES,
    DELIVERED_TRADES,
    INCOMPLETE_TRADES,
    SPREADS,
    TRADES,
)
from crossquote.sources.tables import KeyedTable
from tests.builders import time_at, average_messages, make_messages, trades, make_venues
from tests.compare import assert_same_rows, collect_rows


def test_backfill_replaces_rows_without_duplicates(spark, store):
    archive = trades(
        spark,
        [(time_at(0), "x", 2, 1), (None, "x", 2, 1), (time_at(0), "x", math.nan, 1)],
    )
    backfill_averages(
        trades(spark, [(time_at(0), "x", 9, 1), (time_at(1), "x", 9, 1)]), store
    )
    for _ in range(2):
        backfill_averages(archive, store)

    assert collect_rows(
        store.table(AVERAGES).stored_rows().select("window_start", "price")
    ) == [(time_at(0), 2)]
    quarantined = (
        store.dataset(INCOMPLETE_TRADES).read().select("trade_id", "reject_reason")
    )
    assert_same_rows(quarantined, [(2, "missing_field"), (3, "not_finite")])


def test_revision_is_incremental_idempotent_and_matches_full_recomputation(
    spark, store
):
    old_trades = trades(
        spark,
        [
            (time_at(0), "x", 10, 1),
            (time_at(1), "x", 10, 1),
            (time_at(3000), "x", 10, 1),
        ],
    )
    new_trades = trades(spark, [(time_at(1), "x", 20, 3), (time_at(2), "x", 5, 1)])
    revise_averages(old_trades, store, "old")
    revision = revise_averages(new_trades, store, "new")
    assert revise_averages(new_trades, store, "new") == revision

    changes = get_average_changes(store, revision).drop("base", "quote", "venue")
    assert_same_rows(
        changes,
        [(time_at(1), 10, 17.5, 1, "revised"), (time_at(2), None, 5, 1, "inserted")],
    )
    recomputed = compute_minute_prices(old_trades.union(new_trades))
    assert_same_rows(
        store.table(AVERAGES).read().select(*recomputed.columns),
        collect_rows(recomputed),
    )


def test_loading_average_messages_is_idempotent(spark, store):
    messages = average_messages(spark, [(0, "x", 1), (0, "x", 2), (0, "y", "None")])
    for _ in range(2):
        load_average_messages(messages, store, "dump")
    assert collect_rows(
        store.table(AVERAGES).stored_rows().select("venue", "price")
    ) == [("x", 2)]
    assert collect_rows(
        store.dataset(BAD_AVERAGE_MESSAGES).read().select("msg_value")
    ) == [(b"None",)]


def test_revising_average_without_sums_fails_and_leaves_it_unchanged(spark, store):
    load_average_messages(average_messages(spark, [(0, "x", 1)]), store, "dump")
    with pytest.raises(Exception, match="backfill it first"):
        revise_averages(trades(spark, [(time_at(0), "x", 5, 1)]), store, "late")
    assert collect_rows(store.table(AVERAGES).read().select("price")) == [(1,)]


def test_trade_upsert_is_idempotent(spark, store):
    table = store.table(DELIVERED_TRADES)
    upsert_trades(
        trades(spark, [(time_at(0), "x", 1, 1), (time_at(1), "x", 1, 1)], first_id=50),
        table,
        "old",
    )
    for _ in range(2):
        revision = upsert_trades(
            trades(spark, [(time_at(1), "x", 2, 1), (time_at(2), "x", 2, 1)]),
            table,
            "new",
        )
    outcomes = get_merge_outcomes(table, revision).select("trade_id", "outcome")
    assert_same_rows(outcomes, [(50, "kept"), (1, "updated"), (2, "inserted")])


def test_rejected_message_is_quarantined_with_raw_bytes(spark, store):
    actual = decode_trade_dump(
        make_messages(spark, [(f"{time_at(0)},A,B,x", "1,1"), (b"\xff", "1,1")]), store
    )
    expected = [
        ("accepted", None, None, None),
        ("quarantined", "bad_key", b"\xff", b"1,1"),
    ]
    assert_same_rows(
        actual.select("status", "reject_reason", "msg_key", "msg_value"), expected
    )


def test_only_valid_trades_are_accepted(spark, store):
    archive = trades(
        spark,
        [
            (time_at(0), "x", 1, 1),
            (time_at(0), "x", 1, 1),
            (time_at(0), "y", 0, 1),
            (time_at(0), "x", 0, 1),
        ],
    )
    actual = (
        validate_archive(archive, make_venues(spark, "x"), store)
        .orderBy("trade_id")
        .select("status", "verdict")
    )
    expected_rejections = [
        ("quarantined", reason)
        for reason in ("repeat", "unknown_venue", "not_positive")
    ]
    assert collect_rows(actual) == [("accepted", "ok"), *expected_rejections]


@pytest.mark.parametrize("size", [0, 1, 2, 7])
def test_split_batches_contain_every_row_once_in_order(spark, size):
    archive = trades(spark, [(time_at(0), "x", 1, 1)] * size)
    for batches in (
        split_at_midpoint(archive),
        split_by_id_range(archive, "trade_id", 3),
    ):
        assert [row[0] for batch in batches for row in collect_rows(batch)] == list(
            range(1, size + 1)
        )


def test_quantities_cancel_in_any_order_and_extreme_magnitudes_are_preserved(
    spark, store
):
    orderings = list(permutations([0.1, 0.2, -0.1, -0.2]))
    rows = [
        (time_at(minute), "x", 5, quantity)
        for minute, ordering in enumerate(orderings)
        for quantity in ordering
    ]
    backfill_averages(
        trades(
            spark,
            [*rows, (time_at(0), "tiny", 5, 1e-300), (time_at(0), "huge", 5, 1e300)],
        ).coalesce(1),
        store,
    )
    for i, quantity in enumerate((0.1, 0.2, -0.1, -0.2)):
        revise_averages(trades(spark, [(time_at(0), "x", i, quantity)]), store, str(i))
    actual = collect_rows(
        store.table(AVERAGES).read().select("venue", "price", "volume")
    )
    assert set(actual) == {("x", None, 0), ("tiny", 5, 1e-300), ("huge", 5, 1e300)}


def inject_rewrite_failure(spec, monkeypatch):
    original_rewrite = KeyedTable.rewrite

    def rewrite_or_fail(table, *args):
        if table.spec == spec:
            monkeypatch.undo()
            raise OSError("connection lost")
        original_rewrite(table, *args)

    monkeypatch.setattr(KeyedTable, "rewrite", rewrite_or_fail)


def test_interrupted_archiving_recovers_without_data_loss_or_duplicates(
    spark, store, monkeypatch
):
    live_table = store.table(TRADES)
    cold_table = store.table(COLD_TRADES)
    times = time_at(-2000), time_at(0, -1e-6), time_at(0), time_at(2000)
    upsert_trades(
        trades(spark, [(time, "x", 1, 1) for time in times]), live_table, "all"
    )
    inject_rewrite_failure(TRADES, monkeypatch)
    with pytest.raises(OSError):
        archive_trades(live_table, cold_table, time_at(0))
    assert live_table.read().count() == 4
    for _ in range(2):
        archive_trades(live_table, cold_table, time_at(0))
    assert_same_rows(cold_table.stored_rows().select("trade_id"), [(1,), (2,)])
    assert_same_rows(live_table.stored_rows().select("trade_id"), [(3,), (4,)])


def test_interrupted_ticker_rename_recovers_and_merges_only_once(
    spark, store, monkeypatch
):
    usdt_trades = trades(
        spark, [(time_at(0), "x", 20, 3), (time_at(0), "y", 30, 1)]
    ).replace("USD", "USDT")
    averages = compute_minute_prices(
        usdt_trades.union(trades(spark, [(time_at(0), "x", 10, 1)]))
    )
    store.table(AVERAGES).replace(averages)
    store.table(SPREADS).replace(compute_all_spreads(averages))
    inject_rewrite_failure(AVERAGES, monkeypatch)
    with pytest.raises(OSError):
        rename_ticker(store, "USDT", "USD")
    for _ in range(2):
        rename_ticker(store, "USDT", "USD")
    assert_same_rows(
        store.table(AVERAGES).stored_rows().select("quote", "volume"),
        [("USD", 4), ("USD", 1)],
    )
    assert collect_rows(
        store.table(SPREADS).stored_rows().select("quote", "low_price", "high_price")
    ) == [("USD", 17.5, 30)]
