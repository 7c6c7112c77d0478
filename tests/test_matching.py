"""Tests for how many times the matching job scans a micro-batch and which trades it retains as state."""

from pyspark.sql.functions import col

from crossquote.sources.inputs import ARCHIVE_SCHEMA, stream_input
from crossquote.sources.layout import MATCHES, RECENT_TRADES
from crossquote.streaming.monitors import matching_job
from crossquote.streaming.replay import Replay
from crossquote.streaming.runner import running
from tests.builders import time_at, make_df, trades
from tests.compare import assert_same_rows, collect_rows


def test_backlog_is_fully_scanned_only_twice_and_state_is_retained_without_matches(
    spark, store, tmp_path
):
    # More than the 4,096 rows that Spark reads to check whether a batch is empty.
    num_rows = 10_000
    backlog = trades(
        spark, [(time_at(0, second), "x", 100, 1) for second in range(num_rows)]
    )
    backlog.coalesce(1).write.parquet(f"{tmp_path}/trades.parquet")
    with running(
        matching_job(stream_input(spark, str(tmp_path), "trades"), store), store
    ) as (query,):
        query.processAllAvailable()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress) // num_rows
            == 2
        )
    assert store.table(MATCHES).read().isEmpty()
    assert_same_rows(
        store.dataset(RECENT_TRADES).read(),
        collect_rows(backlog.filter(col("trade_id") >= num_rows - 62)),
    )


def test_duplicates_are_counted_and_retained_intact_and_unusable_trades_are_ignored(
    spark, store
):
    # The invalid trades are synthetic test data.
    old = [
        (1, time_at(0), time_at(0), "XBT", "USD", "x", 100, 1),
        *[(2, time_at(0), time_at(0, 2), "XBT", "USD", "y", 101, 2)] * 2,
    ]
    recent = [
        *[(3, None, time_at(5), "XBT", "USD", "x", 100, 3)] * 2,
        (4, time_at(5, 1), time_at(5, 1), "XBT", "USD", "y", 102, 4),
        (5, time_at(5), time_at(90), "", "", "", 1, 5),
    ]
    unusable = [
        (6, time_at(9), time_at(9), None, "USD", "y", 200, 1),
        (7, time_at(9), None, "XBT", "USD", "y", 200, 1),
        (8, time_at(9), time_at(5), "XBT", "USD", "y", float("nan"), 1),
    ]
    batches = [
        make_df(spark, ARCHIVE_SCHEMA, rows)
        for rows in ([], unusable, [*old, *recent, *unusable])
    ]
    Replay(matching_job, batches[0].schema, store).play(*batches)
    actual = store.table(MATCHES).read().select("trade_id", "match_count", "best_price")
    assert_same_rows(actual, [(1, 2, 101), (3, 2, 102)])
    assert_same_rows(store.dataset(RECENT_TRADES).read(), recent)
