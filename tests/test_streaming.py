"""Tests for streaming jobs across micro-batches: late data, restarts and failures between writes."""

import random
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from crossquote.functions.times import MINUTE, SECOND
from crossquote.operators.matches import find_higher_price_matches
from crossquote.plans.live import live_averages_with_late_drops
from crossquote.sources import layout
from crossquote.sources.topics import FolderTopic
from crossquote.streaming import averaging, monitors, subtraction
from crossquote.streaming.deployment import JOB_NAMES, Deployment
from crossquote.streaming.replay import Replay
from crossquote.streaming.runner import run, running
from tests.builders import time_at, average_messages, trade_messages, trades
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


def crash(*_):
    raise OSError("disk failure")


def with_crash_after_write(job):
    """Wrap ``job`` so it fails after writing a batch but before committing it to the checkpoint."""

    def inject_failure(output):
        return replace(
            output, write=lambda batch_df, label: crash(output.write(batch_df, label))
        )

    return lambda df, store: [inject_failure(output) for output in job(df, store)]


def read_stored_rows(store, spec, *columns):
    return store.table(spec).stored_rows().select(*columns)


def test_window_closes_exactly_two_minutes_after_start_and_drops_late_trades(
    spark, store, caplog
):
    caplog.set_level("INFO", "crossquote")
    first_df = trade_messages(
        spark,
        [
            (time_at(0), "x", 100, 1),
            (time_at(1, 59.999999), "x", 1, 1),
            (time_at(9), "x", "nan", 1),
        ],
    )
    replay = Replay(averaging.averaging_job, first_df.schema, store)
    replay.resume(first_df)
    assert store.table(layout.AVERAGES).read().isEmpty()

    replay.resume(
        trade_messages(
            spark, [(time_at(0, 50), "x", 110, 3), (time_at(2), "y", 1, 1)], first_id=10
        )
    )
    replay.resume(
        trade_messages(
            spark,
            [(time_at(0, 40), "x", 999, 1), (time_at(0, 40), "y", 999, 1)],
            first_id=20,
        )
    )
    replay.resume()

    assert collect_rows(
        read_stored_rows(store, layout.AVERAGES, "window_start", "venue", "price")
    ) == [(time_at(0), "x", 107.5)]
    published_df = (
        store.topic(layout.AVERAGE_TOPIC).read().select("msg_key", "msg_value")
    )
    assert collect_rows(published_df) == [(b"2020-01-31 10:00:00,XBT,USD,x", b"107.5")]
    assert_same_rows(
        read_stored_rows(store, layout.TRADES, "trade_id"),
        [(1,), (2,), (10,), (11,), (20,), (21,)],
    )
    assert collect_rows(
        store.dataset(layout.BAD_TRADE_MESSAGES).read().select("msg_value")
    ) == [(b"nan,1",)]
    assert caplog.text.count("dropped the late rows of 2 groups") == 1


def test_closed_windows_are_evicted_from_state_store(spark, store):
    topic = store.topic(layout.TRADE_TOPIC)
    topic.publish(
        trade_messages(spark, [(time_at(minute), "x", 1, 1) for minute in range(30)]),
        "backlog",
    )
    with running(averaging.publishing_job(topic.subscribe(), store), store) as (query,):
        query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2
        assert (
            "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
        )
    assert store.table(layout.AVERAGES).read().count() == 28


def test_failure_between_table_and_topic_writes_stops_all_queries_and_recovers_on_restart(
    spark, store, monkeypatch
):
    topic = store.topic(layout.TRADE_TOPIC)
    topic.publish(
        trade_messages(spark, [(time_at(0), "x", 5, 1), (time_at(2), "x", 6, 1)]),
        "first",
    )
    outputs = averaging.averaging_job(topic.subscribe(), store)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk failure"
    ):
        patch.setattr(FolderTopic, "publish", crash)
        run(outputs, store, backlog_only=False)
    assert spark.streams.active == []

    topic.publish(
        trade_messages(spark, [(time_at(4), "x", 7, 1)], first_id=3), "second"
    )
    run(outputs, store)
    assert_same_rows(read_stored_rows(store, layout.AVERAGES, "price"), [(5,), (6,)])
    assert_same_rows(
        store.topic(layout.AVERAGE_TOPIC).read().select("msg_value"),
        [(b"5.0",), (b"6.0",)],
    )
    assert_same_rows(
        read_stored_rows(store, layout.TRADES, "price"), [(5,), (6,), (7,)]
    )


@pytest.mark.parametrize(
    ("job", "build", "spec", "price"),
    [
        (averaging.revising_job, trade_messages, layout.AVERAGES, ("price", 4)),
        (monitors.price_board_job, trades, layout.PRICE_BOARD, ("last_price", 2)),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, store, job, build, spec, price
):
    first_df, second_df, third_df = (
        build(spark, [(time_at(0, 30 - n), "x", n, 1)], first_id=n) for n in (2, 4, 6)
    )
    Replay(job, first_df.schema, store).resume(first_df)
    with pytest.raises(StreamingQueryException, match="disk failure"):
        Replay(with_crash_after_write(job), first_df.schema, store).resume(second_df)
    Replay(job, first_df.schema, store).resume(third_df)
    assert collect_rows(store.table(spec).read().select("trade_count", price[0])) == [
        (3, price[1])
    ]


def test_redelivered_average_updates_price_only_while_window_is_open(spark, store):
    first_df = average_messages(
        spark, [(0, "x", 100), (0, "y", 103), (0, "y", 103), (0, "y", "None")]
    )
    window_closing_df = average_messages(
        spark, [(0, "x", 101), (2, "x", 1)], first_id=10
    )
    late_df = average_messages(
        spark, [(0, "x", 50), (0, "z", 50), (9, "x", 1)], first_id=20
    )
    Replay(subtraction.spread_job, first_df.schema, store).play(
        first_df, window_closing_df, late_df
    )
    assert collect_rows(
        read_stored_rows(store, layout.DIFFS, "venue_pair", "diff")
    ) == [("x y", 2)]
    assert store.dataset(layout.BAD_AVERAGE_MESSAGES).read().count() == 1


def test_trades_are_deduplicated_across_batches(spark, store):
    first_df = trade_messages(
        spark,
        [
            (time_at(0), "x", "1.5", 0),
            (time_at(0), "x", "1.50", "-0.0"),
            (time_at(0), "x", 2, 0),
        ],
    )
    redelivered_df = trade_messages(
        spark, [(time_at(0), "x", "15e-1", 0), (time_at(30), "x", 3, 1)], first_id=10
    )
    after_expiry_df = trade_messages(
        spark, [(time_at(0), "x", "1.5", 0), (time_at(30), "x", 3, 1)], first_id=20
    )
    replay = Replay(
        partial(averaging.deduplicating_job, memory=10 * MINUTE), first_df.schema, store
    )
    for batch_df in (first_df, redelivered_df, after_expiry_df):
        replay.resume(batch_df)
    assert_same_rows(
        store.dataset(layout.UNIQUE_TRADES).read().select("price"), [(1.5,), (2,), (3,)]
    )


def test_unseen_late_trade_is_emitted_exactly_once_after_failure(spark, store):
    first_df = trade_messages(spark, [(time_at(90), "x", 1, 1)])
    late_df = trade_messages(spark, [(time_at(0), "x", 2, 1)], first_id=2)
    Replay(averaging.deduplicating_job, first_df.schema, store).resume(first_df)
    with pytest.raises(StreamingQueryException, match="disk failure"):
        Replay(
            with_crash_after_write(averaging.deduplicating_job), first_df.schema, store
        ).resume(late_df)
    Replay(averaging.deduplicating_job, first_df.schema, store).resume(
        first_df, late_df
    )
    assert_same_rows(
        store.dataset(layout.UNIQUE_TRADES).read().select("price"), [(1,), (2,)]
    )


def test_events_at_or_before_unix_epoch_are_not_dropped_as_late(spark, store):
    event_times = [datetime(1969, 12, 31, 23, 59), datetime(1970, 1, 1)]
    rows = [
        (time, venue, price, 1)
        for time in [*event_times, time_at(0)]
        for venue, price in (("x", 1), ("y", 2))
    ] * 3
    averages_df = average_messages(
        spark,
        [
            ((time - time_at(0)) // MINUTE, venue, price)
            for time, venue, price, _ in rows
        ],
    )
    for job, input_df, spec in (
        (averaging.publishing_job, trade_messages(spark, rows), layout.AVERAGES),
        (subtraction.spread_job, averages_df, layout.DIFFS),
        (monitors.sliding_vwap_job, trades(spark, rows), layout.SLIDING_VWAPS),
        (monitors.burst_job, trades(spark, rows), layout.BURSTS),
        (averaging.deduplicating_job, trade_messages(spark, rows), None),
    ):
        job_store = replace(store, root=f"{store.root}/{job.__name__}")
        Replay(job, input_df.schema, job_store).resume(input_df)
        stored_df = (
            read_stored_rows(job_store, spec, spec.time)
            if spec
            else job_store.dataset(layout.UNIQUE_TRADES).read()
        )
        assert set(event_times) <= {
            row[0] for row in collect_rows(stored_df)
        }, job.__name__


def test_future_dated_trade_does_not_suppress_matches_and_late_trade_is_quarantined(
    spark, store, caplog
):
    first_df = trades(spark, [(time_at(0), "x", 100, 1), (time_at(10), "z", 1, 1)])
    second_df = trades(
        spark, [(time_at(0, 1), "y", 101, 1), (time_at(-5), "y", 101, 1)], first_id=3
    )
    Replay(monitors.matching_job, first_df.schema, store).play(first_df, second_df)
    assert collect_rows(store.table(layout.MATCHES).read().select("trade_id")) == [(1,)]
    quarantined_df = (
        store.dataset(layout.LATE_TRADES).read().select("trade_id", "reject_reason")
    )
    assert (
        collect_rows(quarantined_df) == [(4, "too_late_to_match")]
        and "Quarantined 1 trades" in caplog.text
    )


def test_open_alert_persists_across_restarts_and_failures_until_cleared(spark, store):
    def make_batch(edges_by_minute):
        return average_messages(
            spark,
            [
                (m, v, 100 + edges_by_minute[m] * (v == "y"))
                for m in edges_by_minute
                for v in "xy"
            ],
        )

    def read_alerts():
        return (
            store.table(layout.ALERTS)
            .read()
            .select("opened_at", "cleared_at", "peak_edge")
        )

    first_df = make_batch({0: 0.9, 1: 1, 3: 0.5})
    Replay(subtraction.alert_job, first_df.schema, store).resume(first_df)
    assert_same_rows(read_alerts(), [(time_at(1), None, 0.01)])

    with pytest.raises(StreamingQueryException, match="disk failure"):
        Replay(
            with_crash_after_write(subtraction.alert_job), first_df.schema, store
        ).resume(make_batch({4: 3, 6: 0.6}))
    Replay(subtraction.alert_job, first_df.schema, store).resume(
        make_batch({3000: 0.4, 3001: 0.9, 3002: 2, 3004: 0})
    )
    assert_same_rows(
        read_alerts(), [(time_at(1), time_at(3000), 0.03), (time_at(3002), None, 0.02)]
    )


def test_burst_spans_batches_and_ends_when_gap_exceeds_five_seconds(spark, store):
    first_df = trades(spark, [(time_at(0, 0), "x", 1, 1), (time_at(0, 10), "x", 1, 1)])
    second_df = trades(
        spark,
        [
            (time_at(0, 5), "x", 4, 1),
            (time_at(0, 15.000001), "x", 9, 1),
            (time_at(0, 75), "y", 1, 1),
        ],
        first_id=3,
    )
    Replay(monitors.burst_job, first_df.schema, store).play(first_df, second_df)
    bursts_df = read_stored_rows(
        store, layout.BURSTS, "first_time", "last_time", "trade_count", "vwap"
    )
    assert collect_rows(bursts_df) == [(time_at(0), time_at(0, 10), 3, 2)]


def test_matching_spans_batches_and_evicts_expired_trades(spark, store):
    rng = random.Random(8)
    rows = [
        (
            time_at(0, n // 2 - rng.randrange(20)),
            rng.choice("xy"),
            rng.choice([100, 101]),
            1,
        )
        for n in range(600)
    ]
    batches = [
        trades(spark, rows[start : start + 200], first_id=start + 1)
        for start in (0, 200, 400)
    ]
    Replay(monitors.matching_job, batches[0].schema, store).play(*batches)

    matches_df = store.table(layout.MATCHES).read()
    assert_same_rows(
        matches_df,
        collect_rows(
            find_higher_price_matches(trades(spark, rows), 2 * SECOND, 1.005).select(
                *matches_df.columns
            )
        ),
    )
    retained_times = [
        row[0]
        for row in collect_rows(
            store.dataset(layout.RECENT_TRADES).read().select("trade_time")
        )
    ]
    assert max(retained_times) - min(retained_times) <= 62 * SECOND


def test_live_averages_include_all_on_time_trades(spark, data_dir):
    sql = """
        SELECT window_start, base, quote, venue, count(*) FILTER (in_time), count(*),
               sum(price * quantity) / nullif(sum(quantity), 0)
        FROM (
            SELECT *, max(trade_time) OVER (ORDER BY message_id) < window_start + INTERVAL 2 MINUTE AS in_time
            FROM topic_trades QUALIFY max(trade_time) OVER () >= window_start + INTERVAL 2 MINUTE
        ) GROUP BY ALL"""
    bounds_by_key = {row[:4]: row[4:] for row in fetch_sql_rows(data_dir, sql)}
    rows = collect_rows(live_averages_with_late_drops(spark, data_dir))
    actual_by_key = {row[:4]: row[4:] for row in rows}
    assert (
        len(actual_by_key) == len(rows) and actual_by_key.keys() <= bounds_by_key.keys()
    )
    for key, (on_time_count, total_count, all_trades_vwap) in bounds_by_key.items():
        price, actual_count = actual_by_key.get(key, (None, 0))
        assert on_time_count <= actual_count <= total_count
        assert actual_count < total_count or price == pytest.approx(all_trades_vwap)
    assert sum(actual_count for _, actual_count in actual_by_key.values()) < sum(
        bounds[1] for bounds in bounds_by_key.values()
    )


def test_deployment_outputs_have_unique_checkpoint_names(store, odd_data):
    names = [
        output.name
        for job in JOB_NAMES
        for output in Deployment(store, odd_data).outputs(job)
    ]
    assert len(names) == len(set(names))


def test_deployment_rejects_jobs_writing_to_same_table(store, odd_data):
    with pytest.raises(ValueError, match="averages table"):
        Deployment(store, odd_data).run(["averages", "revised_averages"])
