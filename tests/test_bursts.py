"""Test that bursts match a reference implementation across slice and batch boundaries, with bounded task sizes."""

import random
import re
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from crossquote.functions.times import HOUR, MINUTE, SECOND
from crossquote.sources import layout
from crossquote.sources.datasets import Dataset
from crossquote.sources.tables import KeyedTable
from crossquote.streaming import monitors
from crossquote.streaming.replay import Replay
from tests.builders import time_at, trades
from tests.compare import assert_same_rows, collect_rows
from tests.test_streaming import crash, with_crash_after_write, read_stored_rows


def read_bursts(store):
    return read_stored_rows(
        store,
        layout.BURSTS,
        "venue",
        "first_time",
        "last_time",
        "trade_count",
        "volume",
        "vwap",
    )


def reference_bursts(rows, max_pause, delay):
    runs = []
    for time, venue, price, quantity in sorted(rows, key=lambda row: (row[1], row[0])):
        if not runs or venue != runs[-1][0] or time - runs[-1][2] > max_pause:
            runs.append((venue, time, time, 0, 0, 0))
        _, first_time, _, count, volume, turnover = runs[-1]
        runs[-1] = (
            venue,
            first_time,
            time,
            count + 1,
            volume + quantity,
            turnover + price * quantity,
        )
    max_event_time = max(row[0] for row in rows)
    cutoff = (
        max_event_time.replace(microsecond=max_event_time.microsecond // 1000 * 1000)
        - max_pause
        - delay
    )
    return [
        (*run[:5], run[5] / run[4]) for run in runs if run[3] >= 3 and run[2] <= cutoff
    ]


def test_backlog_shuffle_keys_include_slice_and_state_holds_only_open_runs(
    spark, store, monkeypatch, capsys
):
    original_absorb = KeyedTable.absorb

    def explain_and_absorb(table, df, label):
        for query in (*spark.streams.active, df):
            query.explain()
        return original_absorb(table, df, label)

    monkeypatch.setattr(KeyedTable, "absorb", explain_and_absorb)
    backlog_df = trades(
        spark,
        [
            (time_at(20 * n, second), "x", 1, 1)
            for n in range(100)
            for second in range(3)
        ],
    )
    Replay(monitors.burst_job, backlog_df.schema, store).resume(backlog_df)
    assert read_bursts(store).count() == 99
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out
    )
    assert shuffle_keys and all("slice" in keys for keys in shuffle_keys), shuffle_keys
    assert store.dataset(layout.OPEN_RUNS).read().count() == 1


@pytest.mark.parametrize("hours", [100, 800])
def test_partition_size_stays_bounded_as_backlog_grows(
    spark, store, monkeypatch, hours
):
    trades_per_partition = []
    original_sliced_runs = monitors.sliced_runs

    def record_partition_sizes(*args):
        runs_df = original_sliced_runs(*args)
        trades_per_partition.extend(
            count
            for _, count in collect_rows(
                runs_df.groupBy(spark_partition_id()).sum("trade_count")
            )
        )
        return runs_df

    monkeypatch.setattr(monitors, "sliced_runs", record_partition_sizes)
    backlog_df = trades(spark, [(time_at(15 * n), "x", 1, 1) for n in range(4 * hours)])
    Replay(
        partial(monitors.burst_job, trades_per_task=100), backlog_df.schema, store
    ).resume(backlog_df)
    assert sum(trades_per_partition) == 4 * hours and max(trades_per_partition) <= 200


@pytest.mark.parametrize(
    ("max_pause", "delay"),
    [(5 * SECOND, MINUTE), (7 * MINUTE, 2 * HOUR), (2 * HOUR, 24 * HOUR)],
)
def test_runs_are_merged_across_hours_and_overlapping_batches(
    spark, store, max_pause, delay
):
    rng, step = random.Random(3), max_pause / 2
    events = [
        (n, venue)
        for n in range(-150, 150)
        for venue in rng.choices("xyz", [8, 1, 1], k=3)
    ]
    arrivals = sorted(events, key=lambda event: event[0] + rng.randrange(20))
    rows = [
        (
            time_at(0, rng.choice([0, 0, 1e-6])) + n * step,
            venue,
            rng.randint(90, 110),
            rng.randint(1, 9),
        )
        for n, venue in arrivals
    ]
    batches = [
        trades(spark, rows[start : start + 300], first_id=start + 1)
        for start in (0, 300, 600)
    ]
    Replay(
        partial(monitors.burst_job, max_pause=max_pause, delay=delay),
        batches[0].schema,
        store,
    ).play(*batches)
    expected = reference_bursts(rows, max_pause, delay)
    assert len(expected) > 10
    assert_same_rows(read_bursts(store), expected)


def test_multi_hour_run_is_one_burst_closed_by_millisecond_precision_watermark(
    spark, store
):
    first_batch = trades(
        spark,
        [(time_at(0, 5 * n + 0.0005), "x", 2, 1) for n in range(2161)]
        + [(time_at(180, 65.0009), "y", 1, 1)],
    )
    replay = Replay(monitors.burst_job, first_batch.schema, store)
    replay.resume(first_batch)
    assert read_bursts(store).isEmpty()
    replay.resume(trades(spark, [(time_at(180, 65.001), "y", 1, 1)], first_id=3000))
    assert collect_rows(read_bursts(store)) == [
        ("x", time_at(0, 0.0005), time_at(180, 0.0005), 2161, 2161, 2)
    ]


def test_late_trades_do_not_update_closed_burst(spark, store, caplog):
    first_batch = trades(
        spark, [(time_at(0), "x", 1, 1)] * 3 + [(time_at(0, 65), "y", 1, 1)]
    )
    late_batch = trades(spark, [(time_at(0), "x", 9, 1)] * 4, first_id=10)
    on_time_batch = trades(
        spark,
        [(time_at(0, 1e-6), "z", 2, 1)] * 3 + [(time_at(9), "y", 1, 1)],
        first_id=20,
    )
    Replay(monitors.burst_job, first_batch.schema, store).play(
        first_batch, late_batch, on_time_batch
    )
    assert_same_rows(
        read_bursts(store),
        [
            ("x", time_at(0), time_at(0), 3, 3, 1),
            ("z", time_at(0, 1e-6), time_at(0, 1e-6), 3, 3, 2),
        ],
    )
    assert "Dropped 4 trades" in caplog.text


def test_retries_do_not_duplicate_bursts_or_double_count_open_runs(
    spark, store, monkeypatch
):
    first_batch = trades(
        spark, [(time_at(0), "x", 1, 1)] * 3 + [(time_at(2), "x", 2, 1)] * 2
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk failure"
    ):
        patch.setattr(Dataset, "replace", crash)
        Replay(monitors.burst_job, first_batch.schema, store).resume(first_batch)
    with pytest.raises(StreamingQueryException, match="disk failure"):
        Replay(
            with_crash_after_write(monitors.burst_job), first_batch.schema, store
        ).resume()
    second_batch = trades(
        spark, [(time_at(2, 5), "x", 5, 1), (time_at(9), "x", 1, 1)], first_id=10
    )
    Replay(monitors.burst_job, first_batch.schema, store).resume(second_batch)
    assert_same_rows(
        read_bursts(store),
        [
            ("x", time_at(0), time_at(0), 3, 3, 1),
            ("x", time_at(2), time_at(2, 5), 3, 3, 3),
        ],
    )


@pytest.mark.parametrize("times", [{"max_pause": timedelta(0)}, {"delay": -SECOND}])
def test_rejects_invalid_durations(spark, store, times):
    with pytest.raises(ValueError, match="max_pause must be positive"):
        monitors.burst_job(trades(spark, []), store, **times)
