"""Tests for counting rows in stored tables while streaming jobs write to them."""

from pathlib import Path

from crossquote.analytics.feed_health import stored_per_pair
from crossquote.plans import live
from crossquote.sources.inputs import MESSAGE_SCHEMA
from crossquote.sources.layout import AVERAGES
from tests.builders import time_at, make_df, make_prices, make_venues
from tests.compare import assert_same_rows

MINUTES_PER_DAY = 1440


def test_rereads_only_modified_day_partitions_and_reuses_other_counts(
    spark, tmp_path, monkeypatch
):
    def build_message(time, venue, price=1, base="XBT"):
        return f"{time},{base},USD,{venue}", f"{price},1"

    # The malformed messages and the trade dated before year 1 are synthetic test data.
    edge_cases = [
        (None, None),
        ("", ""),
        build_message(time_at(0), "x", "nan"),
        build_message("0001-01-01 00:00:00+05:00", "x", base="OLD"),
    ]
    batches = [
        [
            build_message(time_at(0), "x"),
            build_message(time_at(0), "x"),
            build_message(time_at(0), "y", 2),
            build_message(time_at(MINUTES_PER_DAY), "x"),
            *edge_cases,
        ],
        [build_message(time_at(MINUTES_PER_DAY + 2), "x")],
        [],
        [build_message(time_at(MINUTES_PER_DAY + 4), "x")],
        [build_message(time_at(0), "x"), build_message(time_at(1), "x")],
    ]
    rows = [
        (batch_no, None, time_at(batch_no), *message)
        for batch_no, batch in enumerate(batches)
        for message in batch
    ]
    make_df(spark, MESSAGE_SCHEMA, rows).write.parquet(
        f"{tmp_path}/trade_messages.parquet"
    )
    make_venues(spark, "x", "y").write.parquet(f"{tmp_path}/venues.parquet")
    days_read = []

    def record_days_read(*dfs, **kwargs):
        days_read.append(
            {Path(file).parent.name[-5:] for df in dfs for file in df.inputFiles()}
        )
        return stored_per_pair(*dfs, **kwargs)

    monkeypatch.setattr(live, "stored_per_pair", record_days_read)
    counts = [
        (3, 2, 0, None),
        (4, 3, 1, time_at(0)),
        (4, 3, 1, time_at(0)),
        (5, 4, 1, time_at(0)),
        (6, 4, 1, time_at(0)),
    ]
    expected = [
        (batch_no, "XBT", "USD", *row) for batch_no, row in enumerate(counts, 1)
    ]
    expected += [(batch_no, "OLD", "USD", 1, 1, 0, None) for batch_no in range(1, 6)]
    assert_same_rows(
        live.serve_live_tables(spark, str(tmp_path), deliveries=5), expected
    )
    assert days_read[2:] == [set(), {"02-01"}, {"01-31"}]


def test_days_changed_since_includes_upserted_and_removed_partitions(spark, store):
    table = store.table(AVERAGES)
    assert table.days_changed_since(0) == set()
    first_commit = table.upsert(
        make_prices(spark, [(0, "x", 1), (MINUTES_PER_DAY, "x", 1)]), "first"
    )
    second_commit = table.upsert(make_prices(spark, [(0, "x", 2)]), "second")
    assert table.days_changed_since(first_commit.version) == {"2020-01-31"}
    table.replace(make_prices(spark, []))
    assert table.days_changed_since(second_commit.version) == {
        "2020-01-31",
        "2020-02-01",
    }
