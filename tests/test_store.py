"""Tests for keyed tables, datasets, topics and database mirroring."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crossquote.maintenance.trades import upsert_trades
from crossquote.operators.spreads import compute_price_diffs
from crossquote.plans.serving import deviation_chart_series, read_pair_history
from crossquote.session import overridden, get_shared_folder
from crossquote.sources.datasets import FAN_IN, Dataset, batch_label
from crossquote.sources.filesystem import HadoopPath
from crossquote.sources.layout import AVERAGES, DELIVERED_TRADES, DIFFS, TRADES
from crossquote.sources.mirror import Mirror
from crossquote.sources.tables import KeyedTable
from crossquote.sources.topics import KafkaTopic
from tests.builders import time_at, make_df, make_messages, make_prices, trades
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

MINUTES_PER_DAY = 1440


def select_data_columns(df):
    return df.select("window_start", "price")


def test_unwritten_table_reads_as_empty_with_schema(store):
    table = store.table(AVERAGES)
    table.compact()
    assert select_data_columns(table.read()).isEmpty()


def test_upsert_is_last_write_wins_and_idempotent_per_label(spark, store):
    table = store.table(AVERAGES)
    first_commit = table.upsert(
        make_prices(spark, [(0, "x", 1), (1, "x", 2)]), "a/b=c: 100%"
    )
    table.upsert(
        make_prices(spark, [(0, "x", None), (MINUTES_PER_DAY, "x", 3)]), "second"
    )
    assert (
        table.upsert(make_prices(spark, [(0, "x", 9)]), "a/b=c: 100%") == first_commit
    )

    assert_same_rows(
        select_data_columns(table.read()),
        [(time_at(0), None), (time_at(1), 2), (time_at(MINUTES_PER_DAY), 3)],
    )
    assert_same_rows(
        select_data_columns(table.read(as_of=first_commit.version)),
        [(time_at(0), 1), (time_at(1), 2)],
    )
    assert_same_rows(
        select_data_columns(table.read(days=[date(2020, 2, 1), date(1999, 1, 1)])),
        [(time_at(MINUTES_PER_DAY), 3)],
    )


def test_replace_supersedes_all_existing_partitions(spark, store):
    table = store.table(AVERAGES)
    table.upsert(make_prices(spark, [(0, "x", 1)]), "old")
    table.replace(make_prices(spark, [(MINUTES_PER_DAY, "x", 2)]))
    assert collect_rows(select_data_columns(table.read())) == [
        (time_at(MINUTES_PER_DAY), 2)
    ]
    table.replace(make_prices(spark, []))
    assert table.read().isEmpty()


@pytest.mark.parametrize(("spec", "winner"), [(TRADES, 8), (DELIVERED_TRADES, 1)])
def test_trades_are_deduplicated_by_id_or_delivery_order_across_compaction(
    spark, store, spec, winner
):
    table = store.table(spec)
    upsert_trades(
        trades(
            spark,
            [(time_at(0), "x", 1, 1), (time_at(0, 0.000999), "x", 2, 1)],
            first_id=7,
        ),
        table,
        "early",
    )
    table.compact()
    upsert_trades(trades(spark, [(time_at(0), "x", 3, 1)]), table, "late")
    assert collect_rows(table.read().select("trade_id")) == [(winner,)]


def test_compaction_rewrites_only_modified_partitions_and_avoids_shuffle_on_read(
    spark, store
):
    table = store.table(AVERAGES)
    table.replace(make_prices(spark, [(0, "x", 1), (MINUTES_PER_DAY, "x", 2)]))
    unmodified_files = table.read(days=[date(2020, 1, 31)]).inputFiles()
    for price in (3, 4):
        table.upsert(make_prices(spark, [(MINUTES_PER_DAY, "x", price)]), str(price))
    assert "Exchange" in get_physical_plan(table.read())

    table.compact()
    assert_same_rows(
        select_data_columns(table.stored_rows()),
        [(time_at(0), 1), (time_at(MINUTES_PER_DAY), 4)],
    )
    assert "Exchange" not in get_physical_plan(table.read())
    assert len(table.read().inputFiles()) == 2 and set(unmodified_files) < set(
        table.read().inputFiles()
    )
    superseded_folders = [Path(folder).name for folder in table.dataset.superseded()]
    assert superseded_folders == [
        "day=2020-02-01",
        "commit=0000000002",
        "commit=0000000003",
    ]

    version = table.dataset.version()
    table.compact()
    table.upsert(make_prices(spark, [(MINUTES_PER_DAY, "x", 3)]), "3")
    assert table.dataset.version() == version


def test_interrupted_compaction_does_not_lose_data(spark, store, monkeypatch):
    def raise_connection_error(*_):
        raise OSError("connection lost")

    table = store.table(AVERAGES)
    table.upsert(make_prices(spark, [(0, "x", 1), (1, "x", 2)]), "first")
    table.upsert(make_prices(spark, [(0, "x", 3)]), "second")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopPath, "rename_child", raise_connection_error)
        table.compact()
    assert_same_rows(
        select_data_columns(table.read()), [(time_at(0), 3), (time_at(1), 2)]
    )

    table.compact()
    assert_same_rows(
        select_data_columns(table.stored_rows()), [(time_at(0), 3), (time_at(1), 2)]
    )


def test_compaction_preserves_concurrent_upsert(spark, store, monkeypatch):
    table = store.table(AVERAGES)
    table.upsert(make_prices(spark, [(0, "x", 1)]), "before")
    original_rewrite = table.dataset.rewrite

    def rewrite_after_concurrent_upsert(df, replaced):
        store.table(AVERAGES).upsert(
            make_prices(spark, [(0, "x", 2), (MINUTES_PER_DAY, "x", 3)]), "meanwhile"
        )
        return original_rewrite(df, replaced)

    monkeypatch.setattr(table.dataset, "rewrite", rewrite_after_concurrent_upsert)
    table.compact()
    assert_same_rows(
        select_data_columns(table.read()),
        [(time_at(0), 2), (time_at(MINUTES_PER_DAY), 3)],
    )


def test_write_retries_with_next_version_on_commit_conflict(spark, store, monkeypatch):
    table = store.table(AVERAGES)
    original_rename = HadoopPath.rename_child

    def rename_after_concurrent_upsert(*args):
        monkeypatch.undo()
        store.table(AVERAGES).upsert(
            make_prices(spark, [(0, "x", 1), (1, "x", 2)]), "rival"
        )
        return original_rename(*args)

    monkeypatch.setattr(HadoopPath, "rename_child", rename_after_concurrent_upsert)
    assert table.upsert(make_prices(spark, [(0, "x", 3)]), "slow").version == 2
    assert_same_rows(
        select_data_columns(table.read()), [(time_at(0), 3), (time_at(1), 2)]
    )


def test_streaming_writes_trigger_auto_compaction(spark, store):
    table = store.table(AVERAGES)
    for batch_id in range(FAN_IN + 1):
        table.absorb(
            make_prices(spark, [(0, "x", batch_id), (batch_id + 1, "x", batch_id)]),
            batch_label("stream", batch_id),
        )
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(
        select_data_columns(table.read()),
        [(time_at(0), FAN_IN), *[(time_at(n + 1), n) for n in range(FAN_IN + 1)]],
    )


def test_append_and_read_planning_io_is_constant_in_commit_count(
    spark, tmp_path, monkeypatch
):
    listed_entries, read_contents = [], []

    class FakeHadoopPath:
        """A local `HadoopPath` fake that is fast enough for thousands of commits and records listings and reads."""

        def is_folder(self, name):
            return (tmp_path / name).is_dir()

        def create_folder(self, name):
            (tmp_path / name).mkdir(parents=True)

        def read_text(self, name):
            read_contents.append(text := (tmp_path / name).read_text())
            return text

        def write_text(self, name, text):
            (tmp_path / name).write_text(text)

        def partition_names(self, column, folder):
            listed_entries.extend(
                names := [
                    entry.name for entry in (tmp_path / folder).glob(f"{column}=*")
                ]
            )
            return names

        def rename_child(self, old_name, new_name):
            return (tmp_path / old_name).rename(tmp_path / new_name)

    dataset = Dataset(spark, str(tmp_path), "id long, part int", partition_by="part")
    io_counts = []
    monkeypatch.setattr(dataset, "_location", FakeHadoopPath())
    for batch_id in range(3000):
        (tmp_path / "_staging" / "part=0").mkdir(parents=True)
        dataset._commit("_staging", 0, {}, batch_label("stream", batch_id))
        if batch_id in (10, 2999):
            del listed_entries[:], read_contents[:]
            dataset.append(
                spark.range(1).selectExpr("id", "0 AS part"),
                batch_label("probe", batch_id),
            )
            assert len(dataset.partitions()["part=0"]) > batch_id
            io_counts.append((len(listed_entries), len(read_contents)))
            assert max(map(len, read_contents)) < 300
    assert io_counts[0] == io_counts[1]


def test_files_are_clustered_by_pair_and_read_period_prunes_partitions(spark, store):
    minutes = [
        day * MINUTES_PER_DAY + minute for day in range(2) for minute in range(5)
    ]
    rows = [
        (time_at(minute), f"coin {coin}", "USD", "x")
        for minute in minutes
        for coin in range(40)
    ]
    table = store.table(AVERAGES)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(
            make_df(
                spark,
                "window_start timestamp, base string, quote string, venue string",
                rows,
            )
        )
    period_df = table.read_period(time_at(1), time_at(3))
    assert_same_rows(
        period_df.select("window_start").distinct(), [(time_at(1),), (time_at(2),)]
    )
    assert len(period_df.inputFiles()) > 2 and all(
        "day=2020-01-31" in file for file in period_df.inputFiles()
    )
    bases_per_file = [
        pq.read_table(file, partitioning=None)["base"].to_pylist()
        for file in period_df.inputFiles()
    ]
    assert sum(min(bases) <= "coin 25" <= max(bases) for bases in bases_per_file) <= 2


def test_querying_populated_store_writes_no_files(spark, store, odd_data):
    def list_files():
        return {
            *Path(store.root).rglob("*"),
            *Path(get_shared_folder(spark).removeprefix("file:")).iterdir(),
        }

    full_history_count = read_pair_history(
        spark, odd_data, start=None, end=None, store_dir=store.root
    ).count()
    files_before = list_files()
    assert (
        0
        < read_pair_history(spark, odd_data, store_dir=store.root).count()
        < full_history_count
    )
    assert deviation_chart_series(spark, odd_data, store_dir=store.root).collect()
    assert list_files() <= files_before


def test_topic_assigns_unique_message_ids_in_batch_order(spark, store):
    topic = store.topic("all")
    for label, count in (("a", 20), ("b", 0), ("c", 20)):
        topic.publish(
            make_messages(spark, [(label, None)] * count)
            .drop("message_id")
            .repartition(3),
            label,
        )
    ids, keys = zip(*sorted(collect_rows(topic.read().select("message_id", "msg_key"))))
    assert len(set(ids)) == 40 and list(keys) == sorted(keys)


def test_mirror_writes_one_row_per_key_with_database_column_names(
    spark, store, tmp_path
):
    mirrored_store = replace(
        store, mirror=Mirror("parquet", {"path": f"{tmp_path}/database/{{table}}"})
    )
    averages_df = make_prices(spark, [(0, "x", 1), (0, "y", 3)])
    upsert_trades(
        trades(spark, [(time_at(0), "x", 1, 1), (time_at(0), "x", 2, 5)]),
        mirrored_store.table(TRADES),
        "batch",
    )
    mirrored_store.table(AVERAGES).upsert(averages_df.filter("venue = 'x'"), "batch")
    mirrored_store.table(DIFFS).replace(compute_price_diffs(averages_df))

    expected = {
        "trades": {"time": time_at(0), "exchange": "x", "price": 2, "quantity": 5},
        "averages": {"start": time_at(0), "exchange": "x", "price": 1},
        "diffs": {"start": time_at(0), "exchanges": "x y", "diff": 2},
    }
    for table_name, row in expected.items():
        mirrored_df = spark.read.parquet(f"{tmp_path}/database/{table_name}")
        assert (mirrored_df.columns, collect_rows(mirrored_df)) == (
            ["base", "quote", *row],
            [("XBT", "USD", *row.values())],
        )


def test_retried_write_is_mirrored_again_only_if_latest(spark, tmp_path):
    mirrored_rows = []
    table = KeyedTable(
        spark,
        str(tmp_path),
        AVERAGES,
        forward=lambda df: mirrored_rows.extend(collect_rows(df.select("price"))),
    )
    for price in (1, 2, 1, 2):
        table.upsert(make_prices(spark, [(0, "x", price)]), f"delivery {price}")
    assert mirrored_rows == [(1,), (2,), (2,)]


def test_kafka_record_conversion_round_trips(spark, store):
    topic = replace(store, kafka_servers="broker.invalid:9092").topic("all")
    assert (
        isinstance(topic, KafkaTopic)
        and topic.read_options["startingOffsets"] == "earliest"
    )

    records_df = make_df(
        spark,
        "key binary, value binary, offset bigint, timestamp timestamp",
        [(b"k", None, 7, time_at(0))],
    )
    assert collect_rows(topic.from_records(records_df)) == [
        (7, None, time_at(0), b"k", None)
    ]
    assert collect_rows(topic.to_records(topic.from_records(records_df))) == [
        (b"k", None)
    ]
