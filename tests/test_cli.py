"""Tests for the CLI, from raw frame ingestion to chart output."""

import pytest

from crossquote.cli import main
from crossquote.plans.registry import get_named_queries
from crossquote.sources.layout import DIFFS
from tests.compare import collect_rows


def test_list_prints_every_query_with_summary(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_named_queries())


def test_describe_prints_rules_and_options(capsys):
    main(["describe", "spread_episodes"])
    output = capsys.readouterr().out
    assert "One row per" in output and "min_gap: float = 0.005" in output


def test_query_accepts_typed_options_and_writes_result(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "common_pairs",
            "--data",
            small_data,
            "--set",
            "min_venues=4",
            "--out",
            output_path,
        ]
    )
    assert collect_rows(
        spark.read.parquet(output_path).selectExpr("min(venue_count)")
    ) == [(4,)]


def test_unknown_option_error_lists_valid_options(small_data):
    with pytest.raises(SystemExit, match="min_venues"):
        main(["query", "common_pairs", "--data", small_data, "--set", "venues=4"])


def test_stream_compact_history_and_chart_end_to_end(
    spark, small_data, store, tmp_path, capsys
):
    data_args = ["--data", small_data]
    store_args = ["--store", store.root]
    pair_args = ["--pair", "XBT/USD"]
    output_path = f"{tmp_path}/chart"
    feed_args = ["--feed", "coinbase", "--feed", "kraken"]
    main(
        [
            "stream",
            "ingest",
            "averages",
            "spreads",
            "--backlog",
            *feed_args,
            *data_args,
            *store_args,
        ]
    )
    main(["compact", "averages", "diffs", *store_args])
    assert f"{store.root}/tables/diffs/" in capsys.readouterr().out

    main(["history", "diffs", *store_args, *pair_args])
    assert "coinbase kraken" in capsys.readouterr().out

    main(
        [
            "chart",
            "--venue",
            "coinbase",
            "--out",
            output_path,
            *data_args,
            *store_args,
            *pair_args,
        ]
    )
    stored_count = (
        store.table(DIFFS).read().filter("base = 'XBT' AND quote = 'USD'").count()
    )
    assert collect_rows(spark.read.parquet(output_path).groupBy("venue").count()) == [
        ("kraken", stored_count)
    ]
