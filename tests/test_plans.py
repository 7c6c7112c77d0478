"""Tests for physical plan structure and the session's shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crossquote.analytics.charts import get_pair_history
from crossquote.operators.messages import decode_trades
from crossquote.operators.relational import filter_accepted, join_lookup
from crossquote.plans.loading import read_gaps
from crossquote.plans.market import ohlcv_candles, trade_deviation_asof
from crossquote.session import materialise, overridden, get_shared_folder
from crossquote.sources.inputs import read_input
from crossquote.sources.layout import AVERAGES
from tests.builders import make_prices
from tests.compare import get_physical_plan


def test_gaps_plan_has_one_pruned_scan_two_shuffles_and_no_join(spark, small_data):
    plan = get_physical_plan(read_gaps(spark, small_data))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "partial_sum" in plan and "GreaterThan(price,0.0)" in plan
    assert "Join" not in plan and "received_at" not in plan


def test_asof_join_prunes_unused_columns(spark, small_data):
    assert "received_at" not in get_physical_plan(
        trade_deviation_asof(spark, small_data)
    )


def test_candles_plan_has_no_sort(spark, small_data):
    assert "Sort" not in get_physical_plan(ohlcv_candles(spark, small_data))


def test_filtering_decoded_messages_does_not_parse_them_again(spark, small_data):
    decoded = decode_trades(read_input(spark, small_data, "trade_messages"))
    assert (
        get_physical_plan(filter_accepted(decoded).filter("price > 0")).count("RLIKE")
        == get_physical_plan(decoded).count("RLIKE")
        == 3
    )


def test_pair_filter_is_pushed_down_to_uncompacted_table_scan(spark, store):
    table = store.table(AVERAGES)
    for label in ("first", "second"):
        table.upsert(make_prices(spark, [(0, "x", 1)]), label)
    assert "EqualTo(base,XBT)" in get_physical_plan(
        get_pair_history(table.read(), ("XBT", "USD"))
    )


def test_lookup_join_broadcasts_small_table_and_otherwise_uses_skew_join(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 1000), 7) AS key"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first_id"))
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed_df, lookup_df, ["key"])
    )

    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "100b",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, low_threshold_conf):
        counts = (
            join_lookup(skewed_df, lookup_df, ["key"], "left")
            .groupBy("key", "first_id")
            .count()
        )
        assert sum(row["count"] for row in counts.collect()) == 90_000
        assert "skew=true" in get_physical_plan(
            counts
        ) and "Broadcast" not in get_physical_plan(counts)


def test_materialise_truncates_lineage_without_caching_on_executors(spark):
    materialised_df = materialise(spark.range(100).withColumn("token", expr("uuid()")))
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert "Range" not in get_physical_plan(materialised_df)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a fake cluster SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
