"""Test that batches are cached and counted in a single pass."""

import pytest

from crossquote.session import cached
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan


def test_materialises_cache_and_counts_rows_in_one_stage(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "caching")
    try:
        with cached(spark.range(100, numPartitions=4)) as (cached_df, row_count):
            sc._jsc.sc().listenerBus().waitUntilEmpty()
            stage_count = sum(
                len(tracker.getJobInfo(job_id).stageIds)
                for job_id in tracker.getJobIdsForGroup("caching")
            )
            assert (row_count, stage_count) == (100, 1)
            assert [
                rdd_info.numCachedPartitions()
                for rdd_info in sc._jsc.sc().getRDDStorageInfo()
            ] == [4]
            assert "InMemoryTableScan" in get_physical_plan(cached_df.filter("id > 0"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, ""), (1, None)]])
@pytest.mark.parametrize("shuffled", [False, True])
def test_preserves_rows_and_count_with_nulls_duplicates_or_empty_input(
    spark, rows, shuffled
):
    input_df = make_df(spark, "id bigint, venue string", rows)
    with cached(input_df.repartition("id") if shuffled else input_df) as (
        cached_df,
        row_count,
    ):
        assert row_count == len(rows)
        assert_same_rows(cached_df, rows)


def test_count_is_zero_when_result_is_empty_after_shuffle(spark):
    with cached(spark.range(100).filter("id % 7 = 9").distinct()) as (
        cached_df,
        row_count,
    ):
        assert row_count == 0 and cached_df.isEmpty()
