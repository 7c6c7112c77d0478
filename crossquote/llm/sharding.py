"""Split documents into shards balanced by byte size, keeping identical texts in the same shard.

Groups are assigned greedily, largest first, to the least-loaded shard. The algorithm is sequential,
but the loads depend only on how many groups of each size have been assigned. The groups are therefore
range-partitioned and sorted, each partition's initial loads are computed from a size histogram, and
each task continues with its own heap. The result is identical to using one heap for all groups.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, octet_length, spark_partition_id

from crossquote.llm.corpus import pack_passthrough_columns, text_digest
from crossquote.llm.groups import (
    salted_join,
    with_row_id,
    aggregate_with_salts,
    with_exclusive_prefix_sums,
)
from crossquote.session import materialise

# (load, shard) pairs, so ties on load go to the lowest shard number.
Heap = list[tuple[int, int]]

_ASSIGNMENT_COLS = ("size", "shard", "slot")


def assign_group(heap: Heap, size: int) -> int:
    """Add a group to the least-loaded shard, and return that shard."""
    load, shard = heap[0]
    heapq.heapreplace(heap, (load + size, shard))
    return shard


def assign_groups(heap: Heap, size: int, count: int) -> None:
    """Update the loads as ``count`` calls to `assign_group` would, in time independent of ``count``."""
    if count > len(heap):
        # Water-filling: raise the shards to the highest common level reachable with `count` whole groups.
        level_sums = accumulate(sorted(load // size for load, _ in heap))
        level = min(
            (count + total) // num_shards
            for num_shards, total in enumerate(level_sums, 1)
        )
        group_counts = [max(level - load // size, 0) for load, _ in heap]
        heap[:] = sorted(
            (load + num_groups * size, shard)
            for num_groups, (load, shard) in zip(group_counts, heap)
        )
        count -= sum(group_counts)
    for _ in range(count):
        assign_group(heap, size)


def _compute_initial_heaps(groups: DataFrame, num_shards: int) -> dict[int, Heap]:
    """Return the initial heap for each partition (``part``) of the sorted groups.

    The histogram is small enough to collect: groups totalling n bytes have fewer than sqrt(2n) distinct sizes.
    """
    sort_keys = [("part", "ascending"), ("size", "descending")]
    histogram = groups.groupBy("part", "size").count().toArrow().sort_by(sort_keys)
    heap = [(0, shard) for shard in range(num_shards)]
    initial_heaps = {}
    for batch in histogram.to_batches(10_000):
        for partition_id, size, count in zip(*batch.to_pydict().values()):
            if partition_id not in initial_heaps:
                initial_heaps[partition_id] = heap.copy()
            assign_groups(heap, size, count)
    return initial_heaps


def _with_shards(df: DataFrame, num_shards: int, spread_by: str) -> DataFrame:
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    groups = aggregate_with_salts(
        df, ["digest"], F.sum("size").alias("size"), spread_by=spread_by
    )
    groups = materialise(
        groups.orderBy(desc("size"), "digest").withColumn("part", spark_partition_id())
    )
    initial_heaps = _compute_initial_heaps(groups, num_shards)

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = None
        for batch in batches:
            heap = heap or initial_heaps[batch["part"][0].as_py()].copy()
            shard_ids = [assign_group(heap, size) for size in batch["size"].to_pylist()]
            yield batch.select(["digest", "salts"]).append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )

    assignments = groups.mapInArrow(
        assign_partition, "digest binary, salts array<short>, shard int"
    )
    return salted_join(df, assignments, ["digest"], spread_by)


def _with_digest_and_size(
    docs: DataFrame, keep: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    return docs.select(
        pack_passthrough_columns(keep, output_cols),
        "doc_id",
        text_digest().alias("digest"),
        size.alias("size"),
    )


def assign_shards(
    docs: DataFrame, num_shards: int, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``size`` (text bytes plus one), zero-based ``shard``, and gapless zero-based ``slot`` in it.

    Identical texts, including duplicate rows, get consecutive slots in one shard. Groups of equal size
    are assigned in digest order. With fewer groups than shards, the trailing shards stay empty.
    Null and empty texts form one group. Groups and texts are never split, even if that skews a shard.
    Empty input returns no rows. Output columns replace ``keep`` columns of the same name.
    """
    sharded = _with_shards(
        with_row_id(_with_digest_and_size(docs, keep, _ASSIGNMENT_COLS)),
        num_shards,
        spread_by="row",
    )
    with_slots = with_exclusive_prefix_sums(
        sharded, ["digest", "doc_id", "row"], {"slot": lit(1)}, keys=["shard"]
    )
    return with_slots.select("carried.*", *_ASSIGNMENT_COLS)


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write the rows as Parquet to ``<path>/shard=N``, in the order given by `assign_shards`.

    ``path`` must not exist yet. An input column named ``shard`` is replaced.
    """
    sharded = _with_shards(
        _with_digest_and_size(docs, docs.columns, ["shard"]),
        num_shards,
        spread_by="doc_id",
    )
    sharded.orderBy("shard", "digest", "doc_id").select(
        "carried.*", "shard"
    ).write.partitionBy("shard").parquet(path)
