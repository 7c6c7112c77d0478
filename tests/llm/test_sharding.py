"""Test shard assignment against a sequential greedy assignment of all groups."""

import hashlib
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq

from crossquote.llm import queries
from crossquote.llm.sharding import (
    assign_shards,
    assign_groups,
    assign_group,
    write_shards,
)
from crossquote.session import overridden
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)


def test_bulk_assignment_of_equal_size_groups_matches_sequential_assignment():
    rng = random.Random(1)
    for _ in range(300):
        sequential_heap = sorted(
            (rng.choice([0, 10, rng.randrange(200)]), shard)
            for shard in range(rng.randint(1, 6))
        )
        bulk_heap = sequential_heap.copy()
        group_size = rng.randint(1, 12)
        group_count = rng.randrange(60)
        assign_groups(bulk_heap, group_size, group_count)
        for _ in range(group_count):
            assign_group(sequential_heap, group_size)
        assert sorted(bulk_heap) == sorted(sequential_heap)


def test_shards_match_sequential_greedy_assignment(spark):
    rows = (
        [(n, prose(n % 700, 1 + n % 700 % 3)) for n in range(1000)]
        + [(n, "hot") for n in range(500)]
        + make_edge_case_rows()
    )
    group_sizes = Counter()
    shard_loads = [0] * 8
    shard_by_text = {}
    for text in (row[1] or "" for row in rows):
        group_sizes[text] += len(text.encode()) + 1
    for text in sorted(
        group_sizes,
        key=lambda text: (-group_sizes[text], hashlib.sha256(text.encode()).digest()),
    ):
        shard_by_text[text] = shard_loads.index(min(shard_loads))
        shard_loads[shard_by_text[text]] += group_sizes[text]

    docs = with_clashing_columns(make_documents(spark, rows))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = assign_shards(docs, 8, keep=docs.columns).collect()
    expected = [(row[0], shard_by_text[row[1] or ""]) for row in rows]
    assert to_sorted_tuples(
        [(row.doc_id, row.shard) for row in actual]
    ) == to_sorted_tuples(expected)
    for shard, count in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(count)
        )


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    docs = with_clashing_columns(
        make_documents(spark, [(n, prose(n % 40, 20)) for n in range(60)])
    )
    write_shards(docs, 3, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    written = [
        (file.parent.name, doc_id)
        for file in files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assigned = assign_shards(docs, 3).orderBy("shard", "slot").collect()
    assert written == [(f"shard={row.shard}", row.doc_id) for row in assigned]


def test_report_handles_fewer_documents_than_shards(spark, tmp_path):
    make_documents(spark, [(1, None), (2, "é")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (1, 1, 0, "bytes", 1, 0, None),
        (2, 3, zlib.crc32("é".encode()), "bytes", 0, 0, None),
    ]
    assert to_sorted_tuples(queries.balanced_shards(spark, str(tmp_path))) == expected
    assert assign_shards(make_documents(spark, []), 8).isEmpty()
