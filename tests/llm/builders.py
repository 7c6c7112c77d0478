"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    *"row salt part size score spans ids kept shard slot carried identity runs positions fingerprint _0".split(),
    "a.b",
    "tick`",
)


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows with optional language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).coalesce(partitions)


def prose(seed: int, words: int, letters: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate, and one ID with two texts."""
    duplicate_row = (9005, prose(1, 30), "en", "web")
    return [
        (9000, None, None, None),
        (9001, "", "en", "web"),
        (9002, " \t\n\n\x0b\x0c\r", "en", None),
        (9003, prose(2, 120_000), "en", "books"),
        (9004, "x" * 70_000, None, "books"),
        duplicate_row,
        duplicate_row,
        (9005, prose(3, 30), "en", "web"),
        (None, prose(1, 30), "en", "web"),
        (None, "ΟΔΟΣ İstanbul 東京 🙂\x00 é", "el", ""),
        (-(2**63), "12345 !!!", "en", "Ünicode"),
        (2**63 - 1, "one", "en", "web"),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def expected_dedup_rows(rows: list[tuple], dedup_keys: list) -> list[tuple]:
    """Group rows by key and return (ID, group's minimum ID, group size, is first in group) for each row."""
    ids_by_key = {}
    for row, key in zip(rows, dedup_keys):
        ids_by_key.setdefault(key, []).append(row[0])
    sorted_groups = [sorted(ids, key=id_order) for ids in ids_by_key.values()]
    return to_sorted_tuples(
        [
            (doc_id, ids[0], len(ids), rank == 0)
            for ids in sorted_groups
            for rank, doc_id in enumerate(ids)
        ]
    )
