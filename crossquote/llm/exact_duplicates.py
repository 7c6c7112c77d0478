"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on content, so a passage is split the same way wherever it appears. A text's
recipe is its list of chunk ids, about 1% of its size. Distinct chunks are shuffled once to rule out
id collisions. Equal recipes then imply equal texts, so documents are grouped by recipe without
shuffling their full text.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, isnull, struct

from crossquote.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    build_list_array,
    pack_binary_array,
    unpack_binary_array,
)
from crossquote.llm.batches import compute_columns_in_slices
from crossquote.llm.corpus import pack_passthrough_columns, sanitised_text
from crossquote.llm.groups import with_row_id, with_group_aggregates

MIN_CHUNK_BYTES = 256
USUAL_CHUNK_BYTES = 1024
MAX_CHUNK_BYTES = 8192
ID_BYTES = 12

_GROUP_COLS = ("keep_id", "group_size", "kept")


def _chunk_texts(texts: pa.Array, id_bytes: int) -> list[pa.Array]:
    """Split each text into content-defined chunks and return their ids and contents."""
    data, offsets = unpack_binary_array(texts)
    is_candidate = (
        sliding_uint64(data) + np.uint64(1)
    ) * GOLDEN_GAMMA < 2**64 // USUAL_CHUNK_BYTES
    candidates = [
        *(np.flatnonzero(is_candidate) + 8).tolist(),
        len(data) + MAX_CHUNK_BYTES,
    ]
    boundaries = [0]
    for end in offsets[1:].tolist():
        while (pos := boundaries[-1]) < end:
            boundaries.append(
                min(
                    candidates[bisect_left(candidates, pos + MIN_CHUNK_BYTES)],
                    pos + MAX_CHUNK_BYTES,
                    end,
                )
            )
    chunk_ids = pa.array(
        [
            hashlib.sha256(data[start:end]).digest()[:id_bytes]
            for start, end in pairwise(boundaries)
        ],
        pa.binary(),
    )
    list_offsets = np.searchsorted(boundaries, offsets)
    return [
        build_list_array(chunk_ids, list_offsets),
        build_list_array(pack_binary_array(data, np.array(boundaries)), list_offsets),
    ]


def build_chunk_store(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Return each distinct ``chunk`` with its ``chunk_id``. Chunks are deduplicated map-side before the shuffle."""
    result_ddl = "chunk_id array<binary>, chunk array<binary>"
    chunked_df = compute_columns_in_slices(
        docs,
        [sanitised_text()],
        lambda texts: _chunk_texts(texts, id_bytes),
        result_ddl,
    )
    return chunked_df.select(inline(arrays_zip("chunk_id", "chunk"))).distinct()


def build_chunk_recipes(
    docs: DataFrame, id_bytes: int = ID_BYTES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each row's ``recipe``: the ordered ids of the `build_chunk_store` chunks that make up its text."""
    return compute_columns_in_slices(
        docs,
        [sanitised_text()],
        lambda texts: _chunk_texts(texts, id_bytes)[:1],
        "recipe array<binary>",
        keep,
    )


def find_collision_free_id_bytes(docs: DataFrame, id_bytes: int = ID_BYTES) -> int:
    """Double ``id_bytes`` until no two distinct chunks share an id, and return that length."""
    while (
        build_chunk_store(docs, id_bytes)
        .groupBy("chunk_id")
        .count()
        .filter(col("count") > 1)
        .count()
    ):
        if id_bytes >= hashlib.sha256().digest_size:
            raise ValueError("Two different chunks have the same SHA-256 digest.")
        id_bytes *= 2
    return id_bytes


def find_exact_duplicate_groups(
    docs: DataFrame, id_bytes: int = ID_BYTES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Annotate each row with ``keep_id`` (the minimum id among identical texts), ``group_size`` and ``kept``.

    Exactly one row per group is marked ``kept``, even if entire rows are duplicated: one with the
    minimum id, nulls last. Texts are compared byte for byte without truncation, so normalise them
    first for looser matching. Null text is treated as empty. Empty input yields no rows, and a
    ``keep`` column with the same name as a result column is overwritten.
    """
    input_df = docs.select(
        "doc_id", "text", pack_passthrough_columns(keep, _GROUP_COLS)
    )
    recipes_df = with_row_id(
        build_chunk_recipes(
            input_df,
            find_collision_free_id_bytes(docs, id_bytes),
            keep=["doc_id", "carried"],
        )
    )
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "row")).alias("first")
    return with_group_aggregates(
        recipes_df, ["recipe"], first_row, count("*").alias("group_size")
    ).select(
        "carried.*",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
    )
