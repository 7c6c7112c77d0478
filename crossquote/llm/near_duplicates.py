"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Compute a DartMinHash signature for each text, and collapse identical texts into one node.
2. Treat nodes that share an LSH band as candidates, and group those with sufficiently similar
   signatures into candidate clusters. No text is shuffled up to this point.
3. Verify the candidates within each cluster using exact text similarity.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    struct,
)

from crossquote.llm.arrays import (
    lengths_to_offsets,
    build_list_array,
    mix64,
    pack_binary_array,
    parent_indices_and_positions,
    segment_sums,
    unpack_binary_array,
)
from crossquote.llm.batches import compute_columns_in_slices
from crossquote.llm.corpus import pack_passthrough_columns, text_digest, sanitised_text
from crossquote.llm.darts import compute_dart_minhash, extract_weighted_shingles
from crossquote.llm.groups import (
    salted_join,
    with_row_id,
    aggregate_with_salts,
    with_group_aggregates,
)
from crossquote.llm.linking import cluster_similar_nodes
from crossquote.session import materialise

_CLUSTER_COLS = ("class_id", "class_size", "kept")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the count-weighted Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    There are no false positives. With the default bands, the false negative rate is about 1 in
    100,000 for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    rows_per_band: int = 5

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows_per_band

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's LSH band hashes and a sketch with one byte per signature coordinate."""
        signatures = compute_dart_minhash(
            *extract_weighted_shingles(texts, self.width), self.coordinates
        )
        signatures = mix64(mix64(signatures) + mix64(np.arange(self.coordinates)))
        row_offsets = np.arange(len(texts) + 1)
        band_hashes = (
            signatures.reshape(-1, self.rows_per_band).sum(axis=1).view(np.int64)
        )
        return [
            build_list_array(band_hashes, row_offsets * self.bands),
            pack_binary_array(
                signatures.astype(np.uint8).ravel(), row_offsets * self.coordinates
            ),
        ]

    def compare_sketches(
        self, payloads: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that accepts sketch agreement down to 4.5 standard deviations below that expected at the threshold."""
        sketches = unpack_binary_array(payloads)[0].reshape(-1, self.coordinates)
        expected_matches = self.coordinates * self.threshold
        min_matches = expected_matches - 4.5 * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda query, candidates: (sketches[candidates] == sketches[query]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    def compare_texts(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that accepts pairs whose exact weighted Jaccard similarity meets the threshold."""
        text_idx, shingles, counts = extract_weighted_shingles(texts, self.width)
        order = np.argsort(text_idx, kind="stable")
        offsets = lengths_to_offsets(np.bincount(text_idx))
        shingles, counts = (
            np.unique(shingles[order], return_inverse=True)[1],
            counts[order],
        )
        totals = segment_sums(counts, offsets)
        query_counts = np.zeros(len(shingles), np.int64)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            query_slice = slice(offsets[query], offsets[query + 1])
            candidate_idx, positions = parent_indices_and_positions(
                offsets[candidates + 1] - offsets[candidates]
            )
            shingle_idx = offsets[candidates][candidate_idx] + positions
            query_counts[shingles[query_slice]] = counts[query_slice]
            intersection = np.bincount(
                candidate_idx,
                np.minimum(query_counts[shingles[shingle_idx]], counts[shingle_idx]),
                len(candidates),
            )
            query_counts[shingles[query_slice]] = 0
            return (
                intersection / (totals[query] + totals[candidates] - intersection)
                >= self.threshold
            )

        return is_similar


def _document_key() -> Column:
    """Build a null-safe join key from the document id and text digest. It sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_digest().alias("digest")
    ).alias("identity")


def _assign_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    passthrough: Sequence[Column],
) -> DataFrame:
    keyed_docs = docs.select(
        *passthrough,
        _document_key(),
        octet_length(sanitised_text()).alias("size"),
        "text"
    )
    output_schema = "bands array<long>, sketch binary"
    signatures = with_row_id(
        compute_columns_in_slices(
            keyed_docs,
            [sanitised_text()],
            similarity.sign,
            output_schema,
            keyed_docs.columns[:-1],
        )
    )
    rows = signatures.drop("size", "bands", "sketch").withColumn(
        "digest", col("identity.digest")
    )
    digest_to_node = materialise(
        aggregate_with_salts(rows, ["digest"], F.min("row").alias("node"))
    )
    nodes = signatures.withColumnRenamed("row", "node")

    distinct_nodes = nodes.join(digest_to_node, "node", "left_semi")
    buckets = distinct_nodes.select(
        explode("bands").alias("group"),
        "node",
        lit(similarity.coordinates).alias("size"),
    )
    sketches = nodes.select("node", col("sketch").alias("payload"))
    candidate_clusters = cluster_similar_nodes(
        buckets, sketches, similarity.compare_sketches, block_bytes
    )

    candidates = nodes.join(candidate_clusters, "node").withColumnRenamed(
        "component", "group"
    )
    candidates = materialise(candidates.select("group", "node", "size", "identity"))
    texts = docs.select(_document_key(), sanitised_text().alias("payload")).join(
        candidates, "identity"
    )
    texts = materialise(texts.select("node", "payload").dropDuplicates(["node"]))
    verified_clusters = cluster_similar_nodes(
        candidates.drop("identity"), texts, similarity.compare_texts, block_bytes
    )

    clusters = digest_to_node.join(verified_clusters, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    aggregates = F.min(struct("identity", "row")).alias("first"), count("*").alias(
        "class_size"
    )
    return with_group_aggregates(
        materialise(salted_join(rows, clusters, ["digest"])), ["component"], *aggregates
    ).withColumns(
        {
            "class_id": col("first.identity.doc_id"),
            "kept": col("row") == col("first.row"),
        }
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2**20,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``class_id`` (the minimum id in its connected component), ``class_size`` in rows, and ``kept`` flag.

    Exactly one row per cluster is kept, even with duplicate rows: one with the minimum id, nulls last. Words
    are compared verbatim, ignoring whitespace. Texts shorter than a shingle match only if their words are
    identical, so null, empty and whitespace-only texts form one cluster. Long texts are not truncated.
    Empty input returns no rows. Output columns replace any ``keep`` columns with the same name.
    ``block_bytes`` controls the work per task and does not affect the result.
    """
    return _assign_clusters(
        docs, similarity, block_bytes, [pack_passthrough_columns(keep, _CLUSTER_COLS)]
    ).select("carried.*", *_CLUSTER_COLS)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return the one row per cluster that `find_near_duplicate_clusters` marks as kept, unchanged."""
    representative_keys = materialise(
        _assign_clusters(docs, similarity, block_bytes, [])
        .filter("kept")
        .select("identity")
    )
    keyed_docs = docs.select(_document_key(), pack_passthrough_columns(docs.columns))
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(representative_keys, "identity", "left_semi")
        .select("carried.*")
    )
