"""Test MinHash signatures against weighted Jaccard similarity, and clusters against brute-force comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crossquote.llm.darts import compute_dart_minhash
from crossquote.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.builders import (
    expected_dedup_rows,
    make_documents,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)


def count_shingles(text: str | None) -> Counter:
    words = (text or "").encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_dedup_rows(rows: list[tuple]) -> list[tuple]:
    shingle_counts, labels = [count_shingles(row[1]) for row in rows], list(
        range(len(rows))
    )
    totals = [counts.total() for counts in shingle_counts]
    for i, j in combinations(sorted(range(len(rows)), key=totals.__getitem__), 2):
        intersection_size = (shingle_counts[i] & shingle_counts[j]).total()
        if 5 * intersection_size >= 4 * (totals[i] + totals[j] - intersection_size):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return expected_dedup_rows(rows, labels)


def test_minhash_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    for size in (3, 5000):
        weights = rng.uniform(0.2, 3, (2, size))
        elements = np.tile(rng.integers(2**63, size=size, dtype=np.uint64), 2)
        left_signature, right_signature = compute_dart_minhash(
            np.repeat([0, 1], size), elements, weights.ravel(), 4096
        )
        assert np.mean(left_signature == right_signature) == pytest.approx(
            weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
        )


@pytest.mark.parametrize("block_bytes", [2**20, 4000])
def test_clusters_match_brute_force(spark, block_bytes):
    rng = random.Random(3)
    texts = [prose(seed, 70) for seed in range(100, 106)]
    for edit_id in range(150):
        words = rng.choice(texts).split()
        for word_index in rng.sample(range(len(words)), rng.choice([0, 1, 1, 1, 2, 3])):
            words[word_index] = f"edit{edit_id}"
        texts.append(" ".join(words))
    texts += [
        f"{prose(7, 60)} {prose(seed, 5 + seed % 20)}" for seed in range(200, 260)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a  b\nc d",
        "a b c d",
        "ha " * 50,
        "ha " * 55,
        "ha " * 200,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = with_clashing_columns(make_documents(spark, rows))
    clusters_df = find_near_duplicate_clusters(
        docs, block_bytes=block_bytes, keep=docs.columns
    )
    assert to_sorted_tuples(
        clusters_df.select("doc_id", "class_id", "class_size", "kept")
    ) == brute_force_dedup_rows(rows)


def test_dedup_keeps_one_row_per_cluster(spark):
    rows = [*make_edge_case_rows(), (2, prose(5, 100)), (1, prose(5, 101))]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df.select("doc_id")) == to_sorted_tuples(
        [row[:1] for row in brute_force_dedup_rows(rows) if row[-1]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(make_documents(spark, [])).isEmpty()
