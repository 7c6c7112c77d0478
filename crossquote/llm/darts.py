"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process over the (weight, rank) plane, whose points are
called darts. A dart hits a weighted set if it lies below the element's weight. Each dart is hashed to
one signature slot, which stores the minimum rank among its hits. The probability that two sets agree
in a slot equals their weighted Jaccard similarity. Only the lowest-ranked darts are generated, so the
cost scales with the sum of the element count and signature length rather than their product.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa

from crossquote.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_words,
    mix64,
    parent_indices_and_positions,
    unpack_binary_array,
)

# Inverse CDF of Poisson(1), mapping 16 random bits to the number of darts in a unit cell.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)

_NO_DART = np.iinfo(np.int64).max


def extract_weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle of ``shingle_size`` words in each text.

    A text with fewer words, including an empty one, is padded to a single shingle.
    """
    word_hashes, offsets = hash_words(*unpack_binary_array(texts))
    padding = np.maximum(shingle_size - np.diff(offsets), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    lengths = np.diff(offsets) + padding
    window_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + word_hashes[i : i + len(window_hashes)]
        )

    text_idx, positions = parent_indices_and_positions(lengths - shingle_size + 1)
    shingles = window_hashes[lengths_to_offsets(lengths)[text_idx] + positions]
    keys = shingles + mix64(text_idx)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    return (
        text_idx[order[group_starts]],
        shingles[order[group_starts]],
        np.diff(group_starts, append=len(order)),
    )


def compute_dart_minhash(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the minimum dart rank per set and signature slot. Sets are numbered from 0; weights must be positive."""
    total_weights = np.bincount(set_ids, weights)
    # A rank range of this size usually fills every slot. Sets with empty slots continue with the next range.
    ranks_per_attempt = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / total_weights
    ).astype(np.int64)
    signatures = np.full((len(total_weights), num_hashes), _NO_DART)

    element_idx, weight_floor = parent_indices_and_positions(
        np.ceil(weights).astype(np.int64)
    )
    set_ids = set_ids[element_idx]
    strip_hashes = mix64(elements[element_idx] + mix64(weight_floor))
    residual_weights = weights[element_idx] - weight_floor
    for attempt in count():
        strip_idx, cell_ranks = parent_indices_and_positions(ranks_per_attempt[set_ids])
        if attempt:
            cell_ranks += attempt * ranks_per_attempt[set_ids[strip_idx]]
        cell_hashes = mix64(
            strip_hashes[strip_idx] + cell_ranks.view(np.uint64) * GOLDEN_GAMMA
        )
        cell_idx, dart_idx = parent_indices_and_positions(
            _POISSON_LOOKUP[(cell_hashes >> 48).view(np.int64)]
        )
        darts = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64)).view(np.int64)
        strip_idx = strip_idx[cell_idx]

        is_hit = (darts & 0xFFFF) < residual_weights[strip_idx] * 2**16
        slots = (darts >> 16 & 0xFFFF) * num_hashes >> 16
        ranks = np.where(
            is_hit, cell_ranks[cell_idx] << 32 | darts >> 32 & 0xFFFFFFFF, _NO_DART
        )
        np.minimum.at(
            signatures.reshape(-1), set_ids[strip_idx] * num_hashes + slots, ranks
        )

        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_ids]
        if not is_incomplete.any():
            return signatures
        set_ids = set_ids[is_incomplete]
        strip_hashes = strip_hashes[is_incomplete]
        residual_weights = residual_weights[is_incomplete]
