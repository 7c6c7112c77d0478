"""Fixed-length, locality-sensitive text fingerprints based on TLSH (Oliver et al., 2013).

Byte triplets from a sliding window are hashed into buckets, and each bucket's count is quantised to its
quartile. The hex fingerprint holds a checksum (2 digits), the log of the length (2), the ratios of the
first and second quartiles to the third (1 each), and two bits per bucket.
"""

import zlib
from collections.abc import Sequence
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    least,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from crossquote.llm.arrays import mix64, parent_indices, unpack_binary_array
from crossquote.llm.batches import compute_columns_in_slices
from crossquote.llm.corpus import sanitised_text

_WINDOW = 5
_BUCKETS = 256
_HEADER_DIGITS = 6

# Expected bucket distance between two unrelated fingerprints: 26 per 16 buckets.
MAX_DIFFERENCE = _BUCKETS * 26 // 16


def _count_triplets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets (a window's first byte plus two others) per text and bucket. Texts are zero-padded at both ends."""
    padding = _WINDOW - 1
    padded = np.insert(data, np.repeat(offsets, padding), 0).astype(np.uint32)
    first, *others = [padded[i : len(padded) - padding + i] for i in range(_WINDOW)]
    bucket_offsets = parent_indices(np.diff(offsets) + padding) * _BUCKETS
    counts = np.zeros((len(offsets) - 1) * _BUCKETS, np.int64)
    pairs = list(combinations(others, 2))
    for (second, third), multiplier in zip(
        pairs, mix64(np.arange(len(pairs))).astype(np.uint32) | 1
    ):
        buckets = (first << 16 | second << 8 | third) * multiplier >> 24
        counts += np.bincount(bucket_offsets + buckets, minlength=len(counts))
    return counts.reshape(-1, _BUCKETS)


def digest_texts(texts: pa.Array) -> list[pa.Array]:
    """Compute the hex fingerprint of each text in an Arrow array."""
    data, offsets = unpack_binary_array(texts)
    counts = _count_triplets(data, offsets)
    quartiles = np.sort(counts, axis=1)[
        :, [_BUCKETS * quarter // 4 - 1 for quarter in (1, 2, 3)]
    ]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.column_stack(
        [
            [zlib.crc32(data[start:end]) & 0xFF for start, end in pairwise(offsets)],
            (3 * np.log2(np.diff(offsets) + 1)).astype(np.int64),
            ratios @ [16, 1],
            codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
        ]
    )
    return [pa.array([digest.tobytes().hex() for digest in digests.astype(np.uint8)])]


def fingerprint_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute the ``fingerprint`` of each row's full text.

    There is no minimum or maximum length. Identical texts get the same fingerprint, and null text is treated
    as empty. Empty input yields no rows, and a ``keep`` column named ``fingerprint`` is overwritten.
    """
    return compute_columns_in_slices(
        docs, [sanitised_text()], digest_texts, "fingerprint string", keep
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two fingerprints, from 0 (identical) to `MAX_DIFFERENCE`; null if either is null.

    A bucket contributes 1, 2 or 6 when its quartiles differ by one, two or three. Each header field's
    contribution is capped, so a length difference alone cannot mask shared content.
    """

    def parse_hex_fields(start: Column | int, num_digits: int) -> list[Column]:
        return [
            conv(substring(digest, start, num_digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    def header_distance(
        start: int, num_digits: int, weight: int, max_distance: int
    ) -> Column:
        left_value, right_value = parse_hex_fields(start, num_digits)
        return least(F.abs(left_value - right_value) * weight, lit(max_distance))

    def add_block_distance(acc: Column, start: Column) -> Column:
        left_bits, right_bits = parse_hex_fields(start, 8)
        diff_bits = left_bits.bitwiseXOR(right_bits)
        low = diff_bits.bitwiseAND(0x55555555)
        high = shiftright(diff_bits, 1).bitwiseAND(0x55555555)
        both = low.bitwiseAND(high)
        # Both bits differ between the outer quartiles (distance 6), but also between the inner ones (distance 1).
        inner = both.bitwiseAND(left_bits.bitwiseXOR(shiftright(left_bits, 1)))
        return (
            acc
            + bit_count(low)
            + 2 * bit_count(high)
            + 3 * bit_count(both)
            - 5 * bit_count(inner)
        )

    header_total = (
        header_distance(1, 2, 1, 1)
        + header_distance(3, 2, 8, 48)
        + header_distance(5, 1, 4, 16)
        + header_distance(6, 1, 4, 16)
    )
    block_starts = sequence(
        lit(_HEADER_DIGITS + 1), lit(_HEADER_DIGITS + _BUCKETS // 2), lit(8)
    )
    return aggregate(
        block_starts,
        header_total,
        add_block_distance,
        lambda total: when(total > MAX_DIFFERENCE, MAX_DIFFERENCE).otherwise(total),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity score from 0 (no closer than chance) to 1 (identical fingerprints)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE
