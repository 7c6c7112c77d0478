"""Test fingerprints and fingerprint distances against pure-Python reference implementations."""

import zlib
from itertools import combinations, product

import numpy as np

from crossquote.llm.arrays import mix64
from crossquote.llm.fingerprints import (
    MAX_DIFFERENCE,
    difference,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def quartile_codes(data: bytes) -> list[int]:
    padded = bytes(4) + data + bytes(4)
    counts = [0] * 256
    for (second_offset, third_offset), multiplier in zip(
        combinations(range(1, 5), 2), mix64(np.arange(6)).tolist()
    ):
        for triplet in zip(padded[:-4], padded[second_offset:], padded[third_offset:]):
            counts[int.from_bytes(triplet) * (multiplier | 1) % 2**32 >> 24] += 1
    quartiles = sorted(counts)[63:192:64]
    return [sum(count > quartile for quartile in quartiles) for count in counts]


def decode_fingerprint_codes(fingerprint: str) -> list[int]:
    return [
        int(digit, 16) >> shift & 3 for digit in fingerprint[6:] for shift in (2, 0)
    ]


def reference_fingerprint_distance(left: str, right: str) -> int:
    header_fields = (
        (slice(0, 2), 1, 1),
        (slice(2, 4), 8, 48),
        (slice(4, 5), 4, 16),
        (slice(5, 6), 4, 16),
    )
    header_distance = sum(
        min(abs(int(left[field], 16) - int(right[field], 16)) * weight, cap)
        for field, weight, cap in header_fields
    )
    return min(
        header_distance
        + sum(
            (0, 1, 2, 6)[abs(a - b)]
            for a, b in zip(
                decode_fingerprint_codes(left), decode_fingerprint_codes(right)
            )
        ),
        MAX_DIFFERENCE,
    )


def test_fingerprint_depends_only_on_document_text(spark):
    docs = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    actual = fingerprint_texts(docs, keep=docs.columns).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        data = (row.text or "").encode()
        assert decode_fingerprint_codes(row.fingerprint) == quartile_codes(data)
        assert bytes.fromhex(row.fingerprint[:4]) == bytes(
            [zlib.crc32(data) % 256, int(3 * np.log2(len(data) + 1))]
        )
    assert fingerprint_texts(make_documents(spark, [])).isEmpty()


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text, replacement = prose(1, 400), prose(2, 400)
    rows = [
        (size, replacement[:size] + text[size:])
        for size in (0, 20, 250, 1200, len(text))
    ]
    fingerprints = [
        row.fingerprint
        for row in fingerprint_texts(
            make_documents(spark, [*rows, (9999, "")])
        ).collect()
    ]
    pairs_df = spark.createDataFrame(
        [*product(fingerprints, repeat=2), (None, fingerprints[0])],
        "one string, other string",
    )
    *actual, null_row = pairs_df.select(
        difference("one", "other"), fingerprint_similarity("one", "other")
    ).collect()
    assert [row[0] for row in actual] == [
        reference_fingerprint_distance(*pair)
        for pair in product(fingerprints, repeat=2)
    ]
    similarities = [row[1] for row in actual[: len(fingerprints)]]
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)
    assert null_row == (None, None)
