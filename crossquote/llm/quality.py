"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by surface features: character classes, word length and repetition.
The CRF also uses the features of the two adjacent lines, and favours equal labels on adjacent lines.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, xxhash64

from crossquote.llm import crf
from crossquote.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    get_list_offsets,
    build_list_array,
    mix64,
    parent_indices,
    segment_sums,
    unpack_binary_array,
)
from crossquote.llm.batches import compute_columns_in_slices
from crossquote.llm.corpus import pack_passthrough_columns, sanitised_text
from crossquote.llm.groups import exclusive_prefix_sum

MIN_SCORE = 0.3

# ASCII character classes. Two additional classes cover the remaining ASCII characters and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "|",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_idx
                for class_idx, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES) + (byte > 127),
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Line length in bytes at which features get half the weight of a long line's.
_HALF_EVIDENCE_BYTES = 20


@dataclass(frozen=True)
class QualityModel:
    """CRF feature weights and the coupling term that rewards equal labels on adjacent lines."""

    weights: np.ndarray
    coupling: float


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_idx]] = mask[order[duplicate_idx + 1]] = True
    return mask


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, line sizes in bytes (including the newline), and per-text line offsets."""
    lines = pc.split_pattern(texts, "\n")
    line_offsets = get_list_offsets(lines)
    data, byte_offsets = unpack_binary_array(lines.flatten())
    lengths = np.diff(byte_offsets)
    class_counts = np.bincount(
        parent_indices(lengths) * _NUM_CHAR_CLASSES + _BYTE_TO_CHAR_CLASS[data],
        minlength=len(lengths) * _NUM_CHAR_CLASSES,
    )

    words, word_offsets = hash_words(data, byte_offsets)
    word_counts = np.maximum(np.diff(word_offsets), 1)
    prev_words = np.append(np.uint64(0), words)
    prev_words[word_offsets] = 0
    text_salt = mix64(parent_indices(np.diff(word_offsets[line_offsets])))
    repetition_masks = (
        words == prev_words[:-1],
        _is_duplicated(words + mix64(parent_indices(np.diff(word_offsets)))),
        _is_duplicated(words + prev_words[:-1] * GOLDEN_GAMMA + text_salt),
    )

    features = np.column_stack(
        [
            np.ones(len(lengths)),
            np.sqrt(
                class_counts.reshape(-1, _NUM_CHAR_CLASSES)
                / np.maximum(lengths, 1)[:, None]
            ),
            *[
                segment_sums(mask, word_offsets) / word_counts
                for mask in repetition_masks
            ],
            np.log1p(lengths / word_counts) / 2,
            np.log1p(lengths) / 8,
        ]
    )
    return (
        features * (lengths / (lengths + _HALF_EVIDENCE_BYTES))[:, None],
        lengths + 1,
        line_offsets,
    )


def _iter_context_features(
    features: np.ndarray, chains: crf.Chains
) -> Iterator[np.ndarray]:
    """Yield each line's features, then those of the previous and next lines at half weight."""
    yield features
    yield np.roll(features, 1, axis=0) * (~chains.is_first[:, None] / 2)
    yield np.roll(features, -1, axis=0) * (~chains.is_last[:, None] / 2)


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample labelled documents in hash order and collect their ``label``, line features (``traits``) and line ``sizes``."""

    def featurise_batch(texts: pa.Array) -> list[pa.Array]:
        features, sizes, offsets = _extract_line_features(texts)
        return [
            build_list_array(
                features.ravel().astype(np.float32), offsets * features.shape[1]
            ),
            build_list_array(sizes, offsets),
        ]

    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.round(avg("quality")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    output_schema = "traits array<float>, sizes array<int>"
    featurised = compute_columns_in_slices(
        texts,
        [sanitised_text()],
        featurise_batch,
        output_schema,
        keep=["doc_id", "label"],
    )
    sort_keys = [*sort_keys, "traits"]
    line_count = size("sizes")
    return (
        featurised.filter(line_count <= max_lines)
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn(
            "fits",
            exclusive_prefix_sum(line_count, [], sort_keys) + line_count <= max_lines,
        )
        .filter("fits")
        .toArrow()
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 0.01,
) -> QualityModel:
    """Fit the CRF on a sample of at most ``max_documents`` labelled documents and ``max_lines`` total lines.

    ``labels`` has ``doc_id`` and ``quality`` columns. Null labels are ignored, and multiple labels for an id
    are resolved by majority vote, with ties counted as good. With no labels, every text scores 0.5.

    Labels are document-level. Lines at least as long as their document's mean line length inherit its label,
    while shorter and empty lines stay unlabelled. Documents are concatenated in pairs so that the CRF
    also learns transitions between good and bad text.
    """
    sample = _collect_training_sample(docs, labels, max_documents, max_lines)
    line_features, sizes = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("traits", "sizes")
    )
    offsets = get_list_offsets(sample["sizes"].combine_chunks())
    doc_idx = parent_indices(np.diff(offsets))
    inherits_label = (sizes > 1) & (
        sizes >= (segment_sums(sizes, offsets) / np.diff(offsets))[doc_idx]
    )
    line_labels = np.where(inherits_label, sample["label"].to_numpy()[doc_idx], np.nan)

    chains = crf.Chains(np.bincount(doc_idx // 2))
    num_line_features = _extract_line_features(pa.array([""]))[0].shape[1]
    features = np.hstack(
        [*_iter_context_features(line_features.reshape(-1, num_line_features), chains)]
    )
    return QualityModel(*crf.fit(chains, features, line_labels, penalty))


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``line_scores`` (the probability that each line is good) and ``score`` (their length-weighted mean).

    Scores depend only on the full text, so identical texts and duplicate rows score the same. Empty lines
    carry no evidence and are scored from their neighbours, and null or empty texts score 0.5. Empty
    input returns no rows. Output columns replace any ``keep`` columns with the same name.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        features, sizes, offsets = _extract_line_features(texts)
        chains = crf.Chains(np.diff(offsets))
        weighted = map(
            np.multiply,
            _iter_context_features(features, chains),
            model.weights.reshape(-1, features.shape[1]),
        )
        line_scores = chains.marginals(
            sum(terms.sum(axis=1) for terms in weighted), model.coupling
        )
        return [
            pa.array(
                np.add.reduceat(line_scores * sizes, offsets[:-1])
                / segment_sums(sizes, offsets)
            ),
            build_list_array(line_scores, offsets),
        ]

    return compute_columns_in_slices(
        docs,
        [sanitised_text()],
        score_batch,
        "score double, line_scores array<double>",
        keep,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    scored = score_quality(
        docs.select("text", pack_passthrough_columns(docs.columns)),
        model,
        keep=["carried"],
    )
    return scored.filter(col("score") >= min_score).select("carried.*")
