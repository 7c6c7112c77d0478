"""Identify the languages in each document and estimate their proportions.

Each language is modelled as a distribution over byte trigrams. A document is split into short segments,
each assumed to be monolingual, and expectation-maximisation (EM) estimates the mixture weights. A
language is selected only if it improves the log likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crossquote.llm.arrays import (
    lengths_to_offsets,
    parent_indices_and_positions,
    unpack_binary_array,
)
from crossquote.llm.batches import map_in_slices, compute_columns_in_slices
from crossquote.llm.corpus import sanitised_text

UNDETERMINED = "und"

_BUCKET_BITS = 16
_PASSAGE_BYTES = 32
_EM_STEPS = 12

# Smoothing weight: the expected fraction of out-of-language trigrams, such as those in proper names.
_FOREIGN_SHARE = 0.01

# Floor on a language's likelihood relative to a segment's best language, which limits any one segment's influence.
_MIN_ODDS = 1e-6

# Map all non-letter ASCII characters to a single separator, zero.
_BYTE_TO_LETTER = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by language and trigram hash bucket. Takes 256 KiB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's hash bucket and the per-text offsets. Separator-only trigrams map to bucket 0."""
    data, offsets = unpack_binary_array(pc.utf8_lower(texts))
    letters = _BYTE_TO_LETTER[np.insert(data, np.repeat(offsets, 2), 0)]
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return (codes * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
        np.intp
    ), lengths_to_offsets(np.diff(offsets) + 2)


def _count_trigrams(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in parts:
        for language in batch["lang"].unique():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language.as_py()] += np.bincount(buckets, minlength=2**_BUCKET_BITS)
    for language, bucket_counts in counts.items():
        observed = np.flatnonzero(bucket_counts[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "bucket": observed,
                "count": bucket_counts[observed],
            }
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a trigram model on documents with a non-null ``lang``. Languages whose texts have no letters are omitted."""
    labelled = docs.filter(col("lang").isNotNull()).select(
        sanitised_text().alias("text"), "lang"
    )
    partial_counts = map_in_slices(
        labelled, _count_trigrams, "lang string, bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages, language_idx = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    frequencies = np.zeros((len(languages), 2**_BUCKET_BITS))
    frequencies[language_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    # Smooth with a shared background so that unseen trigrams favour no language, regardless of training set sizes.
    background = (frequencies.sum(axis=0) + 2.0**-_BUCKET_BITS) / (len(languages) + 1)
    smoothed = (1 - _FOREIGN_SHARE) * frequencies + _FOREIGN_SHARE * background
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32))


def fit_mixture_weights(
    odds: np.ndarray, segment_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages and return each document's mixture weights and log likelihood.

    ``odds`` has shape (languages, segments), and ``segment_counts`` holds the number of segments per document.
    """
    starts = lengths_to_offsets(segment_counts)[:-1]
    weights = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = odds * np.repeat(weights, segment_counts, axis=1)
        weights = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / segment_counts
        )
    return weights, np.add.reduceat(
        np.log((odds * np.repeat(weights, segment_counts, axis=1)).sum(axis=0)), starts
    )


def select_mixture(
    odds: np.ndarray, segment_counts: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixture weights for the best language subset, given a per-language ``penalty``, and for the full set.

    Languages are added in descending order of their weight in the full mixture. The search stops for a
    document once even the full mixture's log likelihood cannot offset the penalty for another language.
    """
    full_weights, upper_bound = fit_mixture_weights(
        odds, segment_counts, np.ones((len(odds), len(segment_counts)), bool)
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    selected_weights = np.zeros_like(full_weights)
    best_scores = np.full(len(segment_counts), -np.inf)
    for num_languages in range(1, len(odds) + 1):
        is_active = upper_bound - num_languages * penalty > best_scores
        if not is_active.any():
            break
        active_odds = odds[:, np.repeat(is_active, segment_counts)]
        weights, log_likelihood = fit_mixture_weights(
            active_odds, segment_counts[is_active], rank[:, is_active] < num_languages
        )
        scores = log_likelihood - num_languages * penalty[is_active]
        is_better = scores > best_scores[is_active]
        improved_idx = np.flatnonzero(is_active)[is_better]
        selected_weights[:, improved_idx], best_scores[improved_idx] = (
            weights[:, is_better],
            scores[is_better],
        )
    return selected_weights, full_weights


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 2.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's primary language (``lang_pred``), a ``score`` from 0 to 1, and language proportions (``shares``).

    Each selected language incurs ``penalty`` times the log of the text length. The score is the primary
    language's weight in the mixture of all languages, and ties are broken by language name. Texts with no
    letters, including null and empty texts, are `UNDETERMINED` with a score of 0, as are all texts if the
    model has no languages. Long texts are not truncated, and duplicate rows get the same result. Empty
    input returns no rows. Output columns replace any ``keep`` columns with the same name.
    """

    def identify_batch(texts: pa.Array) -> list[pa.Array]:
        selected_weights = full_weights = np.zeros((1, len(texts)))
        if model.languages:
            buckets, trigram_offsets = _hash_trigrams(texts)
            segment_counts = np.maximum(np.diff(trigram_offsets) // _PASSAGE_BYTES, 1)
            text_idx, segment_idx = parent_indices_and_positions(segment_counts)
            starts = trigram_offsets[text_idx] + segment_idx * _PASSAGE_BYTES
            # Each byte appears in three trigrams, so divide by 3 to count it once.
            log_likelihoods = (
                np.array(
                    [
                        np.add.reduceat(row[buckets], starts)
                        for row in model.log_probabilities
                    ],
                    float,
                )
                / 3
            )
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0)) + _MIN_ODDS
            selected_weights, full_weights = select_mixture(
                odds, segment_counts, penalty * np.log(np.diff(trigram_offsets))
            )
            selected_weights *= pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )

        names = pa.array([*model.languages, UNDETERMINED])
        primary_idx = selected_weights.argmax(axis=0)
        is_known = selected_weights.any(axis=0)
        text_idx, language_idx = np.nonzero(selected_weights.T)
        offsets = lengths_to_offsets(np.count_nonzero(selected_weights, axis=0)).astype(
            np.int32
        )
        return [
            names.take(np.where(is_known, primary_idx, len(model.languages))),
            pa.array(
                np.minimum(full_weights[primary_idx, np.arange(len(texts))], 1)
                * is_known
            ),
            pa.MapArray.from_arrays(
                offsets,
                names.take(language_idx),
                selected_weights[language_idx, text_idx],
            ),
        ]

    output_schema = "lang_pred string, score double, shares map<string, double>"
    return compute_columns_in_slices(
        docs, [sanitised_text()], identify_batch, output_schema, keep
    )
