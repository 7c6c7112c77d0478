"""Test the conditional random field against brute-force enumeration, and the classifier on held-out labels."""

from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from crossquote.llm import crf, queries
from crossquote.llm.corpus import read_labels
from crossquote.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)


def junk(seed: int, words: int) -> str:
    # Synthetic text, deliberately corrupted for the test.
    return prose(seed, words).upper().replace(" ", "$$$ ")


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            "\n".join(
                (prose if n % 3 else junk)(n * 9 + line_index, 20)
                for line_index in range(4)
            ),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (9000, 0),
        (9005, 1),
        (777, 0),
    ]
    return fit_quality_model(
        with_clashing_columns(make_documents(spark, rows + make_edge_case_rows())),
        make_labels(spark, labels),
    )


def test_forward_backward_matches_brute_force_enumeration():
    lengths, coupling = np.array([1, 5, 3]), 0.8
    emissions = np.random.default_rng(0).normal(0, 2, 9)
    log_partition = 0
    marginals = []
    expected_agreements = 0
    for chain in np.split(emissions, np.cumsum(lengths)[:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        agreement_counts = (np.diff(label_sequences) == 0).sum(axis=1)
        weights = np.exp(label_sequences @ chain + coupling * agreement_counts)
        log_partition = log_partition + np.log(weights.sum())
        expected_agreements = (
            expected_agreements + weights @ agreement_counts / weights.sum()
        )
        marginals += list(weights @ label_sequences / weights.sum())
    actual = crf.Chains(lengths).log_partition(emissions, coupling)
    assert [actual[0], *actual[1], actual[2]] == pytest.approx(
        [log_partition, *marginals, expected_agreements]
    )
    assert crf.Chains(lengths).marginals(emissions, coupling) == pytest.approx(
        marginals
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 12.0])
def test_long_chain_marginals_match_sequential_forward_backward(coupling):
    def forward_pass(emissions: np.ndarray) -> np.ndarray:
        def step(prev_log_odds: float, emission: float) -> float:
            return (
                emission
                + np.logaddexp(prev_log_odds + coupling, 0)
                - np.logaddexp(prev_log_odds, coupling)
            )

        return np.array(list(accumulate(emissions, step)))

    lengths = np.array([1, 1023, 2, 1024, 3001])
    chains = [np.random.default_rng(length).normal(0, 4, length) for length in lengths]
    log_odds = np.concatenate(
        [
            forward_pass(chain) + forward_pass(chain[::-1])[::-1] - chain
            for chain in chains
        ]
    )
    actual = crf.Chains(lengths).marginals(np.concatenate(chains), coupling)
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-9)


def test_per_class_recall_on_held_out_documents(spark, sample_data):
    held_out_df = queries.quality_scores(spark, sample_data).filter("held_out")
    labeled_df = held_out_df.join(read_labels(spark, sample_data), "doc_id")
    recalls = (
        labeled_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_document_score_is_length_weighted_average_of_line_scores(spark, model):
    lines = [prose(1, 60), prose(2, 30), junk(3, 30)]
    actual = score_quality(
        make_documents(spark, [(1, "\n".join(lines))]), model
    ).first()
    assert np.round(actual.line_scores).tolist() == [1, 1, 0]
    assert actual.score == pytest.approx(
        np.average(actual.line_scores, weights=[len(line) + 1 for line in lines])
    )


def test_blank_line_score_follows_adjacent_lines(spark, model):
    rows = [
        (n, f"{text}\n\n{text}") for n, text in enumerate([junk(1, 20), prose(1, 20)])
    ]
    low_quality, high_quality = (
        score_quality(make_documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert low_quality.line_scores[1] < 0.5 < high_quality.line_scores[1]


def test_filter_keeps_exactly_rows_meeting_score_threshold(spark, model):
    docs = with_clashing_columns(
        make_documents(spark, [*make_edge_case_rows(), (1, junk(1, 50))])
    )
    scores = score_quality(docs, model, keep=docs.columns).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        [row for row, scored in zip(docs.collect(), scores) if scored.score >= 0.3]
    )


def test_model_fit_without_labels_returns_neutral_score(spark):
    empty_df = make_documents(spark, [])
    empty_model = fit_quality_model(empty_df, make_labels(spark, []))
    assert (
        score_quality(make_documents(spark, [(1, "a\nb")]), empty_model).first().score
        == 0.5
    )
    assert drop_low_quality(empty_df, empty_model).isEmpty()
