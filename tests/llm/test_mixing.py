"""Test curriculum targets against a reference loop, and positions against numerical integration."""

from collections import Counter

import numpy as np
import pytest

from crossquote.llm import queries
from crossquote.llm.mixing import (
    mix_sources,
    plan_curriculum,
    assign_tiered_schedules,
    with_training_step,
)
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def make_schedules(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def test_sources_meet_targets_with_excess_redistributed(spark, tmp_path):
    rows = [
        (n, prose(n, 200 + n), "en", [None, "a", "b", "b", "c"][n % 5])
        for n in range(300)
    ] + make_edge_case_rows()
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    source_sizes, max_doc_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += (word_count := len((text or "").encode().split()))
        max_doc_sizes[source] = max(max_doc_sizes[source], word_count)
    weights = {
        source: rank % 3 + 1
        for rank, source in enumerate([*sorted(source_sizes.keys() - {None}), None])
    }
    capped_targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in weights.keys() - capped_targets
        )
        targets = {
            source: weights[source] * words_per_weight for source in weights
        } | capped_targets
        if not (
            newly_capped := {
                source: 3 * source_sizes[source]
                for source in source_sizes
                if targets[source] > 3 * source_sizes[source]
            }
        ):
            break
        capped_targets |= newly_capped

    actual = queries.curriculum_mix(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert all(row.taken <= 3 * row.size for row in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source_size == source_sizes[source]]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_doc_sizes[source] / 2
        )


def test_cumulative_word_count_follows_schedule_integral(spark):
    weights = {"early": [2.0, 0.0, 0.0, 1.0], "late": [0.0, 2.0], "flat": [0.5]}
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                (n, prose(n, 10), "en", [*weights, "unlisted"][n % 4])
                for n in range(400)
            ],
        )
    )
    schedules_df = make_schedules(spark, **weights)
    plan = plan_curriculum(docs, schedules_df, keep=docs.columns).collect()
    assert not any(row.positions for row in plan if row.source == "unlisted")
    times = np.linspace(0, 1, 10_001)
    for source, knots in weights.items():
        expected_words = (
            2000
            * np.cumsum(np.interp(times, np.linspace(0, 1, len(knots)), knots))
            / len(times)
        )
        positions = sorted(
            position
            for row in plan
            if row.source == source
            for position in row.positions
        )
        assert (
            np.abs(10 * np.searchsorted(positions, times) - expected_words).max() <= 5.5
        )

    mixed_df = mix_sources(docs.repartition(5), schedules_df)
    assert mixed_df.columns == docs.columns
    position_iters = {row.doc_id: iter(row.positions) for row in plan}
    sorted_positions = sorted(position for row in plan for position in row.positions)
    assert [
        next(position_iters[row.doc_id]) for row in mixed_df.collect()
    ] == sorted_positions


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = make_documents(spark, rows)
    assert mix_sources(docs, assign_tiered_schedules(docs)).isEmpty()


def test_training_steps_follow_file_order_not_read_order(spark, tmp_path):
    ordered_df = spark.range(0, 90, numPartitions=5).selectExpr(
        "id AS doc_id", "repeat(uuid(), int(id * id)) AS text"
    )
    ordered_df.write.parquet(path := str(tmp_path / "mix"))
    assert sorted(
        with_training_step(spark.read.parquet(path), ["doc_id"]).collect()
    ) == [(n, n) for n in range(90)]
