"""Test the suffix array against a naive suffix sort, and line deduplication against a brute-force reference."""

import random
from os.path import commonprefix

from crossquote.llm.repeated_lines import (
    drop_repeated_lines,
    build_repeated_line_report,
)
from crossquote.llm.suffix_array import build_suffix_array
from crossquote.session import overridden
from tests.llm.builders import (
    make_documents,
    id_order,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen_runs, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: id_order(row[0])
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen_runs and (
                    len(run) >= 3 or len("".join(run).encode()) >= 30
                ):
                    removed_indices.update(range(start, end))
                seen_runs.add(run)
        deduped_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed_indices),
            sorted(removed_indices),
        )
    return to_sorted_tuples([results[row[:2]] for row in rows])


def test_suffix_array_is_sorted_with_exact_lcp_lengths(spark):
    rng = random.Random(1)
    rows = []
    first_row_by_suffix = {}
    for sequence in [
        [0] * 15,
        *[rng.choices([0, 0, 0, 1, 7], k=rng.randint(1, 14)) for _ in range(60)],
    ]:
        start = len(rows)
        for offset, symbol in enumerate(sequence):
            rows.append((start + offset, start, start + len(sequence), symbol))
            first_row_by_suffix.setdefault(tuple(sequence[offset:]), start + offset)
    sorted_suffixes = sorted(first_row_by_suffix)
    expected = [
        (
            rank,
            first_row_by_suffix[suffix],
            len(suffix),
            len(commonprefix([suffix, prev_suffix])),
        )
        for rank, (suffix, prev_suffix) in enumerate(
            zip(sorted_suffixes, [(), *sorted_suffixes])
        )
    ]
    symbols_df = spark.createDataFrame(
        rows, "row long, start long, end long, symbol long"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_sorted_tuples(build_suffix_array(symbols_df)) == to_sorted_tuples(
            expected
        )


def test_removes_only_later_occurrences_of_runs_meeting_min_length(spark):
    rng = random.Random(2)
    common_lines = [
        "",
        "a",
        "b",
        "c",
        "d",
        "é" * 8,
        "sixteen letters.",
        "a line that is long enough alone",
    ]
    texts = [
        "\n".join(rng.choices([*common_lines, prose(n, 9)], k=rng.randint(1, 8)))
        for n in range(250)
    ]
    rows = [
        *zip(rng.sample(range(1000), 260), texts + texts[:10]),
        (1000, "again\n" * 8),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = [
        (
            row.doc_id,
            row.text,
            row.n_lines,
            row.n_removed,
            [line_index for run in row.runs for line_index in range(*run)],
        )
        for row in build_repeated_line_report(docs, keep=docs.columns).collect()
    ]
    assert to_sorted_tuples(actual) == reference_line_dedup(rows)


def test_line_dedup_preserves_columns_and_drops_fully_duplicated_documents(spark):
    passage = prose(1, 60)
    docs = with_clashing_columns(
        make_documents(
            spark,
            [(1, passage), (2, f"own\n{passage}\nlines"), (3, passage), (4, None)],
        )
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df) == [
        (*row, *docs.first()[2:])
        for row in [(1, passage), (2, "own\nlines"), (4, None)]
    ]


def test_empty_input_returns_empty_report(spark):
    assert build_repeated_line_report(make_documents(spark, [])).isEmpty()
