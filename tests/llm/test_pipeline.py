"""Test the pipeline end to end on a corpus with injected defects, and each stage on edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from crossquote.llm.bpe import get_default_tokenizer_path
from crossquote.llm.corpus import read_documents
from tests.llm.builders import (
    CLASHING_NAMES,
    make_documents,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)


def write_corpus(spark, corpus_dir, rows, labels):
    docs = make_documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    with_clashing_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    passage = prose(500, 60)
    clean_texts = {n: prose(100 + n, 80) for n in range(30)}
    # Synthetic text, deliberately corrupted for the test.
    low_quality_texts = {
        n: prose(n, 80).upper().replace(" ", "### ") for n in range(30, 40)
    }
    duplicate_texts = {40: clean_texts[0], 41: f"{clean_texts[1]} more"}
    duplicate_texts |= {
        42: f"{passage}\n{prose(42, 50)}",
        43: f"{prose(43, 50)}\n{passage}",
    }
    rows = [
        (n, text, "en", "small")
        for n, text in (clean_texts | low_quality_texts | duplicate_texts).items()
    ]
    write_corpus(
        spark,
        tmp_path,
        rows + make_edge_case_rows(),
        [(n, int(n in clean_texts)) for n in range(0, 40, 2)],
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.step for row in result) == list(range(len(result)))
    actual = [row for row in result if row.doc_id in range(100)]
    expected = clean_texts | {42: duplicate_texts[42], 43: prose(43, 50)}
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    assert Counter(row.doc_id for row in actual) == dict.fromkeys(expected, 3)
    assert all(row.ids == tokenizer.encode(expected[row.doc_id]).ids for row in actual)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    write_corpus(spark, corpus_dir, make_edge_case_rows(), [(None, 0), (9001, None)])
    return str(corpus_dir)


def collect_stage_rows(spark, stage_name: str, corpus_dir: str) -> list:
    """Run a stage, assert that it preserves the input columns, and return its output rows."""
    docs = read_documents(spark, corpus_dir)
    result_df = dict(corpus_pipeline.STAGES)[stage_name](spark, docs, corpus_dir)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert all(row[column] == column for row in rows for column in CLASHING_NAMES)
    return rows


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("quality", []), ("line_dedup", [None]), ("near_dedup", [9001, 9002, 9005, None])],
)
def test_filter_stage_drops_only_expected_edge_case_rows(
    spark, odd_corpus, name, dropped
):
    input_counts = Counter(make_edge_case_rows())
    output_counts = Counter(
        row[:4] for row in collect_stage_rows(spark, name, odd_corpus)
    )
    assert output_counts <= input_counts
    assert [row[0] for row in (input_counts - output_counts).elements()] == dropped


def test_mixing_upsamples_small_sources_and_drops_texts_without_words(
    spark, odd_corpus
):
    output_counts = Counter(
        row[:4]
        for row in collect_stage_rows(spark, "mixing", odd_corpus)
        if row.source != "books"
    )
    assert output_counts == Counter(
        3
        * [
            row
            for row in make_edge_case_rows()
            if row[3] != "books" and (row[1] or "").split()
        ]
    )


def test_encode_assigns_unique_step_to_every_edge_case_row(spark, odd_corpus):
    encoded = corpus_pipeline.encode(
        spark, read_documents(spark, odd_corpus), odd_corpus
    ).collect()
    assert sorted(row.step for row in encoded) == list(
        range(len(make_edge_case_rows()))
    )
    assert sorted(row.doc_id for row in encoded if not row.n_tokens) == [
        9000,
        9001,
        9002,
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tmp_path, monkeypatch
):
    def passthrough_stage(spark, docs, sf_dir):
        return docs

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("interrupted").cast("string"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", passthrough_stage)],
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, odd_corpus, str(tmp_path), resume=True)
    assert to_sorted_tuples(resumed_df) == to_sorted_tuples(
        read_documents(spark, odd_corpus)
    )
