"""Test that chunk recipes round-trip and that duplicate groups match a full-text comparison."""

import duckdb
import pytest

from crossquote.llm import queries
from crossquote.llm.corpus import read_documents
from crossquote.llm.exact_duplicates import (
    build_chunk_recipes,
    build_chunk_store,
    find_exact_duplicate_groups,
)
from tests.llm.builders import (
    expected_dedup_rows,
    make_documents,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)


def test_recipes_reconstruct_text_and_reuse_chunks_after_insertion(spark):
    docs = make_documents(
        spark,
        [
            (1, prose(9, 5000)),
            (2, f"inserted {prose(9, 5000)}"),
            *make_edge_case_rows(),
        ],
    )
    chunks_by_id = dict(build_chunk_store(docs).collect())
    recipe_rows = build_chunk_recipes(docs, keep=["text"]).collect()
    assert all(
        b"".join(map(chunks_by_id.get, row.recipe)).decode() == (row.text or "")
        for row in recipe_rows
    )
    assert (
        len(recipe_rows[0].recipe) > 10
        and recipe_rows[0].recipe[2:] == recipe_rows[1].recipe[2:]
    )


@pytest.mark.parametrize("id_bytes", [12, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, id_bytes):
    rows = (
        [(n, prose(n % 400, 3)) for n in range(600)]
        + [(n, prose(1, 900)) for n in range(600, 900)]
        + make_edge_case_rows()
    )
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = find_exact_duplicate_groups(docs, id_bytes, keep=docs.columns).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert to_sorted_tuples(actual) == expected_dedup_rows(
        rows, [row[1] or "" for row in rows]
    )


def test_exact_duplicates_query_matches_reference_sql(spark, small_data, tmp_path):
    whitespace_rows = [
        (-n, text)
        for n, text in enumerate(
            ["a b", "a\tb", "a \r\n b", " a b", "a b ", "a b", " "], 1
        )
    ]
    docs = make_documents(spark, [*make_edge_case_rows(), *whitespace_rows]).union(
        read_documents(spark, small_data).drop("n_chars")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert to_sorted_tuples(
        queries.exact_duplicates(spark, str(tmp_path))
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(make_documents(spark, [])).isEmpty()
