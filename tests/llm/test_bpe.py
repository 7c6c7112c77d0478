"""Test the backtracking encoder against a reference BPE merge, and full-text encoding against ``tokenizers``."""

import hashlib
import os
import random
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from crossquote.llm import queries
from crossquote.llm.backtracking import WordEncoder
from crossquote.llm.bpe import (
    decode_ids,
    get_default_tokenizer_path,
    encode_and_decode,
    encode_texts,
)
from crossquote.llm.corpus import read_documents
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    to_sorted_tuples,
    with_clashing_columns,
)


def reference_bpe_merge(word: str, merges: list[tuple], word_end: str) -> list[str]:
    tokens = [*word[:-1], word[-1] + word_end]
    while ranked_merges := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        i = min(ranked_merges)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("word_end", ["", "$"])
def test_backtracking_encoder_matches_reference_bpe(word_end):
    rng = random.Random(5)
    for _ in range(150):
        tokens, merges = (
            list(dict.fromkeys(["a", "b", f"a{word_end}", f"b{word_end}"])),
            [],
        )
        while len(merges) < 15:
            left, right = rng.choices(tokens, k=2)
            if "$" not in left and left + right not in tokens:
                merges.append((left, right))
                tokens.append(left + right)
        encoder = WordEncoder(
            {token: token_id for token_id, token in enumerate(tokens)}, merges, word_end
        )
        for word in ("".join(rng.choices("aab", k=length)) for length in range(1, 30)):
            assert [
                tokens[token_id] for token_id in encoder.encode(word)
            ] == reference_bpe_merge(word, merges, word_end)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(6)
    fragments = [
        *" " * 8,
        *"\n\t\x1c\x85  ́ΣİẞǅxA1²'.",
        "'s",
        "'LL",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(500)]
    rows += [
        (start, " a".join(map(chr, range(start, start + 0x4000, 7))))
        for start in (0, 0x9000, 0xE000, 0x1C000)
    ]
    rows += make_edge_case_rows()
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert to_sorted_tuples(
        decode_ids(encode_texts(docs, path, docs.columns), path, ["doc_id", "ids"])
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(encode_and_decode(docs, path)) == to_sorted_tuples(expected)


def test_null_and_unknown_ids_are_skipped(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [0, None, -5, 10**6, 2])], "doc_id long, ids array<int>"
    )
    assert to_sorted_tuples(decode_ids(df)) == [(1, ""), (2, "! #")]
    assert decode_ids(encode_texts(make_documents(spark, []))).isEmpty()
    assert encode_and_decode(make_documents(spark, [])).isEmpty()


def test_token_round_trip_digests_match_reference_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = []
    for row in read_documents(spark, small_data).collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *[hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs],
            )
        )
    assert to_sorted_tuples(
        queries.token_round_trip(spark, small_data)
    ) == to_sorted_tuples(expected)
