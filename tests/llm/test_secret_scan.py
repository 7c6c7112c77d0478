"""Test the trigram-indexed secret scan against a full scan that runs every rule on every text."""

import hashlib
import random
import re

from crossquote.llm import queries
from crossquote.llm.secret_scan import DEFAULT_RULES, Rule, find_secrets, search_index
from crossquote.llm.trigrams import Query, build_index, find_candidates, regex_to_query
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    to_sorted_tuples,
    with_clashing_columns,
)

# All of these credentials are fake test data.
FRAGMENTS = (
    *(
        "PassWord",
        "passwd",
        "SECRET",
        "token",
        "toKen",
        "api_key",
        "ApiKey",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "é🙂",
    ),
    *(
        "hunter",
        "abc",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "Bearer ",
        "ghp_",
        "eyJmadeupmadeup.",
        "ftp://me:pw@",
    ),
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
)


def reference_secret_scan(text: str | None, rules) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def satisfies(trigrams: set[int], term) -> bool:
    if not isinstance(term, Query):
        return term in trigrams
    return (all if term.needs_all else any)(
        satisfies(trigrams, subterm) for subterm in term.terms
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        "a",
        "b",
        "abc",
        "B",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        "(ab|ca|)",
        "(?i:bca)",
        "(abc|a+)",
        "(?=ab)",
        "é",
    ]
    texts = ["".join(rng.choices("aabbcBé", k=30)) for _ in range(60)]
    for _ in range(500):
        pattern = "".join(
            rng.choice(atoms) + rng.choice(["", "", "", "?", "*", "+", "{2}", "{4,}"])
            for _ in range(4)
        )
        query = regex_to_query(pattern)
        for data in (
            text.encode().lower()
            for text in texts
            if re.search(pattern, text, re.ASCII)
        ):
            assert satisfies(
                {
                    int.from_bytes(data[offset : offset + 3])
                    for offset in range(len(data))
                },
                query,
            ), pattern


def test_index_prunes_candidates_unless_rule_requires_no_trigrams(spark):
    docs = make_documents(
        spark, [(1, "a Token here"), (2, "tok"), (3, "en"), (4, "AKIA")], partitions=1
    )
    candidates_df = find_candidates(
        build_index(docs), [regex_to_query(rule.pattern) for rule in DEFAULT_RULES[:3]]
    )
    assert [row.satisfies for row in candidates_df.collect()] == [
        [1, 0, 1],
        [0, 0, 1],
        [0, 0, 1],
        [0, 1, 1],
    ]


def test_indexed_scan_matches_full_scan_for_all_rules(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(rng.sample(FRAGMENTS, 5), k=25))) for n in range(500)
    ] + make_edge_case_rows()
    expected = [(row[0], reference_secret_scan(row[1], DEFAULT_RULES)) for row in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = find_secrets(docs, keep=docs.columns).collect()
    assert to_sorted_tuples(
        [(row.doc_id, list(map(tuple, row.spans))) for row in actual]
    ) == to_sorted_tuples(expected)
    assert find_secrets(make_documents(spark, [])).isEmpty()


def test_saved_index_supports_new_rules(spark, tmp_path):
    build_index(make_documents(spark, [(1, "pin 1234"), (2, "no")])).write.parquet(
        path := str(tmp_path / "index")
    )
    matches_df = search_index(spark.read.parquet(path), [Rule("pin", r"pin \d+")])
    assert to_sorted_tuples(matches_df) == [(1, [("pin", 0, 8)]), (2, [])]


def test_report_uses_code_point_offsets_and_drops_invalid_matches(spark, tmp_path):
    text = f"🙂 token={'a' * 24} token=token: abcdefg ftp://me:pw@"
    make_documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:2:32,hex:8:32"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},url_password:57:66",
    )
    assert to_sorted_tuples(queries.secret_spans(spark, str(tmp_path))) == [expected]
