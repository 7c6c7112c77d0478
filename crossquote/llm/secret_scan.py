"""Find passwords, keys and tokens in texts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crossquote.llm.batches import compute_columns_in_slices
from crossquote.llm.trigrams import build_index, find_candidates, regex_to_query

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose ``group`` is shorter than ``min_length`` are ignored. Case folding and character
    classes such as ``\\w`` are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Extends the base rules with credentials that have a documented format.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]*+-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("bearer", r"Bearer [\w.~+/=-]{20,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Rule("prefixed_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{16,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def search_index(index: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return each indexed document's passthrough columns and matching ``spans`` (``kind``, ``start``, ``end``).

    Each rule runs only on texts that satisfy its trigram query, or on all texts if the query is
    unrestricted. A span covers the full match as zero-based, end-exclusive code point offsets. Spans
    are ordered by start and then by rule, and spans from different rules may overlap.
    """
    compiled_rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]

    def find_spans(
        text: str, candidate_flags: list[bool]
    ) -> list[tuple[str, int, int]]:
        spans = [
            (rule.kind, *match.span())
            for (rule, pattern), is_candidate in zip(compiled_rules, candidate_flags)
            if is_candidate
            for match in pattern.finditer(text)
            if len(match[rule.group] or "") >= rule.min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    def scan_batch(texts: pa.Array, flags: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                list(map(find_spans, texts.to_pylist(), flags.to_pylist())),
                pa.list_(_SPAN_TYPE),
            )
        ]

    scanned = compute_columns_in_slices(
        find_candidates(index, [regex_to_query(rule.pattern) for rule in rules]),
        [col("text"), col("satisfies")],
        scan_batch,
        "spans array<struct<kind string, start int, end int>>",
        keep=["carried"],
    )
    return scanned.select(
        col("carried").withField("spans", col("spans")).alias("result")
    ).select("result.*")


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Index ``docs`` for the given rules and run `search_index` in a single pass.

    All rows are returned, including duplicates. Clean, empty and null texts have no spans, and long
    texts are scanned in full. Empty input returns no rows. A ``keep`` column named ``spans`` is replaced.
    """
    required_trigrams = set().union(
        *[regex_to_query(rule.pattern).trigrams() for rule in rules]
    )
    return search_index(build_index(docs, keep, required_trigrams), rules)
