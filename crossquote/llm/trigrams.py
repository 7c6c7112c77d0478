"""Build a trigram index over texts and translate regular expressions into Boolean trigram queries.

A trigram is three consecutive bytes, with ASCII letters lowercased, packed into an integer. A text can
match a regex only if its trigrams satisfy the query, so the index prunes most texts without scanning them.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from crossquote.llm.arrays import build_list_array, parent_indices, unpack_binary_array
from crossquote.llm.batches import map_in_slices
from crossquote.llm.corpus import pack_passthrough_columns, sanitised_text

# Subexpressions matching more strings than this are not enumerated, which only makes the query less selective.
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class Query:
    """The AND of ``terms`` if ``needs_all`` is set, otherwise their OR. A term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["int | Query", ...]

    @property
    def is_unrestricted(self) -> bool:
        return self.needs_all and not self.terms

    def trigrams(self) -> set[int]:
        return set().union(
            *[
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            ]
        )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        tuple(dict.fromkeys(query for query in queries if not query.is_unrestricted)),
    )


def _any_of(queries: Sequence[Query]) -> Query:
    return (
        _all_of([])
        if any(query.is_unrestricted for query in queries)
        else Query(False, tuple(queries))
    )


def _as_query(analysis: set[bytes] | Query) -> Query:
    if isinstance(analysis, Query):
        return analysis
    minimal_strings = [
        text
        for text in sorted(analysis)
        if not any(other in text for other in analysis - {text})
    ]
    trigrams = [
        tuple(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in minimal_strings
    ]
    return _any_of([Query(True, text_trigrams) for text_trigrams in trigrams])


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact strings that consecutive regex nodes match, or a trigram query if there are too many."""
    exact_strings, required = {b""}, []
    for analysis in (_analyse_node(*node) for node in nodes):
        if isinstance(analysis, Query):
            required += [_as_query(exact_strings), analysis]
            exact_strings = {b""}
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyse_node(opcode, value) -> set[bytes] | Query:
    match opcode:
        case syntax.LITERAL:
            return {chr(value).encode(errors="replace").lower()}
        case syntax.RANGE if value[1] - value[0] < _MAX_EXACT_STRINGS:
            return _analyse_node(
                syntax.IN,
                [(syntax.LITERAL, code) for code in range(value[0], value[1] + 1)],
            )
        case syntax.IN:
            return _analyse_node(syntax.BRANCH, (None, [[member] for member in value]))
        case syntax.BRANCH:
            branches = [_analyse_sequence(branch) for branch in value[1]]
            if any(isinstance(branch, Query) for branch in branches):
                return _any_of([_as_query(branch) for branch in branches])
            return set().union(*branches)
        case syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return _analyse_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_node(syntax.BRANCH, (None, [[], body]))
            return _as_query(_analyse_sequence([*body] * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
    return _all_of([])


def regex_to_query(pattern: str) -> Query:
    """Return a trigram query satisfied by every text containing a match for ``pattern`` under ``re.ASCII``."""
    return _as_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def build_index(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    trigrams: Collection[int] | None = None,
) -> DataFrame:
    """Build a trigram index with one row of ``documents`` and ``postings`` per segment of about 0.5 MB.

    Postings map each trigram to the positions of the documents that contain it. Each segment stores
    its own texts, so building and searching need no shuffle and common trigrams cause no skew. Persist
    the index for repeated searches; for a single search, index only the ``trigrams`` it needs.
    """
    df = docs.select(sanitised_text().alias("text"), pack_passthrough_columns(keep))
    schema = StructType.fromDDL("postings map<int, array<int>>").add(
        "documents", ArrayType(df.schema)
    )

    def index_segments(segments: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(2**24, trigrams is None)
        is_indexed[list(trigrams or ())] = True
        for segment in segments:
            data, offsets = unpack_binary_array(pc.ascii_lower(segment["text"]))
            data = data.astype(np.int32)
            doc_idx = parent_indices(np.diff(offsets))
            codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            hits = np.flatnonzero(is_indexed[codes] & (doc_idx[:-2] == doc_idx[2:]))
            codes, positions = np.divmod(
                np.unique(codes[hits].astype(np.int64) * len(segment) + doc_idx[hits]),
                len(segment),
            )
            keys, starts = np.unique(codes.astype(np.int32), return_index=True)
            postings = build_list_array(
                positions.astype(np.int32), np.append(starts, len(positions))
            )
            yield pa.record_batch(
                {
                    "postings": pa.MapArray.from_arrays([0, len(keys)], keys, postings),
                    "documents": pa.ListArray.from_arrays(
                        [0, len(segment)], segment.to_struct_array()
                    ),
                }
            )

    return map_in_slices(df, index_segments, schema)


def _matching_positions(term: int | Query) -> Column:
    """Return the positions of the documents in a segment that satisfy ``term``."""
    if not isinstance(term, Query):
        return coalesce(col("postings")[term], array())
    if term.is_unrestricted:
        return sequence(lit(0), size("documents") - 1)
    first, *rest = map(_matching_positions, term.terms)
    combine = array_intersect if term.needs_all else array_union
    return (
        aggregate(array(*rest), first, lambda acc, positions: combine(acc, positions))
        if rest
        else first
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each indexed document's ``text``, ``carried`` columns, and a ``satisfies`` flag for each query."""
    matches = index.select(
        "documents", array(*map(_matching_positions, queries)).alias("found")
    )
    return matches.select(
        "found", posexplode("documents").alias("place", "document")
    ).select(
        "document.*",
        transform(
            "found", lambda positions: array_contains(positions, col("place"))
        ).alias("satisfies"),
    )
