"""Deduplicate runs of consecutive lines across a corpus, keeping the first occurrence.

Each line is mapped to an id. A unique line cannot be part of a repeat, so unique lines split the
corpus into candidate sequences. A suffix array over those sequences identifies the repeated runs.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnull,
    lead,
    lit,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crossquote.llm.corpus import pack_passthrough_columns
from crossquote.llm.groups import salted_join, with_row_id, aggregate_with_salts
from crossquote.llm.suffix_array import find_repeated_prefixes, build_suffix_array
from crossquote.session import materialise

MIN_LINES, MIN_BYTES = 3, 30

_REPORT_COLS = ("text", "n_lines", "n_removed", "runs")


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _document_key() -> Column:
    """Return a join key that identifies a document, even when its id is null."""
    return struct("doc_id", xxhash64("text").alias("hash")).alias("identity")


def _hash_and_number_lines(docs: DataFrame) -> DataFrame:
    """Return each line's byte ``size``, two hashes, and a ``row`` id in corpus order."""

    def fingerprint_line(line: Column) -> Column:
        hashes = xxhash64(line).alias("hash"), xxhash64(lit(1), line).alias(
            "second_hash"
        )
        return struct(*hashes, octet_length(line).alias("size"))

    hashed = docs.select(
        _document_key(), transform(_split_lines(), fingerprint_line).alias("lines")
    ).distinct()
    sorted_docs = hashed.orderBy(asc_nulls_last("identity.doc_id"), "identity.hash")
    exploded = sorted_docs.select(
        "identity", posexplode("lines").alias("line_no", "line")
    )
    return with_row_id(exploded.select("identity", "line_no", "line.*"))


def _find_candidate_sequences(
    lines: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return non-unique lines as sequences of ids. ``needs`` is the minimum length of a run starting at each line."""
    hash_cols = ["hash", "second_hash"]
    row = col("row")
    ids = aggregate_with_salts(
        lines, hash_cols, F.min(row).alias("symbol"), count("*").alias("count")
    ).filter("count > 1")
    repeated = salted_join(
        lines.withColumn("top", row - col("line_no")), ids, hash_cols
    )
    gaps_before = row - row_number().over(Window.partitionBy("top").orderBy(row))

    window = Window.partitionBy("top", "gaps_before").orderBy(row)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes = accumulate(
        lead(col("size").cast("long"), offset, 0).over(window)
        for offset in range(min_lines - 1)
    )
    min_run_length = sum([(size < min_bytes).cast("int") for size in sizes], lit(1))
    return repeated.withColumn("gaps_before", gaps_before).select(
        "row",
        "top",
        "symbol",
        F.min(row).over(full_window).alias("start"),
        (F.max(row).over(full_window) + 1).alias("end"),
        min_run_length.alias("needs"),
    )


def _find_duplicate_runs(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return the sorted ``runs`` to delete per affected ``identity``, merging overlapping and adjacent runs."""
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    lines = _hash_and_number_lines(docs)
    sequences = materialise(_find_candidate_sequences(lines, min_lines, min_bytes))
    # The suffix array holds only the first occurrence of each suffix, so unmatched rows are full duplicates.
    repeat_length = coalesce("repeated", col("end") - col("row"))
    duplicates = (
        sequences.join(
            find_repeated_prefixes(build_suffix_array(sequences), min_lines),
            "row",
            "left",
        )
        .filter(repeat_length >= col("needs"))
        .withColumn("start", col("row") - col("top"))
        .select("top", "start", (col("start") + repeat_length).alias("end"))
    )

    doc_window = Window.partitionBy("top").orderBy("start")
    is_new_run = col("start") > F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        duplicates.withColumn("apart", is_new_run)
        .withColumn("run", count_if("apart").over(doc_window))
        .groupBy("top", "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .groupBy("top")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    )
    doc_starts = lines.filter("line_no = 0").select(col("row").alias("top"), "identity")
    return materialise(runs.join(doc_starts, "top").drop("top"))


def _remove_duplicate_runs(
    docs: DataFrame, passthrough: Column, min_lines: int, min_bytes: int
) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend("runs.end", 0)
        ends = array_append("runs.start", F.size(lines))
        remaining = flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )
        return array_join(remaining, "\n")

    # Wrap the lines in a single-element array so the text is split once rather than once per run.
    deduplicated_text = transform(array(_split_lines()), join_remaining_lines)[0]
    runs = coalesce("runs", array())
    removed_count = aggregate(
        runs, lit(0), lambda acc, run: acc + (run["end"] - run["start"])
    )
    return (
        docs.select(passthrough, "text", _document_key())
        .join(_find_duplicate_runs(docs, min_lines, min_bytes), "identity", "left")
        .select(
            "carried",
            when(isnull("runs"), col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.size(_split_lines()).cast("long").alias("n_lines"),
            removed_count.cast("long").alias("n_removed"),
            runs.alias("runs"),
        )
    )


def build_repeated_line_report(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_bytes: int = MIN_BYTES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's deduplicated ``text``, original ``n_lines``, ``n_removed``, and deleted ``runs``.

    A line is removed if it belongs to a run of at least ``min_lines`` lines, or ``min_bytes`` bytes
    excluding line feeds, that also starts earlier in the same text or in a document with a smaller id
    (nulls last). This preserves the first occurrence of every line, as well as short lines that repeat
    by chance. Runs are zero-based, end-exclusive line ranges.

    Lines are split on line feeds and compared by a 128-bit hash. A null text stays null and counts as
    one empty line. Rows with the same id and text are treated as one document, and each is returned;
    different texts with the same id are ordered by hash. Texts and runs have no length limit.
    Empty input returns no rows. Output columns replace ``keep`` columns of the same name.
    """
    return _remove_duplicate_runs(
        docs, pack_passthrough_columns(keep, _REPORT_COLS), min_lines, min_bytes
    ).select("carried.*", *_REPORT_COLS)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Deduplicate texts as in `build_repeated_line_report`, dropping rows with no remaining lines."""
    passthrough = (
        pack_passthrough_columns(docs.columns)
        .withField("text", lit(""))
        .alias("carried")
    )
    deduped = _remove_duplicate_runs(docs, passthrough, min_lines, min_bytes).filter(
        col("n_removed") < col("n_lines")
    )
    return deduped.select(
        col("carried").withField("text", col("text")).alias("carried")
    ).select("carried.*")
