"""Build the suffix array and longest common prefix (LCP) array of integer sequences using DataFrames.

The input has one row per ``symbol``. ``row`` is a unique id that increases by one within a
sequence, and each sequence covers the rows from ``start`` (inclusive) to ``end`` (exclusive).
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    floor,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    zip_with,
)

from crossquote.llm.groups import (
    salted_join,
    aggregate_with_salts,
    with_exclusive_prefix_sums,
)
from crossquote.session import materialise, materialise_with_stats


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``row``, ``length``, and the ``ranks`` of its first 1, 2, 4, ... symbols, up to full length.

    Sorting by ``ranks`` sorts the suffixes. Each prefix-doubling step sorts the distinct pairs of a rank
    and the rank one span ahead. Sequences no longer than the span are fully ranked and skip later steps.
    """
    sequence_length = col("end") - col("start")
    suffix_length = col("end") - col("row")
    max_length = symbols.agg(F.max(sequence_length)).first()[0] or 0
    window = Window.partitionBy("start").orderBy("row")
    active = symbols.select(
        "row",
        "start",
        "end",
        col("symbol").alias("rank"),
        array("symbol").alias("ranks"),
    )
    completed = []
    span = 1
    rank_cols = ["rank", "next_rank"]
    while span < max_length:
        paired = materialise_with_stats(
            active.withColumn("next_rank", lead("rank", span, -1).over(window))
        )
        completed.append(paired.filter(sequence_length <= span).drop("next_rank"))
        paired = paired.filter(sequence_length > span)
        pair_ranks = (
            aggregate_with_salts(paired, rank_cols)
            .orderBy(*rank_cols)
            .withColumn("doubled", monotonically_increasing_id())
        )
        ranks = when(
            suffix_length > span, array_append("ranks", col("doubled"))
        ).otherwise(col("ranks"))
        active = salted_join(paired, pair_ranks, rank_cols).withColumns(
            {"rank": col("doubled"), "ranks": ranks}
        )
        active = active.select(*completed[0].columns)
        span = span * 2
    return materialise(
        reduce(DataFrame.unionByName, completed, active).select(
            "row", suffix_length.alias("length"), "ranks"
        )
    )


def _compute_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the ``lcp`` of each suffix pair by repeatedly advancing past the longest span with equal ranks."""
    lcp, max_lcp = col("lcp"), col("most")
    matching_levels = size(
        F.filter(
            zip_with("ranks", "other_ranks", lambda x, y: x == y), lambda equal: equal
        )
    )
    span = floor(F.pow(2, matching_levels - 1))
    columns = ["place", "row", "length", "other_row", "most"]
    pairs = pairs.withColumn("lcp", lit(0))
    completed = []
    while True:
        can_extend = (span > 1) & (lcp + span < max_lcp)
        advanced = pairs.select(
            *columns, least(lcp + span, max_lcp).alias("lcp"), can_extend.alias("open")
        )
        pairs = materialise_with_stats(advanced)
        completed.append(pairs.filter("not open"))
        pairs = pairs.filter("open")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, completed).select(
                "place", "row", "length", "lcp"
            )
        for row_col, ranks_col in (("row", "ranks"), ("other_row", "other_ranks")):
            next_ranks = suffixes.select(
                col("row").alias("ahead"), col("ranks").alias(ranks_col)
            )
            pairs = pairs.withColumn("ahead", col(row_col) + lcp).join(
                next_ranks, "ahead"
            )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each distinct suffix's sorted position (``place``), first starting ``row``, and ``length``.

    ``lcp`` is the length of its longest common prefix with the previous suffix in sorted order.
    Symbols must be non-negative, and ``symbols`` is read twice.
    """
    suffixes = _rank_suffixes(symbols)
    distinct_suffixes = suffixes.groupBy("ranks", "length").agg(
        F.min("row").alias("row")
    )
    sorted_suffixes = materialise(
        with_exclusive_prefix_sums(distinct_suffixes, ["ranks"], {"place": lit(1)})
    )
    previous = sorted_suffixes.select(
        (col("place") + 1).alias("place"),
        *[col(name).alias(f"other_{name}") for name in ("row", "length", "ranks")],
    )
    pairs = sorted_suffixes.join(previous, "place", "left").withColumns(
        {
            "most": least("length", "other_length"),
            "other_ranks": coalesce("other_ranks", array()),
        }
    )
    return _compute_lcp(pairs, suffixes)


def find_repeated_prefixes(suffixes: DataFrame, depth: int) -> DataFrame:
    """For each ``row`` from `build_suffix_array`, return the length of the prefix ``repeated`` from an earlier row.

    Adjacent suffixes with an ``lcp`` of at least d form an LCP interval. They share a prefix whose
    length is the minimum ``lcp`` within the interval, and all but its earliest occurrence are duplicates.
    Intervals are built for each d up to ``depth``, so repeats shorter than ``depth`` are found in full.
    Other repeats are matched only as far as all occurrences of their first ``depth`` symbols agree.
    """
    start_flags = {
        f"interval_{level}": (col("lcp") < level).cast("int")
        for level in range(1, depth + 1)
    }
    interval_ids = array(
        *[col(name) + is_start for name, is_start in start_flags.items()]
    )
    suffix_intervals = F.slice(interval_ids, 1, least("length", lit(depth)).cast("int"))
    numbered = with_exclusive_prefix_sums(suffixes, ["place"], start_flags)
    members = materialise(
        numbered.select(
            "row", "lcp", posexplode(suffix_intervals).alias("level", "interval")
        )
    )
    inner_lcp = when(col("lcp") > col("level"), col("lcp"))
    interval_key = ["level", "interval"]
    intervals = aggregate_with_salts(
        members,
        interval_key,
        F.min("row").alias("first"),
        F.min(inner_lcp).alias("repeated"),
    )
    duplicates = salted_join(
        members, intervals.filter(col("repeated").isNotNull()), interval_key
    ).filter("row > first")
    lengths = duplicates.select("row", "repeated").unionByName(
        suffixes.select("row", lit(0).alias("repeated"))
    )
    return lengths.groupBy("row").agg(F.max("repeated").alias("repeated"))
