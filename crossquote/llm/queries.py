"""Report queries that each apply one operator to all documents in a data directory and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from crossquote.llm.bpe import encode_and_decode
from crossquote.llm.corpus import (
    assign_fold,
    read_documents,
    read_labels,
    collapse_whitespace,
)
from crossquote.llm.exact_duplicates import find_exact_duplicate_groups
from crossquote.llm.languages import fit_language_model, identify_languages
from crossquote.llm.mixing import plan_curriculum, assign_tiered_schedules
from crossquote.llm.near_duplicates import find_near_duplicate_clusters
from crossquote.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from crossquote.llm.repeated_lines import build_repeated_line_report
from crossquote.llm.secret_scan import BASE_RULES, find_secrets
from crossquote.llm.sharding import assign_shards

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW same AS (PARTITION BY text)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and whether it is ``predicted`` good. A fifth of the labels are ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5).eqNullSafe(0)
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= MIN_SCORE).cast("int")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document, ordered by first use, with round-robin source weights of 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    return (
        plan_curriculum(docs, assign_tiered_schedules(docs))
        .withColumns(
            {
                "taken": col("size") * size("positions"),
                "first_position": array_min("positions"),
            }
        )
        .drop("positions")
        .orderBy(asc_nulls_last("first_position"), "doc_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_clusters(read_documents(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot. Sharding is by byte size rather than key, so ``grown_shard`` is unknown (null)."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return (
        assign_shards(docs, shards, keep=["doc_id", "text_crc32"])
        .withColumns({"law": lit("bytes"), "grown_shard": lit(None).cast("int")})
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and language count. A third of the documents are ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(3).eqNullSafe(1)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("shares").alias("n_languages"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after collapsing each run of whitespace to a single space."""
    normalised = read_documents(spark, data_dir).select(
        "doc_id", collapse_whitespace().alias("text")
    )
    hashed = normalised.withColumn("text_sha256", sha2("text", 256))
    groups = find_exact_duplicate_groups(hashed, keep=["doc_id", "text_sha256"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and return each document's remaining text and removed runs."""
    return build_repeated_line_report(read_documents(spark, data_dir))
