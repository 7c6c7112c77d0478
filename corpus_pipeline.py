"""Convert raw documents to token ids in training order: filter, deduplicate, mix sources, and tokenize.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. All stages
except the last preserve their input columns, including arbitrary extra columns and their null values.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from crossquote.llm.bpe import encode_texts
from crossquote.llm.corpus import read_documents, read_labels
from crossquote.llm.mixing import (
    mix_sources,
    assign_tiered_schedules,
    with_training_step,
)
from crossquote.llm.near_duplicates import drop_near_duplicates
from crossquote.llm.quality import drop_low_quality, fit_quality_model
from crossquote.llm.repeated_lines import drop_repeated_lines
from crossquote.session import build_session, new_scratch_folder
from crossquote.sources.filesystem import HadoopPath


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labels in ``sf_dir``.

    Scores depend only on the text, so duplicate rows are kept or dropped together. A score equal to the
    threshold passes. Null and empty texts carry no signal and are kept. Without labels, all rows are kept.
    """
    return drop_low_quality(docs, fit_quality_model(docs, read_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of consecutive lines and drop documents that contain only duplicate spans.

    The occurrence with the lowest id is kept, with null ids last and ties broken by a hash of the text.
    Rows with the same id and text count as one document and get the same edits. Null and empty texts are
    unchanged. ``n_chars`` is recomputed, and is null for a null text.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates.

    The document with the lowest id is kept, with null ids last and ties broken by a digest of the text.
    Duplicate rows are reduced to one, and null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights cycling through 1, 2 and 3, and sort them by training time.

    A null source counts as its own source, and duplicate rows count as separate documents. Ties are broken
    by a hash of id and text. Null, empty and blank texts contain no words and are dropped.
    """
    return mix_sources(docs, assign_tiered_schedules(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, training ``step``, token ``ids`` and ``n_tokens``.

    Every row, including duplicates, gets a unique step. Null and empty texts produce no tokens.
    """
    encoded = encode_texts(with_training_step(docs), keep=["doc_id", "step"])
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_for_training),
    ("bpe", encode),
]


def run(
    spark: SparkSession, sf_dir: str, folder: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages in order, writing each to ``<folder>/<stage>`` (by default in the shared scratch folder).

    Each stage writes to a staging directory that is renamed on completion. Set ``resume`` to skip the
    completed stages of an interrupted run on the same documents; otherwise existing output is an error.
    """
    docs = read_documents(spark, sf_dir)
    folder = folder or new_scratch_folder(spark)
    output_path = HadoopPath(spark, folder)
    for name, stage in STAGES:
        if not output_path.is_folder(name):
            staging_dir = f"_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{staging_dir}")
            if not output_path.rename_child(staging_dir, name):
                raise FileExistsError(f"Another run is writing to {folder}.")
        elif not resume:
            raise FileExistsError(
                f"{folder}/{name} exists. Resume that run, or name a new folder."
            )
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("out", help="folder for the result of every stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an interrupted run finished",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus-pipeline"),
        arguments.data,
        arguments.out,
        arguments.resume,
    )
