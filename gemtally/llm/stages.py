"""Pipeline stages that transform a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing ``documents``,
``labels`` and ``benchmark``. All but the last preserve the input columns, including extra columns of any name. Null,
empty and very long texts pass through unless a stage's own criteria reject them. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from gemtally.llm import decontamination, jaccard, jobs, secret_scan, toxicity
from gemtally.llm.frames import materialize
from gemtally.sources.files import OwnedFolders
from gemtally.sources.scratch import get_checkpoint_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier chain labels as toxic. Duplicate rows are kept or dropped together."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_chain(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove benchmark passages from each row's text, and drop rows that contain nothing else."""
    return decontamination.remove_contamination(
        docs, jobs.read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the text with a redaction marker, keeping all rows. ``source``, if present, is the path."""
    return secret_scan.redact_secrets(docs, jobs.secret_model(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk, with its token ids, a position in a 4,096-token sequence."""
    return jobs.pack_documents(docs)


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materializing each result as Parquet in the checkpoint folder.

    A stage's output is deleted once the next one is written, so no copy containing secrets is left behind.
    """
    docs = jobs.read_table(spark, data_dir, "documents")
    checkpoint_dir = get_checkpoint_folder(spark)
    folders = OwnedFolders(spark)
    current_folder = None
    for stage in stages:
        previous_folder = current_folder
        current_folder = folders.make(checkpoint_dir)
        docs = materialize(
            stage(spark, docs, data_dir), f"{checkpoint_dir}/{current_folder}"
        )
        if previous_folder:
            folders.remove(previous_folder)
    return docs
