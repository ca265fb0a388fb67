"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gemtally.session import is_local
from gemtally.sources import files

# Spark splits a file across tasks only at row group boundaries.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**20,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    current_folder = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="gemtally-")
    if current_folder is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the checkpoint folder."""
    return (
        output_folder.rstrip("/")
        if output_folder
        else f"{get_checkpoint_folder(spark)}/gemtally-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, to reuse the result or truncate a long lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table in the checkpoint folder, deleted when the block exits.

    A checkpoint is read in full, with parallelism limited to its non-empty partitions. This table supports column
    pruning and row group skipping, and is read in parallel even if a filter left all rows in one partition.
    """
    spark = rows.sparkSession
    parent = get_checkpoint_folder(spark)
    owned_folders = files.OwnedFolders(spark)
    name = owned_folders.make(parent)
    try:
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{parent}/{name}", "append"
        )
        yield spark.read.schema(rows.schema).parquet(f"{parent}/{name}")
    finally:
        owned_folders.remove(name)
