"""Export landed rows exactly once for downstream consumers that cannot read landing zones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gemtally.functions.sql import create_empty_df
from gemtally.model import EVENT_KINDS
from gemtally.sources import files
from gemtally.sources.schemas import RAW_SCHEMA
from gemtally.streaming.arrivals import start_zone_stream
from gemtally.streaming.schedule import Schedule

_SCHEMA = f"event_kind STRING, {RAW_SCHEMA}"


def start_export(
    spark: SparkSession, zone_root: str, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Copy all existing and new raw rows of a landing zone, including replayed rows, to ``FOLDER/rows/parcel=NAME``.

    A ``parcel`` partition is committed once a JSON commit marker in ``FOLDER/receipts`` references it. Each batch gets
    exactly one marker, even if it is redelivered.
    """
    for subfolder in ("rows", "receipts"):
        files.make_folder(spark, f"{folder}/{subfolder}")

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_path = f"{folder}/receipts/{batch_id}.json"
        parcel_id = uuid.uuid4().hex
        if not files.exists(spark, marker_path):
            batch_df.write.parquet(f"{folder}/rows/parcel={parcel_id}")
            files.create_json_if_absent(spark, marker_path, {"parcel": parcel_id})

    return start_zone_stream(
        spark, zone_root, EVENT_KINDS, export_batch, schedule, folder, "export"
    )


def read_exported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed raw rows of an export, with their ``event_kind``."""
    if not files.exists(spark, f"{folder}/receipts"):
        return create_empty_df(spark, _SCHEMA)
    markers_df = spark.read.json(
        f"{folder}/receipts", "parcel STRING", multiLine=True, pathGlobFilter="*.json"
    )
    exported_df = spark.read.schema(f"{_SCHEMA}, parcel STRING").parquet(
        f"{folder}/rows"
    )
    return exported_df.join(markers_df, "parcel", "left_semi").drop("parcel")
