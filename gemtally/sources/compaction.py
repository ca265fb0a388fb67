"""Compact small files in a landing zone: raw tables, dead letters and handled offset ranges.

Compacted rows are written to new folders, and an atomic commit then switches readers from the source batches to those
folders. Until that commit, or if the job is interrupted, readers use the batches. Ingest and replays can run
concurrently. The source batches are retained for active readers and for streams that have not consumed them yet.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from gemtally.concurrency import run_concurrently
from gemtally.functions.sql import aliased_exprs, total, union_all
from gemtally.model import LINEAGE_FIELDS
from gemtally.operators.deliveries import parse_json_columns
from gemtally.operators.offsets import merge_ranges
from gemtally.sources.landing import (
    DEAD_LETTERS,
    HANDLED,
    RAW_TABLES,
    STORED_SCHEMAS,
    LandingZone,
    ZoneState,
)

TARGET_BYTES = 128 * 2**20

_COMPACTED_PREFIX = "compacted-"


class _CompactionResult(NamedTuple):
    files_before: int
    files_after: int
    folders: list[str] | None = None


def compact(zone: LandingZone, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact each table with two files that together fit in ``target_bytes``, and return raw table statistics."""
    if not zone.exists:
        raise ValueError(f"Nothing has been ingested into {zone.root}.")
    table_names = [*RAW_TABLES, HANDLED]
    batch_count = zone.state.batch_count

    def compact_table(name: str) -> _CompactionResult:
        return _merge_batches(zone, name, *zone.current_folders(name), target_bytes)

    results = dict(
        zip(table_names, run_concurrently(zone.spark, compact_table, table_names))
    )
    compacted = {
        name: {"batches": batch_count, "folders": result.folders}
        for name, result in results.items()
        if result.folders
    }
    report_df = union_all(
        _build_report(zone, name, results[name]) for name in RAW_TABLES
    )
    if compacted:
        zone.commit(lambda state: replace(state, compacted=state.compacted | compacted))
    zone.retrying(lambda: _compact_dead_letters(zone, target_bytes))
    return report_df


def _compact_dead_letters(zone: LandingZone, target_bytes: int) -> None:
    """Compact dead letters in a separate commit, since a concurrent replay may remove the same folders from the state."""
    current_folders = zone.state.letter_folders
    compacted_folders = [
        folder for folder in current_folders if folder.startswith(_COMPACTED_PREFIX)
    ]
    pending_folders = [
        folder for folder in current_folders if not folder.startswith(_COMPACTED_PREFIX)
    ]

    def update_state(state: ZoneState) -> ZoneState:
        return state.with_letters(
            new_folders[-1:], set(current_folders) - set(new_folders)
        )

    if new_folders := _merge_batches(
        zone, DEAD_LETTERS, compacted_folders, pending_folders, target_bytes
    ).folders:
        zone.commit(update_state)


def _merge_batches(
    zone: LandingZone,
    table_name: str,
    compacted_folders: list[str],
    pending_folders: list[str],
    target_bytes: int,
) -> _CompactionResult:
    """Merge the batches since the last compaction, including its output if that is under four times the target size."""
    if (
        compacted_folders
        and _read_file_sizes(zone, compacted_folders[-1:])
        .selectExpr(total("length"))
        .first()[0]
        < 4 * target_bytes
    ):
        compacted_folders, pending_folders = compacted_folders[:-1], [
            compacted_folders[-1],
            *pending_folders,
        ]
    compacted_count = _read_file_sizes(zone, compacted_folders).count()
    sizes_df = _read_file_sizes(zone, pending_folders)
    pending_count, total_bytes = sizes_df.selectExpr(
        "count(*)", total("length")
    ).first()
    if (
        pending_count < 2
        or sum(row.length for row in sizes_df.orderBy("length").take(2)) > target_bytes
    ):
        return _CompactionResult(
            compacted_count + pending_count, compacted_count + pending_count
        )
    output_folder = f"{_COMPACTED_PREFIX}{zone.state.batch_count:010}-{uuid.uuid4().hex}/table_name={table_name}"
    num_partitions = min(math.ceil(total_bytes / target_bytes), pending_count - 1)
    df = zone.scan(pending_folders, STORED_SCHEMAS[table_name])
    df = merge_ranges(df) if table_name == HANDLED else df
    df.repartition(num_partitions).write.parquet(f"{zone.folder}/{output_folder}")
    return _CompactionResult(
        compacted_count + pending_count,
        compacted_count + _read_file_sizes(zone, [output_folder]).count(),
        [*compacted_folders, output_folder],
    )


def _read_file_sizes(zone: LandingZone, folders: list[str]) -> DataFrame:
    return zone.spark.read.load(
        [f"{zone.folder}/{folder}" for folder in folders], "binaryFile"
    ).select("length")


def _build_report(
    zone: LandingZone, table_name: str, result: _CompactionResult
) -> DataFrame:
    raw_df = zone.scan(result.folders) if result.folders else zone.read_raw(table_name)
    parsed_df = parse_json_columns(
        raw_df, {"record_metadata": LINEAGE_FIELDS}, ["record_content"]
    )
    metrics = aliased_exprs(
        table_name=f"'{table_name}'",
        row_count="count(*)",
        messages="count(DISTINCT kafka_partition, kafka_offset)",
        content_bytes=total("octet_length(record_content)"),
        files_before=f"{result.files_before}L",
        files_after=f"{result.files_after}L",
    )
    return parsed_df.agg(*metrics)
