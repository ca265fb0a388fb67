"""Measure how far each stored table lags behind the raw tables, based on the offsets its refreshes have processed.

``messages`` is the output of ``get_raw_positions``, including ``kafka_ingested_at``. It is scanned once, and messages
already processed by every table are filtered out before aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, is_in, create_local_df, total
from gemtally.functions.times import from_epoch_ms, from_instant, millis_between
from gemtally.model import EVENT_KINDS, EventKind
from gemtally.operators.joins import broadcast_if_small
from gemtally.operators.offsets import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    filter_outside_ranges,
    left_join_ranges,
)
from gemtally.plans.catalog import PUBLISHED_TABLES
from gemtally.plans.coverage import read_covered_ranges
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Warehouse

_MESSAGE_COLUMNS = (*POSITION_COLUMNS, "kafka_ingested_at")


class Backlog(NamedTuple):
    """The ``refreshed_at`` times per ``table_name``, and one pending row per table and unprocessed message."""

    refreshes: DataFrame
    pending: DataFrame


def get_backlog_from_log(refresh_log: DataFrame, messages: DataFrame) -> Backlog:
    """Build the backlog from a refresh log, where a successful refresh covers its partitions through ``last_offset``."""
    processed_offsets = checkpointed(
        refresh_log.filter("succeeded")
        .groupBy("table_name", *PARTITION_COLUMNS)
        .agg(
            *aliased_exprs(
                last_offset="max(last_offset)",
                refreshed_at=from_instant("max(refreshed_at)"),
            )
        )
    )
    high_watermarks = broadcast_if_small(
        processed_offsets.groupBy(*PARTITION_COLUMNS)
        .pivot("table_name", list(PUBLISHED_TABLES))
        .max("last_offset")
    )

    def pending_table_expr(table_name: str) -> str:
        is_source_topic = is_in(
            "topic", (kind.topic for kind in PUBLISHED_TABLES[table_name].events.kinds)
        )
        return f"IF({is_source_topic} AND (kafka_offset <= {table_name}) IS NOT TRUE, '{table_name}', NULL)"

    pending_tables = f"array_compact(array({', '.join(map(pending_table_expr, PUBLISHED_TABLES))})) AS awaited_by"
    tagged_messages = messages.join(
        high_watermarks, list(PARTITION_COLUMNS), "left"
    ).selectExpr(*_MESSAGE_COLUMNS, pending_tables)
    return _build_backlog(
        processed_offsets, tagged_messages.filter("size(awaited_by) > 0").distinct()
    )


def get_backlog_from_warehouse(warehouse: Warehouse, messages: DataFrame) -> Backlog:
    """Build the backlog from the exact offset ranges recorded by a warehouse's refresh jobs."""

    def format_downstream_tables(kind: EventKind) -> str:
        return ", ".join(
            f"'{name}'"
            for name, table in PUBLISHED_TABLES.items()
            if kind in table.events.kinds
        )

    downstream_tables = (
        "CASE topic "
        + " ".join(
            f"WHEN '{kind.topic}' THEN array({format_downstream_tables(kind)})"
            for kind in EVENT_KINDS
        )
        + " END"
    )
    ranges = read_covered_ranges(warehouse, PUBLISHED_TABLES)
    candidates = filter_outside_ranges(
        messages,
        ranges.filter(f"size(array_except({downstream_tables}, covered_by)) = 0"),
    ).distinct()
    tagged_messages = (
        left_join_ranges(candidates, ranges, "covered_by")
        .groupBy(*_MESSAGE_COLUMNS)
        .agg(
            *aliased_exprs(
                awaited_by=f"array_except({downstream_tables}, flatten(collect_list(covered_by)))"
            )
        )
    )
    refresh_times = [
        (name, coverage.refreshed_ms)
        for name, coverage in warehouse.progress.coverage.items()
    ]
    refreshes = create_local_df(
        warehouse.spark, refresh_times, "table_name STRING, ms BIGINT"
    )
    return _build_backlog(
        refreshes.selectExpr("table_name", f"{from_epoch_ms('ms')} AS refreshed_at"),
        tagged_messages,
    )


def compute_freshness(
    backlog: Backlog, as_of: datetime, target_minutes: Mapping[str, int]
) -> DataFrame:
    """Compute each published table's pending message count, age of the oldest pending message and freshness status."""
    targets = [(name, target_minutes[name]) for name in PUBLISHED_TABLES]
    combined = create_local_df(
        backlog.pending.sparkSession, targets, "table_name STRING, target INT"
    )
    pending = backlog.pending.selectExpr(
        "table_name", "kafka_ingested_at AS sent_at", "1 AS pending"
    )
    for df in (backlog.refreshes, pending):
        combined = combined.unionByName(df, allowMissingColumns=True)

    oldest_age_ms = millis_between(
        "min(sent_at)", f"TIMESTAMP_NTZ '{as_of.isoformat(' ')}'"
    )
    report = combined.groupBy("table_name").agg(
        *aliased_exprs(
            last_refreshed_at="max(refreshed_at)",
            pending_messages=total("pending"),
            oldest_pending_at="min(sent_at)",
            lag_ms=f"IF(count(pending) = 0 OR {oldest_age_ms} < 0, 0, {oldest_age_ms})",
            target_lag_minutes="max(target)",
        )
    )
    status = """
        CASE
          WHEN last_refreshed_at IS NULL THEN 'never_refreshed'
          WHEN lag_ms <= 60000L * target_lag_minutes THEN 'fresh'
          ELSE 'stale'
        END AS status"""
    return report.filter("target_lag_minutes IS NOT NULL").selectExpr("*", status)


def _build_backlog(refreshes: DataFrame, tagged_messages: DataFrame) -> Backlog:
    pending = tagged_messages.selectExpr(
        "explode(awaited_by) AS table_name", *_MESSAGE_COLUMNS
    )
    return Backlog(refreshes.select("table_name", "refreshed_at"), pending)
