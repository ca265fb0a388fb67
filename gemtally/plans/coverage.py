"""Track which raw messages each stored table has processed, as recorded by the refresh jobs.

A time-based cut-off or out-of-order files leave gaps below the high-water mark. Tables that consume raw rows therefore
store exact offset ranges, each tagged with the number of the batch that first ingested it (the ``reading`` column).
Their downstream tables record only the last batch number they include.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from gemtally.concurrency import run_concurrently
from gemtally.functions.sql import aliased_exprs, create_empty_df, union_all
from gemtally.model import LINEAGE_FIELDS
from gemtally.operators.deliveries import filter_by_kinds, parse_json_columns
from gemtally.operators.joins import broadcast_if_small
from gemtally.operators.offsets import (
    TOPIC_FROM_KIND_SQL,
    PARTITION_COLUMNS,
    RANGES_SCHEMA,
    offset_block_sql,
    filter_inside_ranges,
    compute_offset_ranges,
    filter_outside_ranges,
    get_raw_positions,
)
from gemtally.plans.catalog import DerivedTable, EventTable, Plan
from gemtally.plans.revision import Revision
from gemtally.plans.tables import filter_tables_by_kind
from gemtally.sources import locators
from gemtally.sources.lookups import look_up
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Coverage, StoredTable, Warehouse

RawConsumerTable = EventTable | DerivedTable

# Broadcast size limit: with many offset gaps, there are about as many unprocessed ranges as unprocessed messages.
MAX_RANGE_BYTES = 16 * 2**20


def reading(
    revision: Revision,
    tables: Sequence[RawConsumerTable],
    raw: DataFrame,
    ingest: Callable[[], object],
    anew: bool = False,
) -> dict[str, Coverage]:
    """Run ``ingest`` to load raw deliveries into ``tables`` while concurrently staging the offsets they will cover.

    The offsets are appended to the stored ranges, or overwrite them if ``anew`` is set for a full rebuild.
    """
    tasks = [
        ingest,
        *(partial(_stage_offsets, revision, table, raw, anew) for table in tables),
    ]
    _, *batch_numbers = run_concurrently(raw.sparkSession, lambda task: task(), tasks)
    return {
        table.name: Coverage(_now_ms(), {table.name: batch_number})
        for table, batch_number in zip(tables, batch_numbers)
    }


def derive_coverage(
    coverage: Mapping[str, Coverage], plan: Plan, tables: Iterable[DerivedTable]
) -> dict[str, Coverage]:
    """Return the coverage of derived tables that were just synced with event tables of the given ``coverage``."""

    def get_batch_numbers(table: DerivedTable) -> dict[str, int]:
        return {
            source.name: coverage[source.name].readings[source.name]
            for source in filter_tables_by_kind(plan.event_tables, table.events)
        }

    return {
        table.name: Coverage(_now_ms(), get_batch_numbers(table)) for table in tables
    }


def read_covered_ranges(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Read the stored offset ranges, with ``covered_by`` listing which of the named tables include each range."""
    exprs_by_consumer: dict[str, list[str]] = {}
    for name in warehouse.progress.coverage.keys() & table_names:
        for consumer_name, batch_number in warehouse.progress.coverage[
            name
        ].readings.items():
            exprs_by_consumer.setdefault(consumer_name, []).append(
                f"IF(reading <= {batch_number}, '{name}', NULL)"
            )
    range_dfs = [
        create_empty_df(warehouse.spark, f"{RANGES_SCHEMA}, covered_by ARRAY<STRING>")
    ]
    for consumer_name, exprs in exprs_by_consumer.items():
        covered_by = f"array_compact(array({', '.join(exprs)})) AS covered_by"
        range_dfs.append(
            warehouse.read(_offsets_table(consumer_name))
            .selectExpr("*", covered_by)
            .drop("reading")
        )
    return union_all(range_dfs)


def filter_unprocessed_rows(
    warehouse: Warehouse, plan: Plan, raw: DataFrame
) -> DataFrame:
    """Return the raw deliveries that the plan's event tables have not processed yet, however old their offsets are.

    Only Kafka positions are anti-joined with the covered ranges. The few remaining ranges are then used to filter the
    full rows, which avoids shuffling historical payloads.
    """
    covered_df = read_covered_ranges(
        warehouse, [table.name for table in plan.event_tables]
    )
    unprocessed_ranges_df = checkpointed(
        compute_offset_ranges(
            filter_outside_ranges(
                get_raw_positions(filter_by_kinds(raw, plan.kinds)), covered_df
            )
        )
    )
    with_positions_df = parse_json_columns(
        raw, {"record_metadata": LINEAGE_FIELDS}, [*raw.columns, TOPIC_FROM_KIND_SQL]
    )
    return filter_inside_ranges(
        with_positions_df, broadcast_if_small(unprocessed_ranges_df, MAX_RANGE_BYTES)
    ).select(*raw.columns)


def _offsets_table(consumer_name: str) -> StoredTable:
    return StoredTable(
        name=f"state_offsets_of_{consumer_name}",
        schema=f"{RANGES_SCHEMA}, reading INT",
        located_by=locators.by_key(
            ", ".join([*PARTITION_COLUMNS, offset_block_sql("first_offset")])
        ),
    )


def _stage_offsets(
    revision: Revision, table: RawConsumerTable, raw: DataFrame, anew: bool
) -> int:
    warehouse = revision.warehouse
    offsets_table = _offsets_table(table.name)
    previous_coverage = warehouse.progress.coverage.get(table.name)
    batch_number = (
        previous_coverage.readings.get(table.name, 0) + 1 if previous_coverage else 1
    )
    positions_df = get_raw_positions(filter_by_kinds(raw, table.events.kinds))
    if anew:
        revision.replace(
            offsets_table,
            compute_offset_ranges(positions_df).selectExpr(
                "*", f"{batch_number} AS reading"
            ),
        )
        return batch_number

    grouped_by_block = positions_df.groupBy(
        *PARTITION_COLUMNS, *aliased_exprs(block=offset_block_sql("kafka_offset"))
    )
    existing_ranges_df = look_up(
        warehouse,
        offsets_table,
        grouped_by_block.agg(*aliased_exprs(first_offset="min(kafka_offset)")),
    )
    new_ranges_df = checkpointed(
        compute_offset_ranges(
            filter_outside_ranges(positions_df, existing_ranges_df)
        ).selectExpr("*", f"{batch_number} AS reading")
    )
    if not new_ranges_df.isEmpty():
        revision.patch(offsets_table, new_ranges_df, new_ranges_df.limit(0))
    return batch_number


def _now_ms() -> int:
    return round(time.time() * 1000)
