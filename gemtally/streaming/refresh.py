"""Incrementally refresh stored tables from streams of raw deliveries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gemtally.functions.sql import create_empty_df
from gemtally.plans.catalog import EventTable, Plan
from gemtally.plans.incremental import merge_deliveries, restate
from gemtally.plans.rebuild import validate_event_tables
from gemtally.sources.inputs import Inputs
from gemtally.sources.schemas import RAW_SCHEMA
from gemtally.sources.warehouse import Warehouse
from gemtally.streaming.arrivals import start_raw_streams
from gemtally.streaming.schedule import Schedule, running, await_queries


def run_streaming_refresh(
    warehouse: Warehouse,
    plan: Plan,
    inputs: Inputs,
    schedule: Schedule,
    restate_interval_seconds: float | None = None,
    upstream: Sequence[StreamingQuery] = (),
) -> None:
    """Stream the raw tables into the plan's tables, updating each event table independently.

    Derived tables are refreshed after every micro-batch, or every ``restate_interval_seconds`` if set. There is no
    watermark: the stored event tables serve as the job's state, so late deliveries are never dropped.
    A continuous run ends when any of its own queries or the ``upstream`` queries stops or fails.
    """
    merge_locks = {table: Lock() for table in plan.event_tables}

    def merge_batch(table: EventTable, raw_df: DataFrame) -> None:
        with merge_locks[table]:
            merge_deliveries(warehouse, replace(plan, event_tables=(table,)), raw_df)

    def start_table_streams(table: EventTable) -> Iterator[StreamingQuery]:
        def process_batch(batch_df: DataFrame) -> None:
            merge_batch(table, batch_df)
            should_restate = restate_interval_seconds is None or (
                schedule.continuous and not warehouse.has(*plan.derived)
            )
            if should_restate and warehouse.has(*plan.event_tables):
                restate(warehouse, plan)

        return start_raw_streams(
            inputs,
            table.events.kinds,
            process_batch,
            schedule,
            warehouse.root,
            table.name,
        )

    def refresh_derived_tables() -> None:
        for table in plan.event_tables:
            if not warehouse.has(table):
                merge_batch(
                    table,
                    create_empty_df(
                        warehouse.spark, f"event_kind STRING, {RAW_SCHEMA}"
                    ),
                )
        restate(warehouse, plan)

    validate_event_tables(warehouse, plan)
    with running(
        query for table in plan.event_tables for query in start_table_streams(table)
    ) as queries:
        while not await_queries(
            [*queries, *upstream],
            schedule,
            restate_interval_seconds or schedule.interval_seconds,
        ):
            refresh_derived_tables()
    refresh_derived_tables()
