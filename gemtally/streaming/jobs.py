"""Kafka topic jobs and streaming jobs over the raw tables.

A streaming job stores its tables and checkpoints under ``output_dir``, which defaults to a new directory inside
``spark.checkpoint.dir``. Rerunning with the same directory resumes the job. A job processes the available data and
returns its stored result; with a continuous ``schedule`` it runs until its query is stopped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gemtally.audits.landed import get_message_outcomes
from gemtally.functions.sql import is_in, union_all
from gemtally.model import EVENT_KINDS, LINEAGE_COLUMNS, PURCHASES, EventSelection
from gemtally.operators.deliveries import parse_deliveries
from gemtally.plans import catalog
from gemtally.plans.catalog import DerivedTable
from gemtally.plans.rebuild import control_totals, read_stored_events
from gemtally.plans.tables import Tables
from gemtally.reports.feed import LIVE_FEED
from gemtally.sources import compaction
from gemtally.sources.inputs import Inputs
from gemtally.sources.landing import LandingZone
from gemtally.sources.registry import SchemaRegistry
from gemtally.sources.scratch import resolve_output_folder
from gemtally.sources.topics import TOPICS, filter_event_topics, load_writer_schemas
from gemtally.sources.warehouse import Warehouse
from gemtally.streaming import messages, monitors
from gemtally.streaming.arrivals import start_raw_streams
from gemtally.streaming.export import read_exported_rows, start_export
from gemtally.streaming.ingest import (
    landed_messages,
    replay,
    start_ingest,
    read_topic_stream,
)
from gemtally.streaming.refresh import run_streaming_refresh
from gemtally.streaming.schedule import (
    GOLD_SCHEDULE,
    INGEST_SCHEDULE,
    SILVER_SCHEDULE,
    Schedule,
    running,
    await_queries,
)


def _start_ingest(
    inputs: Inputs, root: str, schedule: Schedule, servers: str | None
) -> StreamingQuery:
    progress_by_partition = LandingZone(inputs.spark, root).state.progress
    records_df = read_topic_stream(
        inputs,
        schedule,
        servers,
        {
            key: progress.handled_offset + 1
            for key, progress in progress_by_partition.items()
        },
    )
    return start_ingest(
        records_df, lambda: inputs.read("schema_versions"), root, schedule
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    schedule: Schedule,
    servers: str | None,
) -> LandingZone:
    root = resolve_output_folder(spark, output_dir)
    _start_ingest(
        Inputs.feeding(spark, data_dir, root), root, schedule, servers
    ).awaitTermination()
    return LandingZone(spark, root)


def ingest_topics_to_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = INGEST_SCHEDULE,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Ingest each of the four event topics into its own raw table and return the ingested messages."""
    return landed_messages(
        _ingest(spark, data_dir, output_dir, schedule, kafka_servers)
    )


def ingest_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = INGEST_SCHEDULE,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Ingest the four event topics and return the dead letters with their raw payload and failure reason."""
    landing_zone = _ingest(spark, data_dir, output_dir, schedule, kafka_servers)
    return landing_zone.dead_letters().selectExpr(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "reason",
        "hex(record_value) AS value_hex",
        "error_detail",
    )


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Retry all dead letters to recover those whose schema was registered late. Ingestion may run concurrently.

    If nothing has been ingested into the warehouse yet, the pending messages are ingested first.
    """
    landing_zone = LandingZone(spark, resolve_output_folder(spark, output_dir))
    if not landing_zone.exists:
        landing_zone = _ingest(
            spark, data_dir, landing_zone.root, INGEST_SCHEDULE, kafka_servers
        )
    return replay(landing_zone, Inputs(spark, data_dir).read("schema_versions"))


def export_raw_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = INGEST_SCHEDULE,
) -> DataFrame:
    """Stream the raw tables at ``data_dir`` to plain Parquet and return the outcome of every processed message.

    Ingestion, replays and compaction may run concurrently. Each ingested row is exported exactly once, regardless
    of how old its offset is.
    """
    export_dir = resolve_output_folder(spark, output_dir)
    start_export(spark, data_dir, export_dir, schedule).awaitTermination()
    return get_message_outcomes(
        LandingZone(spark, data_dir), read_exported_rows(spark, export_dir)
    )


def compact_raw_tables(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_BYTES
) -> DataFrame:
    """Compact the small files written by ingestion at ``data_dir`` and return a summary for each raw table."""
    return compaction.compact(LandingZone(spark, data_dir), target_bytes)


def topics_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = SILVER_SCHEDULE,
    gold_interval_seconds: float = GOLD_SCHEDULE.interval_seconds,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Append pending messages to the raw history, refresh all tables and return daily revenue."""
    warehouse = Warehouse(spark, output_dir)
    ingest_schedule = schedule.every(
        min(schedule.interval_seconds, INGEST_SCHEDULE.interval_seconds)
    )
    ingest_query = _start_ingest(
        Inputs.feeding(spark, data_dir, warehouse.root),
        warehouse.root,
        ingest_schedule,
        kafka_servers,
    )
    try:
        if not schedule.continuous:
            ingest_query.awaitTermination()
        inputs = Inputs(spark, warehouse.root)
        run_streaming_refresh(
            warehouse,
            catalog.FULL_PLAN,
            inputs,
            schedule,
            gold_interval_seconds,
            upstream=[ingest_query],
        )
    finally:
        ingest_query.stop()
    return warehouse.read(catalog.DAILY_REVENUE)


def decode_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pending messages of any schema version into typed columns."""
    inputs = Inputs(spark, data_dir)
    records_df = filter_event_topics(inputs.read("topic_records"))
    return messages.decode_typed_messages(
        records_df, load_writer_schemas(records_df, inputs.read("schema_versions"))
    )


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Encode all valid events as Avro messages keyed by player, for replay or backfill, and quarantine the rest.

    Messages are written to ``outbox/outcome=accepted`` and then published to Kafka if ``kafka_servers`` is set.
    Invalid events are written to ``outbox/outcome=rejected``.
    """
    tables = Tables(spark, data_dir)
    subject_filter = is_in(
        "subject",
        (f"{topic}-{suffix}" for topic in TOPICS for suffix in ("key", "value")),
    )
    registry = SchemaRegistry.load(
        tables.inputs.read("schema_versions").filter(
            f"{subject_filter} AND schema_version = 1"
        )
    )
    encoded_df = union_all(
        messages.encode_outbox_messages(
            tables.events([kind], *kind.columns), kind, registry
        )
        for kind in EVENT_KINDS
    )
    outbox_path = f"{resolve_output_folder(spark, output_dir)}/outbox"
    encoded_df.write.option("partitionOverwriteMode", "static").parquet(
        outbox_path, "overwrite", partitionBy="outcome"
    )
    outbox_df = spark.read.schema(messages.OUTBOX_SCHEMA).parquet(outbox_path)
    if kafka_servers:
        accepted_df = outbox_df.filter("outcome = 'accepted'").select(
            "topic", "key", "value"
        )
        accepted_df.write.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers
        ).save()
    return outbox_df.selectExpr(
        "topic",
        "event_id",
        "outcome = 'accepted' AS accepted",
        "hex(key) AS key_hex",
        "hex(value) AS value_hex",
    )


def refresh_continuously(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = SILVER_SCHEDULE,
    gold_interval_seconds: float = GOLD_SCHEDULE.interval_seconds,
) -> DataFrame:
    """Refresh all silver and gold tables: event tables on ``schedule``, the rest every ``gold_interval_seconds``."""
    warehouse = Warehouse(spark, output_dir)
    inputs = Inputs.feeding(spark, data_dir, warehouse.root)
    run_streaming_refresh(
        warehouse, catalog.FULL_PLAN, inputs, schedule, gold_interval_seconds
    )
    return control_totals(warehouse, catalog.FULL_PLAN)


def stream_silver_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = SILVER_SCHEDULE,
) -> DataFrame:
    """Upsert into the four silver event tables, keeping each event's latest delivery however late it arrives."""
    warehouse = Warehouse(spark, output_dir)
    plan = catalog.build_silver_plan(catalog.SILVER_EVENTS.values())
    run_streaming_refresh(
        warehouse, plan, Inputs.feeding(spark, data_dir, warehouse.root), schedule
    )
    selection = EventSelection(
        EVENT_KINDS, ("event_id", "event_timestamp", "player_id", *LINEAGE_COLUMNS)
    )
    return read_stored_events(warehouse.read, plan, selection)


def _stream_and_read_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    schedule: Schedule,
    table: DerivedTable,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    run_streaming_refresh(
        warehouse,
        catalog.build_minimal_plan(table),
        Inputs.feeding(spark, data_dir, warehouse.root),
        schedule,
    )
    return warehouse.read(table)


def stream_player_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = GOLD_SCHEDULE,
) -> DataFrame:
    """Incrementally update player profiles. A correction retracts the earlier delivery's contribution."""
    return _stream_and_read_table(
        spark, data_dir, output_dir, schedule, catalog.PROFILES
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = GOLD_SCHEDULE,
) -> DataFrame:
    """Incrementally update daily active users, revenue and conversion, restating past dates as needed."""
    return _stream_and_read_table(
        spark, data_dir, output_dir, schedule, catalog.DAILY_REVENUE
    )


def stream_retention_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = GOLD_SCHEDULE,
) -> DataFrame:
    """Incrementally update cohort retention, reassigning a player's cohort when their first active date changes."""
    return _stream_and_read_table(
        spark, data_dir, output_dir, schedule, catalog.RETENTION
    )


def stream_card_economy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = GOLD_SCHEDULE,
) -> DataFrame:
    """Incrementally update card demand and supply from the upgrade, trade and chest streams."""
    return _stream_and_read_table(
        spark, data_dir, output_dir, schedule, catalog.CARD_ECONOMY
    )


def stream_spending_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = GOLD_SCHEDULE,
) -> DataFrame:
    """Incrementally update daily spending by segment. A segment change reassigns all of the buyer's purchases."""
    return _stream_and_read_table(
        spark, data_dir, output_dir, schedule, catalog.SPENDING
    )


def stream_live_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = SILVER_SCHEDULE,
) -> DataFrame:
    """Incrementally update the latest-events feed. If a correction evicts an event, the next latest replaces it."""
    return _stream_and_read_table(spark, data_dir, output_dir, schedule, LIVE_FEED)


def stream_ingest_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = INGEST_SCHEDULE,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Count messages per ten-second window, with the running total and cumulative average rate."""
    warehouse = monitors.open_monitor_warehouse(
        spark, resolve_output_folder(spark, output_dir), monitors.MESSAGE_COUNTS
    )
    monitors.maintain_message_counts(
        read_topic_stream(Inputs(spark, data_dir), schedule, kafka_servers),
        warehouse,
        schedule,
    )
    return monitors.compute_throughput(
        monitors.read_or_empty(warehouse, monitors.MESSAGE_COUNTS)
    )


def stream_purchase_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = INGEST_SCHEDULE,
) -> DataFrame:
    """Alert when a player makes five purchases in ten minutes, a sign of a stolen card or a client stuck in a loop."""
    warehouse = monitors.open_monitor_warehouse(
        spark, resolve_output_folder(spark, output_dir), monitors.BURST_ALERTS
    )
    selection = EventSelection(
        (PURCHASES,), ("event_id", "player_id", "event_timestamp")
    )

    def process_batch(raw_df: DataFrame) -> None:
        monitors.update_burst_alerts(warehouse, parse_deliveries(raw_df, selection))

    raw_streams = start_raw_streams(
        Inputs(spark, data_dir),
        selection.kinds,
        process_batch,
        schedule,
        warehouse.root,
        "purchase_bursts",
    )
    with running(raw_streams) as queries:
        await_queries(queries, schedule, math.inf)
    return monitors.read_or_empty(warehouse, monitors.BURST_ALERTS)
