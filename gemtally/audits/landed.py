"""Ingestion audits: summaries of recorded progress and dead letters, and per-message outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, create_local_df, total, union_all
from gemtally.functions.times import from_epoch_ms
from gemtally.model import EVENT_KINDS, LINEAGE_FIELDS
from gemtally.operators.deliveries import parse_json_columns
from gemtally.operators.offsets import (
    TOPIC_FROM_KIND_SQL,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    get_raw_positions,
)
from gemtally.sources.inputs import Inputs, labelled
from gemtally.sources.landing import LandingZone, PartitionProgress
from gemtally.sources.topics import (
    SCHEMA_ID,
    Offsets,
    TopicPartition,
    get_kafka_offset_bounds,
    read_kafka,
    filter_from_offsets,
)

ProgressByPartition = dict[TopicPartition, PartitionProgress]

_PARTITION_SCHEMA = "topic STRING, kafka_partition INT"
_PROGRESS_SCHEMA = ", ".join(
    [
        _PARTITION_SCHEMA,
        *(
            f"{name} BIGINT"
            for name in PartitionProgress._fields[len(PARTITION_COLUMNS) :]
        ),
    ]
)


def read_ingest_progress(inputs: Inputs) -> ProgressByPartition:
    """Return the combined ingest progress of the inputs' landing zones, reading one commit per zone."""
    progress: ProgressByPartition = {}
    for root in inputs.landing_roots:
        for partition, zone_progress in LandingZone(
            inputs.spark, root
        ).state.progress.items():
            progress[partition] = (
                progress[partition].plus(zone_progress)
                if partition in progress
                else zone_progress
            )
    return progress


def build_progress_df(inputs: Inputs, progress: ProgressByPartition) -> DataFrame:
    """Build a DataFrame with one row per topic partition and the fields of ``PartitionProgress``."""
    return create_local_df(inputs.spark, progress.values(), _PROGRESS_SCHEMA)


def topic_records(
    inputs: Inputs, start_offsets: Offsets, kafka_servers: str | None
) -> DataFrame:
    """Read messages starting at the given offsets, from Kafka if servers are given or else from ``topic_records``."""
    if kafka_servers:
        return read_kafka(inputs.spark, kafka_servers, start_offsets)
    return filter_from_offsets(inputs.read("topic_records"), start_offsets)


def compute_ingest_status(
    inputs: Inputs, kafka_servers: str | None = None
) -> DataFrame:
    """Compute the next offset to process, end offset, lag and message counts per topic partition.

    Dead-lettered messages count as processed and do not add to the lag. Offset gaps do count as lag.
    """
    progress = read_ingest_progress(inputs)
    if kafka_servers:
        rows = [
            (*partition, *offsets)
            for partition, offsets in get_kafka_offset_bounds(
                inputs.spark, kafka_servers
            ).items()
        ]
        bounds = create_local_df(
            inputs.spark,
            rows,
            f"{_PARTITION_SCHEMA}, first_offset BIGINT, end_offset BIGINT",
        )
    else:
        pending = topic_records(
            inputs,
            {
                partition: state.handled_offset + 1
                for partition, state in progress.items()
            },
            None,
        )
        bound_aggs = aliased_exprs(
            first_offset="min(kafka_offset)", end_offset="max(kafka_offset) + 1"
        )
        bounds = pending.groupBy(*PARTITION_COLUMNS).agg(*bound_aggs)
    end_offset = "greatest(end_offset, handled_offset + 1)"
    return bounds.join(
        build_progress_df(inputs, progress), list(PARTITION_COLUMNS), "full"
    ).selectExpr(
        *PARTITION_COLUMNS,
        "handled_offset + 1 AS current_offset",
        f"{end_offset} AS end_offset",
        f"{end_offset} - coalesce(handled_offset + 1, first_offset) AS offset_lag",
        "coalesce(landed_messages, 0) AS landed_messages",
        "coalesce(dead_letters, 0) AS dead_letters",
    )


def summarize_dead_letters(inputs: Inputs) -> DataFrame:
    """Summarize dead letters by topic, reason and schema ID, and flag the groups worth replaying.

    A group is worth replaying if its schema was unknown and has since been registered. Only folders that contain
    dead letters are read.
    """
    zones = [
        LandingZone(inputs.spark, root)
        for root in inputs.landing_roots or [inputs.data_dir]
    ]
    dead_letters = union_all(zone.dead_letters() for zone in zones).selectExpr(
        "*", SCHEMA_ID
    )
    summary = dead_letters.groupBy("topic", "reason", "schema_id").agg(
        *aliased_exprs(
            messages="count(*)",
            value_bytes=total("length(record_value)"),
            first_sent_at=from_epoch_ms("unix_millis(min(record_time))"),
            last_sent_at=from_epoch_ms("unix_millis(max(record_time))"),
            example="min(error_detail)",
        )
    )
    registered_schemas = (
        inputs.read("schema_versions")
        .selectExpr("schema_id", "true AS is_registered")
        .distinct()
    )
    worth_replaying = (
        "(reason = 'unknown_schema' AND is_registered) IS TRUE AS worth_replaying"
    )
    return summary.join(registered_schemas, "schema_id", "left").selectExpr(
        *summary.columns, worth_replaying
    )


def get_message_outcomes(zone: LandingZone, received: DataFrame) -> DataFrame:
    """Return each processed message's outcome and its row counts in the raw tables and the ``received`` stream output.

    ``outcome`` is 'ingested', 'replayed' or 'dead'. Both counts should be 1, or 0 for a dead-lettered message.
    """
    raw_rows = labelled(
        {
            kind: zone.read_raw(
                kind.raw_table, "record_metadata STRING, outcome STRING"
            )
            for kind in EVENT_KINDS
        }
    )
    combined = parse_json_columns(
        raw_rows, {"record_metadata": LINEAGE_FIELDS}, ["event_kind", "outcome"]
    ).selectExpr(
        TOPIC_FROM_KIND_SQL, "kafka_partition", "kafka_offset", "outcome", "1 AS stored"
    )
    dead_letters = zone.dead_letters().select(*POSITION_COLUMNS, "reason")
    streamed = get_raw_positions(received)
    for df in (dead_letters, streamed.selectExpr("*", "1 AS streamed")):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy(*POSITION_COLUMNS).agg(
        *aliased_exprs(
            outcome="coalesce(max(outcome), 'dead')",
            reason="max(reason)",
            raw_rows=total("stored"),
            streamed_rows=total("streamed"),
        )
    )
