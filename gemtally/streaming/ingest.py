"""Ingest the event topics into raw tables, dead-lettering messages that cannot be decoded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gemtally.functions.times import to_epoch_ms
from gemtally.model import EVENT_KINDS, LINEAGE_FIELDS, RAW_PREFIX
from gemtally.operators.deliveries import parse_json_columns
from gemtally.operators.offsets import POSITION_COLUMNS
from gemtally.sources import landing
from gemtally.sources.inputs import Inputs, labelled
from gemtally.sources.landing import LandingZone
from gemtally.sources.scratch import checkpointed
from gemtally.sources.topics import (
    Offsets,
    decode_messages,
    stream_kafka,
    filter_event_topics,
    load_writer_schemas,
)
from gemtally.streaming.schedule import Schedule, start


def read_topic_stream(
    inputs: Inputs,
    schedule: Schedule,
    kafka_servers: str | None = None,
    kafka_start: Offsets | None = None,
) -> DataFrame:
    """Stream the four event topics from Kafka if servers are given, otherwise from ``topic_records``.

    Starting offsets apply only to Kafka, since files may not arrive in offset order.
    """
    if kafka_servers:
        return stream_kafka(
            inputs.spark, kafka_servers, schedule.kafka_options, kafka_start or {}
        )
    return filter_event_topics(inputs.stream("topic_records", schedule.file_options))


def start_ingest(
    messages: DataFrame,
    load_schema_versions: Callable[[], DataFrame],
    root: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Decode a message stream into the landing zone under ``root``, landing or dead-lettering each exactly once.

    The schema registry is reloaded for every batch, so a new schema version needs no restart.
    """
    zone = LandingZone(messages.sparkSession, root).create()
    return start(
        messages,
        lambda batch_df, _: ingest_batch(zone, batch_df, load_schema_versions()),
        schedule,
        root,
        "ingest",
    )


def ingest_batch(
    zone: LandingZone, records: DataFrame, schema_versions: DataFrame
) -> None:
    """Land or dead-letter the topic records that the zone has not processed yet.

    The zone itself tracks processed records, so this is idempotent even if a batch is redelivered after a crash, a
    stream loses its checkpoint, or a second ingest job reads the same topics.
    """

    def attempt_ingest() -> None:
        unprocessed_df = zone.unhandled(records)
        zone.append(
            landing.route_messages(
                decode_messages(
                    unprocessed_df, load_writer_schemas(unprocessed_df, schema_versions)
                )
            )
        )

    zone.retrying(attempt_ingest)


def replay(zone: LandingZone, schema_versions: DataFrame) -> DataFrame:
    """Land the dead letters that the registry can now decode, and return the recovery status of each dead letter.

    A single commit lands a message and removes it from the dead letters, so it is always in exactly one of the two.
    Messages that still fail are kept with their latest reason, as are those dead-lettered by a concurrent ingest.
    Nothing is written if no message's outcome has changed.
    """

    def attempt_replay() -> DataFrame:
        dead_letters_df = (
            zone.dead_letters()
            .withColumnRenamed("reason", "first_reason")
            .drop("error_detail")
        )
        retried_df = checkpointed(
            decode_messages(
                dead_letters_df, load_writer_schemas(dead_letters_df, schema_versions)
            )
        )
        if not retried_df.filter("NOT reason <=> first_reason").isEmpty():
            zone.append(
                landing.route_messages(retried_df, "replayed"),
                replayed=zone.state.letter_folders,
            )
        return retried_df.selectExpr(
            *POSITION_COLUMNS, "first_reason", "reason IS NULL AS recovered", "reason"
        )

    return zone.retrying(attempt_replay)


def landed_messages(zone: LandingZone) -> DataFrame:
    """Return each landed row's Kafka position, create time, event id, event time, player and non-null field count."""
    raw_df = labelled({kind: zone.read_raw(kind.raw_table) for kind in EVENT_KINDS})
    payloads_df = parse_json_columns(
        raw_df, {"record_metadata": LINEAGE_FIELDS}, ["event_kind", "record_content"]
    ).selectExpr("*", "from_json(record_content, 'MAP<STRING, STRING>') AS payload")
    return payloads_df.selectExpr(
        f"concat('{RAW_PREFIX}', event_kind) AS table_name",
        "kafka_partition",
        "kafka_offset",
        f"{to_epoch_ms('kafka_ingested_at')} AS create_time_ms",
        "payload['event_id'] AS event_id",
        "try_cast(payload['event_timestamp'] AS BIGINT) AS event_timestamp_ms",
        "payload['player_id'] AS player_id",
        "array_size(array_compact(map_values(payload))) AS field_count",
    )
