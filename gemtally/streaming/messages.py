"""Serialize typed events to framed Avro messages and deserialize them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from gemtally.functions.sql import with_pushdown_barrier
from gemtally.functions.times import to_epoch_ms
from gemtally.functions.validity import breaks_rules
from gemtally.model import HEADER_FIELDS, EVENT_KINDS, EventKind, Field, FieldType
from gemtally.operators.deliveries import parse_json_columns
from gemtally.sources.avro_encode import encode_framed
from gemtally.sources.registry import SchemaRegistry
from gemtally.sources.topics import decode_messages

# Fields added in newer schema versions that are not stored in the silver tables.
_EVOLVED_FIELDS = (
    Field("store_region", required=False),
    Field("client_note", required=False),
)

OUTBOX_SCHEMA = "topic STRING, event_id STRING, key BINARY, value BINARY, rejected_event STRING, outcome STRING"


def decode_typed_messages(records_df: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Return each decodable message with its Kafka position, schema version and a typed column per known field.

    Chest drops are flattened into ``drops_text``, a comma-separated list of ``card:rarity:quantity`` entries.
    """
    fields = (
        *HEADER_FIELDS,
        *_EVOLVED_FIELDS,
        *(field for kind in EVENT_KINDS for field in kind.body),
    )
    version_map_entries = ", ".join(
        f"{version.schema_id}L, {version.version}" for version in registry.versions
    )
    position_columns = ["topic", "kafka_partition", "kafka_offset"]
    drop_text_expr = "concat_ws(':', card.card_id, card.card_rarity, card.quantity)"
    decoded_df = decode_messages(records_df, registry).filter("reason IS NULL")
    return parse_json_columns(
        decoded_df, {"record_content": fields}, [*position_columns, "schema_id"]
    ).selectExpr(
        *position_columns,
        f"CAST(map({version_map_entries}) AS MAP<BIGINT, INT>)[schema_id] AS schema_version",
        *(
            (
                f"array_join(transform({field.column}, card -> {drop_text_expr}), ',') AS drops_text"
                if field.type is FieldType.LIST
                else field.column
            )
            for field in fields
        ),
    )


def encode_outbox_messages(
    events_df: DataFrame, kind: EventKind, registry: SchemaRegistry, version: int = 1
) -> DataFrame:
    """Encode events of one kind as rows matching ``OUTBOX_SCHEMA``.

    Valid events are marked 'accepted' and have a binary ``key`` (the player ID) and ``value``. Together with
    ``topic``, these are the columns Spark's Kafka sink expects. All other events are marked 'rejected' and stored
    as JSON along with the names of their invalid fields.
    """
    key_schema = registry.find(f"{kind.topic}-key", 1)
    value_schema = registry.find(f"{kind.topic}-value", version)
    invalid_field_exprs = ", ".join(
        f"IF({breaks_rules(field, field.column)}, '{field.name}', NULL)"
        for field in kind.fields
    )
    record_field_exprs = ", ".join(
        f"{to_epoch_ms(field.column) if field.type is FieldType.TIME else field.column} AS {field.name}"
        for field in kind.fields
    )
    validated_df = events_df.selectExpr(
        "event_id",
        with_pushdown_barrier(
            record=f"struct({record_field_exprs})",
            invalid_fields=f"concat_ws(',', {invalid_field_exprs})",
        ),
    )
    key_expr = encode_framed(
        key_schema.schema_id, key_schema.schema, "record.player_id", StringType()
    )
    value_expr = encode_framed(
        value_schema.schema_id,
        value_schema.schema,
        "record",
        validated_df.schema["record"].dataType,
    )
    encoded_df = validated_df.selectExpr(
        "*", f"IF(invalid_fields = '', {value_expr}, NULL) AS value"
    )
    return encoded_df.selectExpr(
        f"'{kind.topic}' AS topic",
        "event_id",
        f"IF(value IS NULL, NULL, {key_expr}) AS key",
        "value",
        "IF(value IS NULL, to_json(struct(invalid_fields, record)), NULL) AS rejected_event",
        "IF(value IS NULL, 'rejected', 'accepted') AS outcome",
    )
