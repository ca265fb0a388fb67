"""Read the event topics from Kafka or from a table of topic records, and decode their messages.

The wire format is a zero magic byte, the four-byte big-endian writer schema id, then the Avro binary payload.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtally.functions.sql import with_pushdown_barrier, is_in, quoted, create_local_df
from gemtally.model import EVENT_KINDS
from gemtally.operators.offsets import PARTITION_COLUMNS
from gemtally.sources.avro_decode import decode_records
from gemtally.sources.registry import SchemaRegistry

TOPICS = tuple(kind.topic for kind in EVENT_KINDS)

TopicPartition = tuple[str, int]
Offsets = Mapping[TopicPartition, int]

_OFFSETS_PER_RUN = 1_000
# Maximum number of partitions whose offset predicate is pushed down to Parquet. The rest are filtered after the scan.
_PUSHED_PARTITIONS = 64

_IS_FRAMED = "length(record_value) >= 5 AND substring(record_value, 1, 1) = X'00'"
SCHEMA_ID = f"IF({_IS_FRAMED}, CAST(conv(hex(substring(record_value, 2, 4)), 16, 10) AS BIGINT), NULL) AS schema_id"

# Keys are framed Avro strings. Strip the header and length prefix, leaving keys in any other format unchanged.
KEY_TEXT = "try_validate_utf8(CAST(unhex(regexp_replace(hex(record_key), '^00.{8}([89A-F].){0,4}[0-7].', '')) AS STRING))"


def filter_event_topics(records: DataFrame) -> DataFrame:
    """Keep only the records of the four event topics."""
    return records.filter(is_in("topic", TOPICS))


def _as_topic_records(messages: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``topic_records`` schema."""
    return messages.selectExpr(
        "key AS record_key",
        "value AS record_value",
        "topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS record_time",
    )


def stream_kafka(
    spark: SparkSession, servers: str, options: Mapping[str, str], start: Offsets
) -> DataFrame:
    """Stream the four event topics from the same offsets as ``read_kafka``, unless resuming from a checkpoint."""
    subscription = _build_subscription_options(spark, servers, start)
    return _as_topic_records(
        spark.readStream.format("kafka").options(**subscription, **options).load()
    )


def read_kafka(spark: SparkSession, servers: str, start: Offsets) -> DataFrame:
    """Batch-read the event topics from the ``start`` offsets. Partitions not in ``start`` are read in full.

    Requires the ``spark-sql-kafka`` package.
    """
    return _as_topic_records(
        spark.read.format("kafka")
        .options(**_build_subscription_options(spark, servers, start))
        .load()
    )


def filter_from_offsets(records: DataFrame, start: Offsets) -> DataFrame:
    """Filter a table of topic records to what ``read_kafka`` would return. Parquet skips pages before ``start``."""
    pushed_partitions = sorted(start, key=start.get, reverse=True)[:_PUSHED_PARTITIONS]
    for topic, partition in pushed_partitions:
        is_other_partition = (
            f"topic != {quoted(topic)} OR kafka_partition != {partition}"
        )
        records = records.filter(
            f"{is_other_partition} OR kafka_offset >= {start[topic, partition]}"
        )
    if remaining_offsets := [
        (*key, offset) for key, offset in start.items() if key not in pushed_partitions
    ]:
        offsets_df = create_local_df(
            records.sparkSession,
            remaining_offsets,
            "topic STRING, kafka_partition INT, start BIGINT",
        )
        joined_df = records.join(offsets_df, list(PARTITION_COLUMNS), "left")
        records = joined_df.filter("start IS NULL OR kafka_offset >= start").select(
            *records.columns
        )
    return filter_event_topics(records)


def get_kafka_offset_bounds(
    spark: SparkSession, servers: str
) -> dict[TopicPartition, tuple[int, int]]:
    """Return the beginning and exclusive end offset of each event topic partition, without fetching messages."""
    deserializer = _kafka_class(spark, "common.serialization.ByteArrayDeserializer")()
    consumer_class = _kafka_class(spark, "clients.consumer.KafkaConsumer")
    with closing(
        consumer_class({"bootstrap.servers": servers}, deserializer, deserializer)
    ) as consumer:
        keys = [
            (topic, info.partition())
            for topic in TOPICS
            for info in consumer.partitionsFor(topic)
        ]
        partitions = [
            _kafka_class(spark, "common.TopicPartition")(*key) for key in keys
        ]
        begin_offsets = consumer.beginningOffsets(partitions)
        end_offsets = consumer.endOffsets(partitions)
        return {
            key: (begin_offsets[partition], end_offsets[partition])
            for key, partition in zip(keys, partitions)
        }


def _kafka_class(spark: SparkSession, name: str) -> JavaObject:
    """Return a JVM class of the Kafka client, which ships with the ``spark-sql-kafka`` package."""
    return getattr(spark._jvm, f"org.apache.kafka.{name}")


def _build_subscription_options(
    spark: SparkSession, servers: str, start: Offsets
) -> dict[str, str]:
    """Build Kafka source options. Spark needs starting offsets for all partitions or none, and rejects expired ones."""
    offsets: dict[str, dict[int, int]] = {}
    for (topic, partition), (earliest, _) in (
        get_kafka_offset_bounds(spark, servers).items() if start else ()
    ):
        offsets.setdefault(topic, {})[partition] = max(
            earliest, start.get((topic, partition), earliest)
        )
    starting_offsets = json.dumps(offsets) if offsets else "earliest"
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(TOPICS),
        "startingOffsets": starting_offsets,
    }


def load_writer_schemas(
    records: DataFrame, schema_versions: DataFrame
) -> SchemaRegistry:
    """Load only the schemas referenced by ``records``, regardless of the size of the registry."""
    return SchemaRegistry.load(
        schema_versions.join(
            records.selectExpr(SCHEMA_ID).distinct(), "schema_id", "left_semi"
        )
    )


def decode_messages(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Decode topic records, adding ``schema_id`` and either ``record_content`` (the event as JSON) or an error.

    On failure, ``reason`` is 'bad_frame', 'unknown_schema' or 'bad_body', and ``error_detail`` describes the error.
    """
    schemas = {version.schema_id: version.schema for version in registry.versions}

    @F.arrow_udf("content BINARY, problem STRING")
    def decode(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return decode_records(schemas, schema_ids, bodies)

    failure_expr = """
        CASE
          WHEN schema_id IS NULL THEN array('bad_frame', 'the value does not start with a zero byte and a schema id')
          WHEN body.problem IS NOT NULL THEN array('bad_body', body.problem)
          WHEN body.content IS NULL THEN array('unknown_schema', concat('no schema has the id ', schema_id))
          WHEN NOT is_valid_utf8(CAST(body.content AS STRING)) THEN array('bad_body', 'a text is not valid UTF-8')
        END"""
    # Mark the UDF nondeterministic so that a downstream filter on its result does not make Spark evaluate it twice.
    decoded_body = decode.asNondeterministic()(
        "schema_id", F.expr("substring(record_value, 6)")
    )
    return (
        _repartition_for_decoding(records)
        .selectExpr("*", SCHEMA_ID)
        .withColumn("body", decoded_body)
        .selectExpr("*", with_pushdown_barrier(failure=failure_expr))
        .selectExpr(
            *records.columns,
            "schema_id",
            "IF(failure IS NULL, CAST(body.content AS STRING), NULL) AS record_content",
            "failure[0] AS reason",
            "failure[1] AS error_detail",
        )
    )


def _repartition_for_decoding(records: DataFrame) -> DataFrame:
    """Rebalance records by offset range into evenly sized tasks. Shuffling costs far less than decoding.

    Topics are keyed by player and have few partitions, so one skewed partition may hold a third of all messages.
    """
    bucketed_df = records.selectExpr("*", f"kafka_offset DIV {_OFFSETS_PER_RUN} AS run")
    return bucketed_df.hint("rebalance", "topic", "kafka_partition", "run").drop("run")
