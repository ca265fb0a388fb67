"""Test ingestion, decoding and publishing against the reference Avro codec. Malformed messages are synthetic."""

import json
import shutil
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest.mock import Mock, call, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from gemtally.audits.jobs import ingest_lag
from gemtally.model import CHESTS, EVENT_KINDS, PURCHASES, TOPIC_PREFIX, Field
from gemtally.plans import catalog
from gemtally.plans.jobs import refresh_all_tables
from gemtally.plans.tables import Tables
from gemtally.sources.files import CommitLog
from gemtally.sources.inputs import Inputs
from gemtally.sources.landing import LandingZone, ZoneState
from gemtally.sources.registry import (
    SchemaRegistry,
    build_initial_registry,
    parse_schema,
)
from gemtally.sources.topics import TOPICS
from gemtally.streaming import jobs
from gemtally.streaming.schedule import Schedule
from tests import avro_by_hand
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_tables_match_sql,
    run_reference_sql,
    collect_rows,
    list_table_files,
)
from tests.games import (
    DataFolder,
    make_event,
    encode_message,
    make_topic_record,
    make_value_schema,
)

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def decode_subscribed_records(data_dir):
    """Decode records from the subscribed topics into two lists: (record, event) and (record, error reason) pairs."""
    schemas = {
        row["schema_id"]: parse_schema(row["schema_text"])
        for row in read_table_rows(data_dir, "schema_versions")
    }
    valid, malformed = [], []
    for record in read_table_rows(data_dir, "topic_records"):
        if record["topic"] in TOPICS:
            record["position"] = record["kafka_partition"], record["kafka_offset"]
            record["table"] = record["topic"].replace(TOPIC_PREFIX, "raw_")
            record["sent_ms"] = (
                record["record_time"].replace(tzinfo=None) - EPOCH
            ) // MILLISECOND
            outcome = avro_by_hand.decode_message(schemas, record["record_value"])
            (malformed if isinstance(outcome, str) else valid).append((record, outcome))
    return valid, malformed


def test_each_message_is_ingested_with_all_fields_or_dead_lettered(
    spark, data_dir, output_dir
):
    valid, malformed = decode_subscribed_records(data_dir)
    assert_same_rows(
        jobs.ingest_topics_to_bronze(spark, data_dir, output_dir),
        [
            (record["table"], *record["position"], record["sent_ms"])
            + (fields["event_id"], fields["event_timestamp"], fields["player_id"])
            + (sum(value is not None for value in fields.values()),)
            for record, fields in valid
        ],
    )
    assert_same_rows(
        jobs.ingest_dead_letters(spark, data_dir, output_dir)
        .filter("error_detail != ''")
        .drop("error_detail"),
        [
            (
                record["topic"],
                *record["position"],
                reason,
                None if value is None else value.hex().upper(),
            )
            for record, reason in malformed
            for value in [record["record_value"]]
        ],
    )
    raw_rows = [
        row
        for kind in EVENT_KINDS
        for row in collect_rows(LandingZone(spark, output_dir).read_raw(kind.raw_table))
    ]
    stored = [
        (json.loads(metadata), json.loads(content)) for content, metadata, _ in raw_rows
    ]
    assert len(stored) == len(valid)
    assert {
        (metadata["topic"], metadata["partition"], metadata["offset"]): fields
        for metadata, fields in stored
    } == {(record["topic"], *record["position"]): fields for record, fields in valid}


def test_messages_decode_into_typed_columns(spark, data_dir):
    versions = {
        row["schema_id"]: row["schema_version"]
        for row in read_table_rows(data_dir, "schema_versions")
    }
    result = jobs.decode_topic_events(spark, data_dir)
    expected = []
    for record, fields in decode_subscribed_records(data_dir)[0]:
        row = (
            record
            | fields
            | {
                "schema_version": versions[
                    int.from_bytes(record["record_value"][1:5], "big")
                ]
            }
        )
        row["event_timestamp"] = EPOCH + fields["event_timestamp"] * MILLISECOND
        if "usd_price" in fields:
            row["usd_price"] = float(
                Decimal(fields["usd_price"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
        if "cards_received" in fields:
            row["drops_text"] = ",".join(
                ":".join(map(str, card.values())) for card in fields["cards_received"]
            )
        expected.append(tuple(map(row.get, result.columns)))
    assert_same_rows(result, expected)


def test_publishes_valid_events_and_rejects_invalid_events(spark, data_dir, output_dir):
    registry = {
        row["subject"]: row
        for row in read_table_rows(data_dir, "schema_versions")
        if row["schema_version"] == 1
    }

    def encode_as_hex(subject, value):
        body = avro_by_hand.encode(
            parse_schema(registry[subject]["schema_text"]), value
        )
        return (
            avro_by_hand.frame_message(registry[subject]["schema_id"], body)
            .hex()
            .upper()
        )

    expected = []
    for kind in EVENT_KINDS:
        for row in run_reference_sql(f"silver_{kind.name}", data_dir).to_pylist():
            event_time = row["event_timestamp"]
            row |= {
                "event_timestamp": event_time and (event_time - EPOCH) // MILLISECOND
            }
            row |= {"cards_received": row.get("cards_received_raw")}
            outcome = False, None, None
            if all(is_valid(field, row[field.name]) for field in kind.fields):
                outcome = (
                    True,
                    encode_as_hex(f"{kind.topic}-key", row["player_id"]),
                    encode_as_hex(f"{kind.topic}-value", row),
                )
            expected.append((kind.topic, row["event_id"], *outcome))

    assert_same_rows(jobs.publish_events(spark, data_dir, output_dir), expected)
    for path in Path(output_dir).glob("outbox/outcome=rejected/*.parquet"):
        assert all(
            json.loads(text)["invalid_fields"]
            for text in pq.read_table(path)["rejected_event"].to_pylist()
        )


def is_valid(field, value):
    if value is None:
        return not field.required
    if field.items:
        return all(
            is_valid(subfield, item[subfield.name])
            for item in value
            for subfield in field.items
        )
    if field.bounds:
        return field.bounds[0] <= value <= field.bounds[1]
    return not field.symbols or value in field.symbols


def send_valid_and_malformed_records(folder, offset):
    valid_message = encode_message(make_event(CHESTS, f"e{offset}", "p", "2025-01-01"))
    folder.add(
        "topic_records",
        [
            make_topic_record(CHESTS, offset, valid_message),
            make_topic_record(CHESTS, offset + 1, b"?"),
        ],
    )


def collect_sorted_offsets(df):
    return sorted(offset for (offset,) in collect_rows(df.select("kafka_offset")))


@pytest.mark.parametrize(
    "is_noted", [False, True], ids=["before it is noted", "after it is noted"]
)
def test_ingest_is_exactly_once_when_crashing_after_batch_write(
    spark, folder, output_dir, monkeypatch, is_noted
):
    for offset in (0, 2, 4):
        send_valid_and_malformed_records(folder, offset)
    single_file_schedule = Schedule(10, files_per_batch=1)
    original_commit = CommitLog.commit

    def crash_on_second_batch(self, content):
        if ZoneState(**content).batch_count != 2:
            return original_commit(self, content)
        if is_noted:
            original_commit(self, content)
        raise OSError("made-up crash")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patcher.setattr(CommitLog, "commit", crash_on_second_batch)
        jobs.ingest_topics_to_bronze(
            spark, folder.path, output_dir, single_file_schedule
        )
    assert collect_sorted_offsets(
        jobs.ingest_topics_to_bronze(
            spark, folder.path, output_dir, single_file_schedule
        )
    ) == [0, 2, 4]
    assert collect_sorted_offsets(LandingZone(spark, output_dir).dead_letters()) == [
        1,
        3,
        5,
    ]


def test_reingesting_same_source_with_new_checkpoint_creates_no_duplicates(
    spark, folder, output_dir, tmp_path
):
    for offset in (0, 8):
        send_valid_and_malformed_records(folder, offset)
    jobs.ingest_topics_to_bronze(spark, folder.path, output_dir)
    restored_dir = str(tmp_path / "restored")
    shutil.copytree(f"{output_dir}/bronze", f"{restored_dir}/bronze")
    send_valid_and_malformed_records(folder, 4)
    assert collect_sorted_offsets(
        jobs.ingest_topics_to_bronze(spark, folder.path, restored_dir)
    ) == [0, 4, 8]
    assert collect_sorted_offsets(LandingZone(spark, restored_dir).dead_letters()) == [
        1,
        5,
        9,
    ]


def test_ingest_with_new_checkpoint_preserves_existing_records(
    spark, folder, output_dir, tmp_path
):
    send_valid_and_malformed_records(folder, 0)
    jobs.ingest_topics_to_bronze(spark, folder.path, output_dir)
    restored_dir = str(tmp_path / "restored")
    other_source = DataFolder(tmp_path / "other")
    shutil.copytree(f"{output_dir}/bronze", f"{restored_dir}/bronze")
    send_valid_and_malformed_records(other_source, 8)
    assert collect_sorted_offsets(
        jobs.ingest_topics_to_bronze(spark, other_source.path, restored_dir)
    ) == [0, 8]
    assert collect_sorted_offsets(LandingZone(spark, restored_dir).dead_letters()) == [
        1,
        9,
    ]


def test_loads_only_schemas_referenced_by_messages(spark, folder):
    folder.add(
        "schema_versions",
        [(100 + n, f"other{n}-value", 1, "no Avro at all") for n in range(20_000)],
    )
    send_valid_and_malformed_records(folder, 0)
    assert collect_sorted_offsets(jobs.ingest_topics_to_bronze(spark, folder.path)) == [
        0
    ]
    assert collect_rows(jobs.publish_events(spark, folder.path)) == []


def test_dead_letters_are_replayed_once_their_schema_is_registered(
    spark, folder, output_dir
):
    evolved_schema = make_value_schema(
        PURCHASES, Field("store_region", required=False), Field("not_known_yet")
    )
    content = make_event(
        PURCHASES, "e", "p", "2025-01-01", store_region="EU", not_known_yet="x"
    ).content
    value = avro_by_hand.frame_message(
        2**32 - 1, avro_by_hand.encode(parse_schema(evolved_schema), content)
    )
    folder.add(
        "topic_records",
        [make_topic_record(PURCHASES, 0, value), make_topic_record(PURCHASES, 1, b"?")],
    )
    assert (
        collect_rows(jobs.ingest_topics_to_bronze(spark, folder.path, output_dir)) == []
    )

    folder.add(
        "schema_versions", [(2**32 - 1, f"{PURCHASES.topic}-value", 2, evolved_schema)]
    )
    assert collect_rows(
        jobs.decode_topic_events(spark, folder.path).select(
            "schema_version", "store_region"
        )
    ) == [(2, "EU")]
    file_listings = []
    for expected in ([(0, True), (1, False)], [(1, False)]):
        outcomes = jobs.replay_dead_letters(spark, folder.path, output_dir)
        assert_same_rows(outcomes.select("kafka_offset", "recovered"), expected)
        (row,) = collect_rows(Inputs(spark, output_dir).raw())
        assert json.loads(row[1])["not_known_yet"] == "x"
        assert collect_sorted_offsets(
            jobs.ingest_dead_letters(spark, folder.path, output_dir)
        ) == [1]
        file_listings.append(list_table_files(output_dir))
    assert file_listings[0] == file_listings[1]


def test_topic_backlog_is_merged_with_history_in_all_tables(
    spark, odd_data, folder, output_dir
):
    for kind in EVENT_KINDS:
        rows = [
            tuple(row.values()) for row in read_table_rows(odd_data, kind.raw_table)
        ]
        for record, fields in decode_subscribed_records(odd_data)[0]:
            if record["topic"] == kind.topic:
                metadata = dict(
                    zip(("partition", "offset"), record["position"]),
                    CreateTime=record["sent_ms"],
                )
                rows.append((json.dumps(fields), json.dumps(metadata), None))
        folder.add(kind.raw_table, rows)

    assert_matches_sql(
        jobs.topics_to_gold(spark, odd_data, output_dir),
        "gold_daily_revenue",
        folder.path,
    )
    assert_tables_match_sql(spark, output_dir, catalog.PUBLISHED_TABLES, folder.path)

    files_before_rerun = list_table_files(output_dir)
    jobs.topics_to_gold(spark, odd_data, output_dir)
    assert list_table_files(output_dir) == files_before_rerun

    refresh_all_tables(spark, odd_data, output_dir, only=["silver_gem_purchases"])
    assert_tables_match_sql(spark, output_dir, ["silver_gem_purchases"], folder.path)


def test_landing_zone_feeds_downstream_jobs_without_raw_history(
    spark, tmp_path, output_dir
):
    folder = DataFolder(tmp_path / "data", with_raw_tables=False)
    key = avro_by_hand.frame_message(10, avro_by_hand.encode({"type": "string"}, "p"))
    for offset in (0, 1):
        record = make_topic_record(
            PURCHASES,
            offset,
            encode_message(make_event(PURCHASES, f"e{offset}", "p", "2025-01-01")),
        )
        folder.add("topic_records", [(key, *record[1:])])
        jobs.ingest_topics_to_bronze(spark, folder.path, output_dir)
        spending = jobs.stream_spending_distribution(
            spark, output_dir, str(tmp_path / "spending")
        )
    assert collect_rows(spending.select("player_segment", "total_revenue")) == [
        ("MINNOW", 1.98)
    ]
    assert collect_rows(
        Inputs(spark, str(tmp_path / "spending")).raw().select("record_key")
    ) == [("p",), ("p",)]


def test_event_model_schemas_match_producer_schemas(spark, sample_data):
    producer_registry = SchemaRegistry.load(
        Inputs(spark, sample_data("0.001")).read("schema_versions")
    )
    generated_versions = SchemaRegistry.load(build_initial_registry(spark)).versions
    assert len(generated_versions) == 2 * len(EVENT_KINDS)
    for version in generated_versions:
        assert json.dumps(version.schema) == json.dumps(
            producer_registry.find(version.subject, 1).schema
        )


def test_ingest_subscribes_to_kafka_when_given_servers(
    spark, folder, output_dir, monkeypatch
):
    """Mock the connector with a file stream that has Kafka's columns; the broker address is a placeholder."""
    folder.add(
        "topic_records",
        [
            make_topic_record(
                CHESTS, 7, encode_message(make_event(CHESTS, "e", "p", "2025-01-01"))
            )
        ],
    )
    columns = ("key", "value", "topic", "partition", "offset", "timestamp")
    connector = Mock()
    mock_options = connector.return_value.options
    mock_options.return_value.load.return_value = (
        Inputs(spark, folder.path).stream("topic_records", {}).toDF(*columns)
    )
    monkeypatch.setattr(DataStreamReader, "format", connector)

    schedule = Schedule(10, messages_per_batch=1000)
    ingested_df = jobs.ingest_topics_to_bronze(
        spark, folder.path, output_dir, schedule, kafka_servers="broker:9092"
    )

    assert collect_rows(
        ingested_df.select("table_name", "kafka_offset", "event_id")
    ) == [("raw_chest_openings", 7, "e")]
    connector.assert_called_once_with("kafka")
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": ",".join(TOPICS),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_lag_is_measured_against_kafka_when_given_servers(spark, folder, monkeypatch):
    """Mock the connector with a DataFrame that has Kafka's columns; the broker address is a placeholder."""
    folder.deliver(make_event(CHESTS, "e", "p", "2025-01-01"))
    position_exprs = f"'{CHESTS.topic}' AS topic", "0 AS partition", "id AS offset"
    kafka_df = spark.range(4).selectExpr(
        "X'' AS key", "X'' AS value", *position_exprs, "now() AS timestamp"
    )
    connector = Mock()
    connector.return_value.options.return_value.load.return_value = kafka_df
    monkeypatch.setattr(DataFrameReader, "format", connector)

    assert collect_rows(ingest_lag(spark, folder.path, "broker:9092"))[0][:6] == (
        CHESTS.topic,
        0,
        3,
        0,
        3,
        3,
    )
    connector.assert_called_once_with("kafka")
    assert (
        connector.return_value.options.call_args.kwargs["kafka.bootstrap.servers"]
        == "broker:9092"
    )


def test_only_accepted_messages_are_sent_to_kafka(spark, folder, output_dir):
    """The connector is mocked; the broker address is a placeholder."""
    valid_event = make_event(CHESTS, "sound", "p", "2025-01-01")
    folder.deliver(valid_event, make_event(CHESTS, "broken", None, "2025-01-01"))
    with patch.object(DataFrameWriter, "format", autospec=True) as connector:
        jobs.publish_events(spark, folder.path, output_dir, kafka_servers="broker:9092")

    writer, format_name = connector.call_args.args
    assert (format_name, writer._df.columns) == ("kafka", ["topic", "key", "value"])
    assert collect_rows(writer._df.drop("key")) == [
        (CHESTS.topic, encode_message(valid_event))
    ]
    assert (
        connector.return_value.mock_calls
        == call.option("kafka.bootstrap.servers", "broker:9092").save().call_list()
    )


def test_events_round_trip_through_publish_and_ingest(
    spark, sample_data, folder, output_dir, tmp_path
):
    source_dir = sample_data("0.001")
    outcomes = collect_rows(jobs.publish_events(spark, source_dir, str(tmp_path)))
    outbox = pq.read_table(
        tmp_path / "outbox" / "outcome=accepted", columns=["key", "value", "topic"]
    )
    folder.add(
        "schema_versions",
        collect_rows(Inputs(spark, source_dir).read("schema_versions")),
    )
    folder.add(
        "topic_records",
        [(*row, 0, offset, 0) for offset, row in enumerate(collect_rows(outbox))],
    )
    jobs.ingest_topics_to_bronze(spark, folder.path, output_dir)

    for kind in EVENT_KINDS:
        accepted_ids = [
            event_id
            for topic, event_id, is_accepted, *_ in outcomes
            if topic == kind.topic and is_accepted
        ]
        sent_df, received_df = (
            Tables(spark, path).events([kind], *kind.columns)
            for path in (source_dir, output_dir)
        )
        assert accepted_ids
        assert_same_rows(
            received_df,
            [row for row in collect_rows(sent_df) if row[1] in accepted_ids],
        )
