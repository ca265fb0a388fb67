"""Tests for concurrent jobs on one landing zone and its progress reports. Malformed messages and addresses are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader

from gemtally.audits.jobs import dead_letter_causes, ingest_lag, ingest_status
from gemtally.model import CHESTS, PURCHASES
from gemtally.sources import files, landing, topics
from gemtally.sources.compaction import compact
from gemtally.sources.files import CommitLog, DoubleBufferedState, CommitConflictError
from gemtally.sources.inputs import Inputs
from gemtally.sources.landing import LandingZone
from gemtally.streaming import jobs
from gemtally.streaming.ingest import ingest_batch, landed_messages, replay
from tests.comparing import assert_same_rows, collect_rows
from tests.games import make_event, encode_message, make_topic_record

# Topic offsets by message type: valid, unregistered schema, malformed, and truncated with an unregistered schema.
# Purchases are encoded with a schema that is registered late.
SOUND = (0, 1, 5, 6, 9, 20)
EARLY = (2, 7)
BROKEN = (3, 10)
EARLY_AND_CUT = (4,)


class SharedLandingHarness:
    """Run jobs against a single-partition topic, each with its own view of a shared landing zone."""

    def __init__(self, spark, folder, root):
        chest, purchase = (
            encode_message(make_event(kind, "e", "p", "2025-01-01"))
            for kind in (CHESTS, PURCHASES)
        )
        payloads = (
            (SOUND, chest),
            (EARLY, purchase),
            (BROKEN, b"?"),
            (EARLY_AND_CUT, purchase[:-3]),
        )
        folder.add(
            "topic_records",
            [
                make_topic_record(CHESTS, offset, payload)
                for offsets, payload in payloads
                for offset in offsets
            ],
        )
        self.spark = spark
        self.root = root
        self.inputs = Inputs.feeding(spark, folder.path, root)
        self.schemas = self.inputs.read("schema_versions")

    def zone(self):
        return LandingZone(self.spark, self.root).create()

    def ingest(self, first_offset, last_offset, zone=None):
        records_df = self.inputs.read("topic_records").filter(
            f"kafka_offset BETWEEN {first_offset} AND {last_offset}"
        )
        ingest_batch(
            zone or self.zone(), records_df, self.schemas.filter("schema_id != 0")
        )

    def replay(self, zone=None):
        return replay(zone or self.zone(), self.schemas)

    def overtaken_by(self, competing_job):
        """Return a landing zone that simulates a race by running `competing_job` just before its first commit."""
        zone = self.zone()
        original_commit = zone.commit
        pending_jobs = [competing_job]

        def delayed_commit(change):
            while pending_jobs:
                pending_jobs.pop()()
            original_commit(change)

        zone.commit = delayed_commit
        return zone

    def landed_and_dead(self):
        zone = self.zone()
        stored_dfs = (landed_messages(zone), zone.dead_letters())
        landed_offsets, dead_letter_offsets = (
            sorted(offset for (offset,) in collect_rows(df.select("kafka_offset")))
            for df in stored_dfs
        )
        (progress,) = zone.state.progress.values()
        assert progress[2:] == (
            max(landed_offsets + dead_letter_offsets),
            max(landed_offsets),
            len(landed_offsets),
            len(dead_letter_offsets),
        )
        return landed_offsets, dead_letter_offsets


@pytest.fixture
def site(spark, folder, output_dir):
    return SharedLandingHarness(spark, folder, output_dir)


def test_concurrent_commits_are_not_lost(spark, tmp_path):
    def commit_with_retry(name):
        log = CommitLog(spark, str(tmp_path))
        while not log.commit(log.content | {name: log.number}):
            pass

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(commit_with_retry, "abcdefghijk"))
    assert sorted(CommitLog(spark, str(tmp_path)).content.values()) == list(range(11))


def test_hadoop_rename_fails_if_target_exists(spark, tmp_path):
    for name in ("first", "second"):
        files.write_note(spark, f"{tmp_path}/{name}", {"by": name})
    _, target = files._resolve_hadoop_path(spark, f"{tmp_path}/note")
    files._rename_if_absent(
        spark, *files._resolve_hadoop_path(spark, f"{tmp_path}/first"), target
    )
    with pytest.raises(FileExistsError):
        files._rename_if_absent(
            spark, *files._resolve_hadoop_path(spark, f"{tmp_path}/second"), target
        )
    assert files.read_json_file(spark, f"{tmp_path}/note") == {"by": "first"}


def test_stream_reads_rows_exactly_once_during_concurrent_ingest_and_replay(
    spark, site, tmp_path
):
    def run_export():
        report_df = jobs.export_raw_tables(spark, site.root, str(tmp_path / "export"))
        return report_df.drop("topic", "kafka_partition")

    site.ingest(0, 4)
    run_export()
    site.replay(site.overtaken_by(lambda: site.ingest(5, 7)))
    assert site.landed_and_dead() == ([0, 1, 2, 5, 6], [3, 4, 7])

    site.ingest(8, 20, site.overtaken_by(site.replay))
    expected = [(offset, "ingested", None, 1, 1) for offset in SOUND] + [
        (offset, "replayed", None, 1, 1) for offset in EARLY
    ]
    expected += [(offset, "dead", "bad_frame", 0, 0) for offset in BROKEN] + [
        (4, "dead", "bad_body", 0, 0)
    ]
    assert_same_rows(run_export(), expected)


def test_concurrent_ingests_or_replays_do_not_duplicate_messages(site):
    site.ingest(0, 7, site.overtaken_by(lambda: site.ingest(1, 5)))
    site.replay(site.overtaken_by(site.replay))
    assert site.landed_and_dead() == ([0, 1, 2, 5, 6, 7], [3, 4])


def test_job_fails_without_committing_when_retries_are_exhausted(site, monkeypatch):
    monkeypatch.setattr(landing, "MAX_ATTEMPTS", 1)
    with pytest.raises(CommitConflictError):
        site.ingest(0, 1, site.overtaken_by(lambda: site.ingest(0, 0)))
    assert site.landed_and_dead() == ([0], [])


def test_export_crash_before_saving_position_produces_no_duplicates(
    spark, site, tmp_path, monkeypatch
):
    original_save = DoubleBufferedState.save

    def fail_on_final_save(self, content):
        if "reading" not in content:
            raise OSError("made-up crash")
        original_save(self, content)

    site.ingest(0, 0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(DoubleBufferedState, "save", fail_on_final_save)
        jobs.export_raw_tables(spark, site.root, str(tmp_path / "export"))
    site.ingest(1, 1)
    counts_df = jobs.export_raw_tables(
        spark, site.root, str(tmp_path / "export")
    ).select("kafka_offset", "streamed_rows")
    assert_same_rows(counts_df, [(0, 1), (1, 1)])


def test_only_nonempty_dead_letter_folders_are_tracked_and_compaction_preserves_counts(
    site,
):
    zone = site.zone()
    for first_offset, last_offset, expected_folder_count in (
        (0, 1, 0),
        (2, 3, 1),
        (5, 6, 1),
        (9, 10, 2),
    ):
        site.ingest(first_offset, last_offset, zone)
        assert len(zone.state.letter_folders) == expected_folder_count
    compact(site.zone())
    assert len(site.zone().dead_letters().inputFiles()) == 1
    assert site.landed_and_dead() == ([0, 1, 5, 6, 9], [2, 3, 10])

    site.ingest(0, 10, zone)
    assert site.landed_and_dead() == ([0, 1, 5, 6, 9], [2, 3, 4, 7, 10])
    compact(site.overtaken_by(site.replay))
    assert site.landed_and_dead() == ([0, 1, 2, 5, 6, 7, 9], [3, 4, 10])


def test_dead_letter_causes_flag_replayable_messages(spark, site, folder):
    def get_causes():
        causes_df = dead_letter_causes(spark, site.root)
        return causes_df.select(
            "reason", "schema_id", "messages", "last_sent_at", "worth_replaying"
        )

    assert collect_rows(dead_letter_causes(spark, folder.path)) == []
    site.ingest(0, 20)
    sent_at = datetime(2025, 4, 1)
    assert_same_rows(
        get_causes(),
        [
            ("bad_frame", None, 2, sent_at, False),
            ("unknown_schema", 0, 3, sent_at, True),
        ],
    )
    site.replay()
    assert_same_rows(
        get_causes(),
        [("bad_frame", None, 2, sent_at, False), ("bad_body", 0, 1, sent_at, False)],
    )


@pytest.mark.parametrize("pushed", [0, 64], ids=["joined", "pushed down"])
def test_status_and_lag_are_derived_from_recorded_progress(
    spark, site, folder, monkeypatch, pushed
):
    monkeypatch.setattr(topics, "_PUSHED_PARTITIONS", pushed)
    site.ingest(0, 10)
    folder.add(
        "topic_records",
        [make_topic_record(PURCHASES, offset, None) for offset in (30, 34)],
    )
    status_df = ingest_status(spark, site.root)
    lag_df = ingest_lag(spark, site.root).drop("oldest_pending_at")
    assert_same_rows(
        status_df,
        [(CHESTS.topic, 0, 11, 21, 10, 5, 5), (PURCHASES.topic, 0, None, 35, 5, 0, 0)],
    )
    assert_same_rows(
        lag_df, [(CHESTS.topic, 0, 20, 9, 11, 2), (PURCHASES.topic, 0, 34, None, 35, 2)]
    )
    assert all(
        "topic_records" in path for path in status_df.inputFiles() + lag_df.inputFiles()
    )


@pytest.fixture
def kafka_client(monkeypatch):
    """Mock the Kafka consumer. The chest topic has two partitions; the second's earliest offsets have expired."""
    consumer = Mock()
    partitions = [
        SimpleNamespace(partition=lambda: 0),
        SimpleNamespace(partition=lambda: 1),
    ]
    consumer.partitionsFor.side_effect = lambda topic: (
        partitions if topic == CHESTS.topic else []
    )
    consumer.beginningOffsets.return_value = {
        (CHESTS.topic, 0): 0,
        (CHESTS.topic, 1): 70,
    }
    consumer.endOffsets.return_value = {(CHESTS.topic, 0): 50, (CHESTS.topic, 1): 75}
    fake_classes = dict(
        KafkaConsumer=lambda *_: consumer,
        TopicPartition=lambda *key: key,
        ByteArrayDeserializer=object,
    )
    monkeypatch.setattr(
        topics, "_kafka_class", lambda _, name: fake_classes[name.rpartition(".")[2]]
    )
    return consumer


def test_status_queries_kafka_end_offsets_and_lag_reads_from_landed_offsets(
    spark, site, kafka_client, monkeypatch
):
    site.ingest(0, 10)
    mock_format = Mock()
    kafka_df = site.inputs.read("topic_records").toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    mock_format.return_value.options.return_value.load.return_value = kafka_df.filter(
        "offset >= 9"
    )
    monkeypatch.setattr(DataFrameReader, "format", mock_format)

    expected = [
        (CHESTS.topic, 0, 11, 50, 39, 5, 5),
        (CHESTS.topic, 1, None, 75, 5, 0, 0),
    ]
    assert_same_rows(ingest_status(spark, site.root, "broker:9092"), expected)
    mock_format.assert_not_called()
    kafka_client.close.assert_called_once()

    assert collect_rows(ingest_lag(spark, site.root, "broker:9092"))[0][:6] == (
        CHESTS.topic,
        0,
        20,
        9,
        11,
        2,
    )
    starting_offsets = mock_format.return_value.options.call_args.kwargs[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {CHESTS.topic: {"0": 9, "1": 70}}
