"""Test that compaction and streaming reads of the landing zone neither lose nor duplicate rows."""

import json
import time

import pytest

from gemtally.model import PURCHASES
from gemtally.sources.compaction import compact
from gemtally.sources.files import CommitLog
from gemtally.sources.inputs import Inputs
from gemtally.sources.landing import LandingZone
from gemtally.streaming import arrivals
from gemtally.streaming.arrivals import start_raw_streams
from gemtally.streaming.jobs import compact_raw_tables
from gemtally.streaming.schedule import Schedule, start
from tests.comparing import assert_same_rows, collect_rows

RAW_TABLE = PURCHASES.raw_table


def make_raw_rows(*offsets):
    """Build synthetic raw rows, with null content at odd offsets."""
    return [
        (None if n % 2 else '"é"', json.dumps({"partition": 0, "offset": n}), "p")
        for n in offsets
    ]


def append_to_landing_zone(zone, *offsets):
    df = zone.spark.createDataFrame(
        make_raw_rows(*offsets),
        "record_content STRING, record_metadata STRING, key STRING",
    )
    zone.append(
        df.withColumnRenamed("key", "record_key")
        .coalesce(1)
        .selectExpr("*", f"'{RAW_TABLE}' AS table_name")
    )


def read_landed_rows(zone):
    return LandingZone(zone.spark, zone.root).read_raw(RAW_TABLE)


@pytest.fixture
def zone(spark, output_dir):
    landing_zone = LandingZone(spark, output_dir).create()
    for offsets in ((0, 0, 1), (2,), (2, 3)):
        append_to_landing_zone(landing_zone, *offsets)
    return landing_zone


def test_compaction_preserves_existing_and_concurrently_appended_rows(spark, zone):
    snapshot_df = read_landed_rows(zone)
    compactor = LandingZone(spark, zone.root)
    append_to_landing_zone(zone, 4)
    report = collect_rows(compact(compactor))
    assert (
        report[0] == (RAW_TABLE, 6, 4, 16, 3, 1)
        and [row[1:] for row in report[1:]] == [(0, 0, 0, 0, 0)] * 3
    )
    assert_same_rows(snapshot_df, make_raw_rows(0, 0, 1, 2, 2, 3))

    append_to_landing_zone(zone, 5)
    for files_before in (3, 1):
        assert collect_rows(compact_raw_tables(spark, zone.root))[0] == (
            RAW_TABLE,
            8,
            6,
            20,
            files_before,
            1,
        )
        assert_same_rows(read_landed_rows(zone), make_raw_rows(0, 0, 1, 2, 2, 3, 4, 5))


def test_compaction_skips_files_whose_combined_size_exceeds_target(spark, zone):
    assert collect_rows(compact_raw_tables(spark, zone.root, target_bytes=100))[0][
        -2:
    ] == (3, 3)


def test_interrupted_compaction_leaves_table_unchanged(spark, zone, monkeypatch):
    def fail_commit(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "commit", fail_commit)
        compact_raw_tables(spark, zone.root)
    assert_same_rows(read_landed_rows(zone), make_raw_rows(0, 0, 1, 2, 2, 3))
    assert collect_rows(compact_raw_tables(spark, zone.root))[0] == (
        RAW_TABLE,
        6,
        4,
        16,
        3,
        1,
    )


def test_stream_reads_only_new_batches_even_after_compaction(spark, zone, tmp_path):
    def read_new_batches(job):
        batches = []
        for query in start_raw_streams(
            Inputs(spark, zone.root),
            [PURCHASES],
            batches.append,
            Schedule(1),
            str(tmp_path),
            job,
        ):
            query.awaitTermination()
        return [(len(batch_df.inputFiles()), batch_df.count()) for batch_df in batches]

    assert read_new_batches("early") == [(3, 6)]
    assert read_new_batches("early") == []
    append_to_landing_zone(zone, 4)
    compact_raw_tables(spark, zone.root)
    append_to_landing_zone(LandingZone(spark, zone.root), 5)
    assert read_new_batches("early") == [(2, 2)]
    assert read_new_batches("late") == [(2, 8)]


def test_backfill_precedes_landed_batches_even_when_delayed(
    spark, zone, folder, tmp_path, monkeypatch
):
    def start_with_delayed_backfill(stream, write_batch, schedule, root, job):
        def write_with_delay(batch_df, batch_id):
            time.sleep(4)
            write_batch(batch_df, batch_id)

        return start(
            stream,
            write_with_delay if job == "both" else write_batch,
            schedule,
            root,
            job,
        )

    def record_batch_size(batch_df):
        batch_sizes.append(batch_df.count())

    monkeypatch.setattr(arrivals, "start", start_with_delayed_backfill)
    folder.add(RAW_TABLE, make_raw_rows(*range(10, 30)))
    inputs = Inputs.feeding(spark, folder.path, zone.root)
    batch_sizes = []
    for query in list(
        start_raw_streams(
            inputs, [PURCHASES], record_batch_size, Schedule(1), str(tmp_path), "both"
        )
    ):
        query.awaitTermination()
    assert batch_sizes == [20, 6]
