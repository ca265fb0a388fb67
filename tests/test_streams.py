"""Test that streaming jobs match batch results regardless of row order, micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gemtally.model import PURCHASES
from gemtally.plans import catalog
from gemtally.sources.warehouse import Warehouse
from gemtally.streaming import jobs
from gemtally.streaming.schedule import Schedule
from tests.comparing import assert_matches_sql, assert_tables_match_sql, collect_rows
from tests.games import (
    DAY,
    MINUTE,
    at,
    make_event,
    encode_message,
    generate_deliveries,
    generate_topic_records,
    make_topic_record,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.stream_silver_upsert, "event_positions"),
        (jobs.stream_player_profiles, "silver_player_profiles"),
        (jobs.stream_daily_revenue, "gold_daily_revenue"),
        (jobs.stream_retention_cohorts, "gold_retention_cohorts"),
        (jobs.stream_card_economy, "gold_card_economy"),
        (jobs.stream_spending_distribution, "gold_spending_distribution"),
        (jobs.stream_purchase_bursts, "purchase_bursts"),
        (jobs.stream_ingest_throughput, "ingest_throughput"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, folder, output_dir, job, statement
):
    deliveries = generate_deliveries(seed=4)
    records = generate_topic_records(seed=5)
    for split_index in (0, 1):
        folder.deliver(*deliveries[split_index::2])
        folder.add("topic_records", records[split_index::2])
        result = job(spark, folder.path, output_dir)
    assert_matches_sql(result, statement, folder.path)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.stream_spending_distribution, "gold_spending_distribution"),
        (jobs.stream_purchase_bursts, "purchase_bursts"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, folder, output_dir, monkeypatch, job, statement
):
    deliveries = generate_deliveries(seed=6)
    for split_index in range(3):
        folder.deliver(*deliveries[split_index::3])
    single_file_schedule = Schedule(600, files_per_batch=1)
    original_publish = Warehouse.publish

    def crash_after_publish(self, progress):
        original_publish(self, progress)
        if any(version.patches for version in progress.versions.values()):
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Warehouse, "publish", crash_after_publish)
        job(spark, folder.path, output_dir, single_file_schedule)
    assert_matches_sql(
        job(spark, folder.path, output_dir, single_file_schedule),
        statement,
        folder.path,
    )


def test_live_feed_backfills_when_corrections_evict_events(spark, folder, output_dir):
    start = at("2025-01-06")
    folder.deliver(
        *(make_event(PURCHASES, f"old{n}", "p", start + n * MINUTE) for n in range(70))
    )
    folder.deliver(
        *(
            make_event(PURCHASES, f"new{n}", "p", start + 14 * DAY + n * MINUTE)
            for n in range(60)
        )
    )
    jobs.stream_live_feed(spark, folder.path, output_dir)
    folder.deliver(
        *(
            make_event(PURCHASES, f"new{n}", "p", None if n % 2 else 0)
            for n in range(30, 60)
        )
    )
    assert_matches_sql(
        jobs.stream_live_feed(spark, folder.path, output_dir), "live_feed", folder.path
    )


def test_reads_new_file_with_old_modification_time(spark, folder, output_dir):
    folder.add("topic_records", [make_topic_record(PURCHASES, 0, None)])
    jobs.ingest_dead_letters(spark, folder.path, output_dir)
    folder.add("topic_records", [make_topic_record(PURCHASES, 1, None)])
    os.utime(max(Path(folder.path, "topic_records.parquet").iterdir()), (1e9, 1e9))
    assert jobs.ingest_dead_letters(spark, folder.path, output_dir).count() == 2


def test_first_run_without_input_files_creates_empty_tables(spark, folder, output_dir):
    assert [
        row[2:]
        for row in collect_rows(
            jobs.refresh_continuously(spark, folder.path, output_dir)
        )
    ] == [(0, 0)] * 11


def test_stream_failure_stops_other_streams(spark, odd_data, output_dir, monkeypatch):
    original_write = Warehouse.write

    def fail_on_trades(self, table, df):
        if table.name == "silver_player_trades":
            raise OSError("made-up crash")
        return original_write(self, table, df)

    monkeypatch.setattr(Warehouse, "write", fail_on_trades)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        jobs.stream_silver_upsert(
            spark, odd_data, output_dir, Schedule(300, continuous=True)
        )
    assert spark.streams.active == []


def test_stateful_stream_leaves_session_config_unchanged(spark, odd_data):
    original_conf = spark.conf.getAll
    jobs.stream_ingest_throughput(spark, odd_data)
    assert spark.conf.getAll == original_conf


@contextmanager
def running(spark, job, data_dir, output_dir):
    """Run a job in a background thread with short trigger intervals, stopping all active streams on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job,
            spark,
            data_dir,
            output_dir,
            Schedule(0.5, continuous=True),
            gold_interval_seconds=1,
        )
        try:
            yield future
        finally:
            for query in spark.streams.active:
                query.stop()


def wait_until(job, condition):
    deadline = time.monotonic() + 180
    while not condition():
        assert not job.done(), job.result()
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_pipeline_runs_continuously_from_topics_to_gold(spark, folder, output_dir):
    def send_purchase(offset):
        purchase = make_event(PURCHASES, f"e{offset}", "p", "2025-01-07")
        folder.add(
            "topic_records",
            [make_topic_record(PURCHASES, offset, encode_message(purchase))],
        )

    def read_transaction_counts():
        warehouse = Warehouse(spark, output_dir)
        if warehouse.has(catalog.DAILY_REVENUE):
            return (
                warehouse.read(catalog.DAILY_REVENUE)
                .toArrow()["total_transactions"]
                .to_pylist()
            )

    with running(spark, jobs.topics_to_gold, folder.path, output_dir) as job:
        for offset in (0, 1):
            send_purchase(offset)
            wait_until(job, lambda: read_transaction_counts() == [offset + 1])
    assert collect_rows(job.result().select("dau", "total_revenue")) == [(1, 1.98)]


def test_continuous_refresh_processes_new_deliveries_until_stopped(
    spark, folder, output_dir
):
    def is_up_to_date_after(batch_id):
        progress_reports = [
            report for query in spark.streams.active for report in query.recentProgress
        ]
        if not any(
            report.batchId == batch_id and report.numInputRows
            for report in progress_reports
        ):
            return False
        progress = Warehouse(spark, output_dir).progress
        return progress.in_step and not progress.pending

    folder.deliver(make_event(PURCHASES, "a", "p", "2025-01-14", usd_price=30.0))
    with running(spark, jobs.refresh_continuously, folder.path, output_dir) as job:
        wait_until(job, lambda: is_up_to_date_after(0))
        folder.deliver(make_event(PURCHASES, "b", "p", "2025-01-07", usd_price=30.0))
        wait_until(job, lambda: is_up_to_date_after(1))
        assert_tables_match_sql(
            spark, output_dir, catalog.PUBLISHED_TABLES, folder.path
        )
    assert_matches_sql(job.result(), "control_totals", folder.path)
