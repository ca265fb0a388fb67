"""Tests for the physical plan properties that determine job performance on large and skewed data."""

import re

import pytest

from gemtally.cli import JOBS
from gemtally.model import CHESTS, EVENT_KINDS, PURCHASES
from gemtally.plans import catalog
from gemtally.plans.tables import Tables
from gemtally.reports import jobs as report_jobs
from gemtally.sources import inputs
from gemtally.sources.warehouse import Warehouse
from gemtally.streaming import monitors


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "raw_tables"),
    [
        ("adhoc_sql", 2),
        ("audit_card_catalog", 3),
        ("audit_event_fields", 4),
        ("audit_first_purchase", 1),
        ("card_exchange_rates", 1),
        ("cohort_curves", 4),
        ("conversion_funnel", 4),
        ("event_lateness", 4),
        ("late_event_restatement", 4),
        ("legendary_dry_streaks", 1),
        ("live_feed", 4),
        ("play_sessions", 4),
        ("player_card_ledger", 3),
        ("promotion_performance", 1),
        ("redelivery_report", 4),
        ("revenue_concentration", 1),
        ("rolling_active_users", 4),
        ("segment_transitions", 1),
        ("shop_chest_attribution", 2),
        ("table_freshness", 4),
        ("top_card_imbalances", 3),
        ("upgrade_progression", 1),
    ],
)
def test_job_scans_each_raw_table_once_without_python_udfs(
    spark, odd_data, job, raw_tables
):
    plan = get_executed_plan(JOBS[job](spark, odd_data))
    assert len(re.findall(r"FileScan parquet \[record_", plan)) == raw_tables
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert not re.search(r"- Filter .*from_json", plan)


def test_event_ids_are_partially_deduplicated_before_shuffle(spark, odd_data):
    plan = get_executed_plan(Tables(spark, odd_data).events(EVENT_KINDS, "player_id"))
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert plan.count("Exchange") == 1


def test_only_required_json_fields_are_parsed(spark, odd_data):
    assert "cards_received" not in get_executed_plan(
        Tables(spark, odd_data).read(catalog.DAILY_REVENUE)
    )
    assert "record_content" not in get_executed_plan(
        JOBS["offset_gaps"](spark, odd_data)
    )


def test_lookup_tables_are_broadcast_only_within_size_limit(
    spark, odd_data, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in get_executed_plan(
        JOBS["audit_package_prices"](spark, odd_data)
    )
    monkeypatch.setattr(inputs, "MAX_LOOKUP_BYTES", 10)
    assert "Broadcast" not in get_executed_plan(
        JOBS["audit_package_prices"](spark, odd_data)
    )


def test_reading_selected_weeks_prunes_other_partitions(spark, odd_data, output_dir):
    JOBS["silver_chest_openings"](spark, odd_data, output_dir)
    week_df = Warehouse(spark, output_dir).read(
        catalog.SILVER_EVENTS[CHESTS], ["2025-02-10"]
    )
    assert {path.split("/")[-2] for path in week_df.inputFiles()} == {
        "period=2025-02-10"
    }


def test_restatement_report_shuffles_events_once(spark, odd_data):
    assert (
        get_executed_plan(JOBS["late_event_restatement"](spark, odd_data)).count(
            "hashpartitioning(event_id"
        )
        == 1
    )


def test_funnel_deduplicates_timestamps_before_shuffle_without_collecting_them(
    spark, odd_data
):
    plan = get_executed_plan(JOBS["conversion_funnel"](spark, odd_data))
    assert "collect_" not in plan
    assert re.search(
        r"hashpartitioning\(player_id#\d+, event_kind#\d+, event_timestamp.*\n.*HashAggregate",
        plan,
    )


def test_layer_counts_checkpoint_at_most_one_row_per_kind_and_date(
    spark, odd_data, monkeypatch
):
    checkpoint_row_counts = []
    monkeypatch.setattr(
        report_jobs,
        "checkpointed",
        lambda df: checkpoint_row_counts.append(df.count()) or df,
    )
    date_count = (
        JOBS["layer_row_counts"](spark, odd_data)
        .filter("layer = 'Gold'")
        .first()["row_count"]
    )
    assert 0 < sum(checkpoint_row_counts) <= len(EVENT_KINDS) * date_count


def test_purchase_bursts_are_partially_aggregated_without_python_udfs(spark, odd_data):
    deliveries_df = Tables(spark, odd_data).deliveries(
        [PURCHASES], "event_id", "player_id", "event_timestamp"
    )
    plan = get_executed_plan(
        monitors.purchase_bursts(monitors.assign_purchase_slots(deliveries_df))
    )
    assert not re.search("Python|Arrow", plan)
    assert re.search(
        r"Exchange hashpartitioning\(player_id#\d+, event_id#\d+, slot.*\n.*HashAggregate",
        plan,
    )
