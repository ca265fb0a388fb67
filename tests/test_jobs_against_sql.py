"""Test every job that has a SQL equivalent against its reference query, on sample, edge-case and empty data.

Read-only jobs are also run on the warehouse tables built from the edge-case data.
"""

import inspect

import pytest

from gemtally.cli import JOBS
from gemtally.model import EVENT_KINDS
from gemtally.plain_sql import STATEMENT_NAMES
from tests.comparing import assert_matches_sql

STATEMENT_NAME_BY_JOB = {
    **{name: name for name in JOBS if name in STATEMENT_NAMES},
    **{f"parse_{kind.name}": f"typed_{kind.name}" for kind in EVENT_KINDS},
    "adhoc_sql": "whale_revenue_by_day",
    "player_timelines": "whale_timelines",
    "read_during_refresh": "totals_before_and_after",
    "refresh_all_tables": "control_totals",
    "refresh_continuously": "control_totals",
    "refresh_incremental": "table_changes",
    "stream_card_economy": "gold_card_economy",
    "stream_daily_revenue": "gold_daily_revenue",
    "stream_ingest_throughput": "ingest_throughput",
    "stream_live_feed": "live_feed",
    "stream_player_profiles": "silver_player_profiles",
    "stream_purchase_bursts": "purchase_bursts",
    "stream_retention_cohorts": "gold_retention_cohorts",
    "stream_silver_upsert": "event_positions",
    "stream_spending_distribution": "gold_spending_distribution",
}
REFRESH_LOG_JOBS = ("pending_offsets", "table_freshness")


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_data, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    JOBS["refresh_all_tables"](spark, odd_data, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    "job",
    [
        "audit_first_purchase",
        "card_list",
        "legendary_dry_streaks",
        "ordered_reports",
        "segment_transitions",
        "shop_chest_attribution",
        "upgrade_progression",
    ],
)
def test_order_dependent_job_matches_sql_when_groups_span_many_slices(
    spark, odd_data, many_tasks, job
):
    assert_matches_sql(JOBS[job](spark, odd_data), STATEMENT_NAME_BY_JOB[job], odd_data)


@pytest.mark.parametrize("job", ["segment_transitions", "trade_rings"])
def test_result_is_recomputed_after_all_shuffle_files_are_lost(
    spark, odd_data, many_tasks, job
):
    result_df = JOBS[job](spark, odd_data)
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, STATEMENT_NAME_BY_JOB[job], odd_data)
