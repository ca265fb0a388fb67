"""Batch jobs that write silver and gold tables, plus views of intermediate results.

Jobs that take an ``output_dir`` read the raw tables in ``data_dir`` and write to the warehouse at ``output_dir``, which
defaults to a new folder under ``spark.checkpoint.dir``. The returned DataFrame is read back from that warehouse.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gemtally.functions.sql import union_all
from gemtally.model import (
    CHESTS,
    DEFAULT_CUT_OFF,
    EVENT_KINDS,
    LINEAGE_COLUMNS,
    PURCHASES,
    TRADES,
    UPGRADES,
    EventKind,
    EventSelection,
)
from gemtally.operators.deliveries import split_by_send_time, with_lineage
from gemtally.plans import catalog, gold
from gemtally.plans.catalog import DerivedTable, EventTable
from gemtally.plans.change_feed import get_completed_refreshes, read_change_feed
from gemtally.plans.changes import (
    merge_and_count_changes,
    revenue_movements,
    read_silver_changes,
)
from gemtally.plans.coverage import filter_unprocessed_rows
from gemtally.plans.history import read_table_as_of
from gemtally.plans.incremental import apply_increment, restate
from gemtally.plans.rebuild import (
    compute_control_total,
    control_totals,
    rebuild,
    rebuild_single_table,
)
from gemtally.plans.tables import Tables
from gemtally.sources.inputs import Inputs
from gemtally.sources.scratch import checkpointed, set_aside
from gemtally.sources.warehouse import Warehouse

# Default batch start dates for ``refresh_change_feed``.
BATCH_CUTOFFS = (date(2025, 3, 14), date(2025, 3, 16))


def _build_and_read_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: EventTable | DerivedTable,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    rebuild_single_table(
        warehouse, table, Inputs.feeding(spark, data_dir, warehouse.root).raw()
    )
    return warehouse.read(table)


def silver_gem_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest delivery of each gem purchase to a typed table."""
    return _build_and_read_table(
        spark, data_dir, output_dir, catalog.SILVER_EVENTS[PURCHASES]
    )


def silver_card_upgrades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest delivery of each card upgrade to a typed table."""
    return _build_and_read_table(
        spark, data_dir, output_dir, catalog.SILVER_EVENTS[UPGRADES]
    )


def silver_chest_openings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest delivery of each chest opening to a typed table, keeping card drops nested."""
    return _build_and_read_table(
        spark, data_dir, output_dir, catalog.SILVER_EVENTS[CHESTS]
    )


def silver_player_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest delivery of each trade to a typed table."""
    return _build_and_read_table(
        spark, data_dir, output_dir, catalog.SILVER_EVENTS[TRADES]
    )


def silver_chest_cards_flattened(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write chest openings flattened to one row per card drop."""
    return _build_and_read_table(spark, data_dir, output_dir, catalog.CARD_DROPS)


def silver_player_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each player's activity, lifetime spend and spending segment."""
    return _build_and_read_table(spark, data_dir, output_dir, catalog.PROFILES)


def gold_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily active users, revenue, ARPDAU and payer conversion rate."""
    return _build_and_read_table(spark, data_dir, output_dir, catalog.DAILY_REVENUE)


def gold_retention_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write day 1, 7, 10 and 30 retention for player cohorts defined by first active date."""
    return _build_and_read_table(spark, data_dir, output_dir, catalog.RETENTION)


def gold_ltv_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lifetime value to date, activity and purchase size per spending segment."""
    return _build_and_read_table(spark, data_dir, output_dir, catalog.LTV)


def gold_card_economy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily demand (upgrades and trades) and supply (chest drops) per card."""
    return _build_and_read_table(spark, data_dir, output_dir, catalog.CARD_ECONOMY)


def gold_spending_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily purchases, buyers, revenue and promotion usage per spending segment."""
    return _build_and_read_table(spark, data_dir, output_dir, catalog.SPENDING)


def refresh_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Rebuild all silver and gold tables, or those in ``only`` and their inputs, and return control totals."""
    plan = (
        catalog.build_refresh_plan(map(catalog.published_table, only))
        if only
        else catalog.FULL_PLAN
    )
    warehouse = Warehouse(spark, output_dir)
    rebuild(
        warehouse, plan, Inputs.feeding(spark, data_dir, warehouse.root).raw(plan.kinds)
    )
    return control_totals(warehouse, plan)


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Merge deliveries sent on or after ``cut_off`` into all tables and return change counts per table.

    If the silver event tables are missing, the warehouse is first bootstrapped from the earlier deliveries.
    """
    warehouse = Warehouse(spark, output_dir)
    with _prepare_increment(warehouse, data_dir, cut_off) as increment_df:
        return merge_and_count_changes(warehouse, catalog.FULL_PLAN, increment_df)


def refresh_pending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all unprocessed raw rows, regardless of age, and return change counts per table.

    The warehouse tracks its processed offsets, so this needs no cutoff date or streaming checkpoint and also picks up
    backfills. If the silver event tables are missing, it is first bootstrapped from all raw rows, leaving none pending.
    """
    warehouse = Warehouse(spark, output_dir)
    plan = catalog.FULL_PLAN
    raw_df = Inputs.feeding(spark, data_dir, warehouse.root).raw()
    _complete(warehouse, raw_df)
    return merge_and_count_changes(
        warehouse, plan, checkpointed(filter_unprocessed_rows(warehouse, plan, raw_df))
    )


def read_during_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Refresh like ``refresh_incremental`` and return control totals from readers opened before and after the refresh.

    Each reader sees a consistent snapshot of the version it opened for at least ``spark.gemtally.keepReplacedSeconds``.
    """
    warehouse = Warehouse(spark, output_dir)

    def open_readers(phase: str) -> list[DataFrame]:
        tables = Tables(spark, warehouse.root)
        label_expr = f"'{phase}' AS opened"
        return [
            compute_control_total(table, tables.table(name), label_expr)
            for name, table in catalog.PUBLISHED_TABLES.items()
        ]

    with _prepare_increment(warehouse, data_dir, cut_off) as increment_df:
        before_dfs = open_readers("before")
        apply_increment(warehouse, catalog.FULL_PLAN, increment_df)
    return union_all([*before_dfs, *open_readers("after")])


def refresh_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Refresh all tables in batches and return the events that each refresh inserted or retracted.

    Deliveries are batched by send time, with a batch starting at each of the ``cut_offs``. If the silver event tables
    are missing, the warehouse is first bootstrapped from deliveries sent before the earliest cutoff. The changes are
    persisted with all silver columns and can be read by refresh number with ``event_changes``.
    """
    warehouse = _refresh_in_batches(spark, data_dir, output_dir, cut_offs)
    changes_df = read_silver_changes(
        warehouse,
        EventSelection(
            EVENT_KINDS, ("event_id", "event_timestamp", "player_id", *LINEAGE_COLUMNS)
        ),
    )
    leading_cols = ["refresh_number", "event_kind", "event_id", "change_sign"]
    return changes_df.select(*leading_cols, *changes_df.drop(*leading_cols).columns)


def event_changes(
    spark: SparkSession,
    data_dir: str,
    kind: str = PURCHASES.name,
    first: int = 1,
    last: int | None = None,
) -> DataFrame:
    """Return the full silver rows of one event kind inserted or retracted by refreshes ``first`` through ``last``."""
    warehouse = Warehouse(spark, data_dir)
    return read_change_feed(
        warehouse,
        catalog.published_table(f"silver_{kind}"),
        get_completed_refreshes(warehouse, first, last),
    )


def revenue_restatements(
    spark: SparkSession, data_dir: str, first: int = 1, last: int | None = None
) -> DataFrame:
    """Return the revenue change per refresh and date, broken down by cause."""
    selection = EventSelection(
        (PURCHASES,), ("event_id", "event_timestamp", "usd_price")
    )
    return revenue_movements(
        read_silver_changes(Warehouse(spark, data_dir), selection, first, last)
    )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    name: str = catalog.DAILY_REVENUE.name,
    refresh: int = 0,
) -> DataFrame:
    """Return a silver or gold table as of an earlier refresh, to reproduce previously published metrics.

    Refresh 0 is the initial build.
    """
    return read_table_as_of(
        Warehouse(spark, data_dir), catalog.published_table(name), refresh
    )


def _refresh_in_batches(
    spark: SparkSession, data_dir: str, root: str | None, cut_offs: Sequence[date]
) -> Warehouse:
    warehouse, (start_date, *end_dates) = Warehouse(spark, root), sorted(cut_offs)
    with _prepare_increment(warehouse, data_dir, start_date) as remaining_df:
        for refresh_number, end_date in enumerate([*end_dates, None], 1):
            batch_df, remaining_df = (
                split_by_send_time(remaining_df, end_date)
                if end_date
                else (remaining_df, None)
            )
            apply_increment(
                warehouse, catalog.FULL_PLAN, batch_df, number=refresh_number
            )
    return warehouse


@contextmanager
def _prepare_increment(
    warehouse: Warehouse, data_dir: str, cut_off: date
) -> Iterator[DataFrame]:
    """Ensure that all target tables exist, then yield the deliveries sent on or after ``cut_off``."""
    raw_df = with_lineage(
        Inputs.feeding(warehouse.spark, data_dir, warehouse.root).raw()
    )
    history_df, increment_df = split_by_send_time(raw_df, cut_off)
    _complete(warehouse, history_df)
    # Filtering by send time scans all raw rows, so materialize the result once. The matches are in the newest few files.
    with set_aside(increment_df) as materialized_df:
        yield materialized_df


def _complete(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Ensure that all tables exist, building them from the stored silver events or, failing that, from ``raw_df``."""
    if warehouse.has(*catalog.FULL_PLAN.event_tables):
        restate(warehouse, catalog.FULL_PLAN)
    else:
        rebuild(warehouse, catalog.FULL_PLAN, raw_df)


def _parse_deliveries(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .deliveries([kind], *kind.columns, *LINEAGE_COLUMNS)
        .drop("event_kind")
    )


def parse_gem_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase deliveries with typed columns, including duplicates and superseded versions."""
    return _parse_deliveries(spark, data_dir, PURCHASES)


def parse_card_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upgrade deliveries with typed columns, including duplicates and superseded versions."""
    return _parse_deliveries(spark, data_dir, UPGRADES)


def parse_chest_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chest deliveries with typed columns, including duplicates and superseded versions."""
    return _parse_deliveries(spark, data_dir, CHESTS)


def parse_player_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trade deliveries with typed columns, including duplicates and superseded versions."""
    return _parse_deliveries(spark, data_dir, TRADES)


def player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and spend per player and date, the aggregate that feeds profiles, daily revenue and retention."""
    return Tables(spark, data_dir).read(catalog.PLAYER_DAYS)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's active dates with the days since their cohort date, for drilling into retention metrics."""
    activity_df = gold.build_cohort_activity(
        Tables(spark, data_dir).read(catalog.PLAYER_DAYS)
    )
    return activity_df.selectExpr(
        "player_id", "cohort_date", "activity_date", "day_number"
    )


def upgrade_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upgrade count, gold spent and average level reached per card, date and rarity."""
    return gold.aggregate_upgrade_demand(
        Tables(spark, data_dir).read(catalog.CARD_UPGRADES)
    )


def trade_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of trade requests and completed trades per requested card and date."""
    return gold.aggregate_trade_demand(
        Tables(spark, data_dir).read(catalog.CARD_REQUESTS)
    )


def chest_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies dropped from chests per card and date."""
    return gold.aggregate_chest_supply(
        Tables(spark, data_dir).read(catalog.CARD_SUPPLY)
    )
