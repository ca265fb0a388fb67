"""Job entry points for the audits.

``data_dir`` is either a warehouse, whose stored tables are read, or a data folder, from which the tables are derived.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gemtally.audits import (
    deliveries,
    freshness,
    landed,
    payloads,
    refreshes,
    rules,
    storage,
    trends,
)
from gemtally.functions.sql import union_all
from gemtally.model import (
    CHESTS,
    DEFAULT_CUT_OFF,
    EVENT_KINDS,
    LINEAGE_COLUMNS,
    PURCHASES,
    TRADES,
    UPGRADES,
    EventSelection,
)
from gemtally.operators.offsets import (
    PARTITION_COLUMNS,
    compute_offset_ranges,
    get_raw_positions,
)
from gemtally.plans import catalog
from gemtally.plans.coverage import filter_unprocessed_rows
from gemtally.plans.tables import Tables
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import Warehouse

DEFAULT_REPORT_TIME = datetime(2025, 3, 17)


def audit_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw message: required fields, types, enum symbols and level bounds."""
    return payloads.field_problems(Tables(spark, data_dir).inputs.raw())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in raw payloads, including those that the silver layer ignores."""
    return payloads.field_drift(Tables(spark, data_dir).inputs.raw())


def audit_upgrade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upgrades that skip levels or whose gold or card cost does not match the cost table."""
    tables = Tables(spark, data_dir)
    upgrades = tables.events(
        [UPGRADES],
        "event_id",
        "card_rarity",
        "previous_level",
        "new_level",
        "gold_cost",
        "cards_consumed",
    )
    return rules.check_upgrade_costs(upgrades, tables.inputs.lookup("upgrade_costs"))


def audit_package_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases with an unknown package, or whose gem amount or price does not match the price list."""
    tables = Tables(spark, data_dir)
    purchases = tables.events(
        [PURCHASES], "event_id", "gem_package_id", "gem_amount", "usd_price"
    )
    return rules.check_package_prices(purchases, tables.inputs.lookup("gem_packages"))


def audit_chest_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chests whose drop count, gold, quantities or legendary flag violate the game rules."""
    tables = Tables(spark, data_dir)
    columns = (
        "event_id",
        "chest_type",
        "cards_received_raw",
        "gold_received",
        "contained_legendary",
    )
    chests = tables.read(
        EventSelection((CHESTS,), columns, drop_fields=("card_rarity", "quantity"))
    )
    return rules.check_chest_contents(chests, tables.inputs.lookup("chest_rules"))


def audit_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chest type's observed rarity distribution with its published drop rates."""
    tables = Tables(spark, data_dir)
    return rules.compare_drop_rates(
        tables.drops("chest_type", "card_rarity"), tables.inputs.read("drop_rates")
    )


def audit_card_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that reference a card missing from the catalog or report the wrong rarity for a card."""
    tables = Tables(spark, data_dir)
    upgrades = tables.events([UPGRADES], "event_id", "card_id", "card_rarity")
    trades = tables.events(
        [TRADES],
        "event_id",
        "offered_card_id",
        "offered_card_rarity",
        "requested_card_id",
        "requested_card_rarity",
    )
    drops = tables.drops("event_id", "card_id", "card_rarity")
    return rules.check_card_catalog(
        upgrades, drops, trades, tables.inputs.lookup("card_catalog")
    )


def audit_trade_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose counterparty is inconsistent with their status, or whose quantities are out of bounds."""
    card_columns = (
        "offered_card_rarity",
        "offered_card_quantity",
        "requested_card_rarity",
        "requested_card_quantity",
    )
    trades = Tables(spark, data_dir).events(
        [TRADES], "event_id", "trade_status", "counterparty_player_id", *card_columns
    )
    return rules.check_trade_rules(trades)


def audit_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the first-purchase flag is set on exactly each player's first purchase in send order."""
    columns = ("event_id", "player_id", "is_first_purchase", *LINEAGE_COLUMNS)
    return rules.check_first_purchase_flags(
        Tables(spark, data_dir).events([PURCHASES], *columns)
    )


def audit_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event kind's share with the expected distribution to detect a missing stream or volume spike."""
    return rules.compare_event_mix(Tables(spark, data_dir).events(EVENT_KINDS))


def audit_drop_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly goodness-of-fit test of each chest type's drops against its published drop rates."""
    tables = Tables(spark, data_dir)
    drops = tables.drops("event_timestamp", "chest_type", "card_rarity")
    return trends.compute_drop_rate_fit(drops, tables.inputs.read("drop_rates"))


def enum_mix_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly distribution drift in enum fields such as platform, payment method and chest type."""
    return trends.compute_enum_drift(Tables(spark, data_dir).read(trends.ENUM_EVENTS))


def client_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invalid and late delivery rates across app versions and platforms to identify a bad release."""
    tables = Tables(spark, data_dir)
    return trends.compute_release_health(
        {
            kind: tables.deliveries([kind], *kind.columns, *LINEAGE_COLUMNS)
            for kind in EVENT_KINDS
        }
    )


def ingest_lag(
    spark: SparkSession, data_dir: str, kafka_servers: str | None = None
) -> DataFrame:
    """Report how far the raw tables lag behind each topic partition, reading from Kafka if servers are given.

    A warehouse with a landing zone uses its recorded ingest progress. In that case no raw rows are scanned, and
    topics are read only from the landed offsets onward.
    """
    tables = Tables(spark, data_dir)
    progress = landed.read_ingest_progress(tables.inputs)
    if tables.inputs.landing_roots:
        latest_offsets = landed.build_progress_df(tables.inputs, progress).select(
            *PARTITION_COLUMNS, "landed_offset"
        )
    else:
        latest_offsets = deliveries.get_latest_offsets(
            tables.deliveries(EVENT_KINDS, "kafka_partition", "kafka_offset")
        )
    start_offsets = {
        partition: state.landed_offset
        for partition, state in progress.items()
        if state.landed_offset is not None
    }
    return deliveries.compute_ingest_lag(
        landed.topic_records(tables.inputs, start_offsets, kafka_servers),
        latest_offsets,
    )


def ingest_status(
    spark: SparkSession, data_dir: str, kafka_servers: str | None = None
) -> DataFrame:
    """Report a warehouse's ingest progress, dead-letter count and lag per topic partition.

    Only reads the recorded progress and the topic offset bounds, so it is safe to run during ingestion.
    """
    return landed.compute_ingest_status(Inputs(spark, data_dir), kafka_servers)


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a warehouse's dead letters by topic, reason and schema, flagging those a replay could now recover."""
    return landed.summarize_dead_letters(Inputs(spark, data_dir))


def table_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_REPORT_TIME,
    event_lag_minutes: int = 5,
    derived_lag_minutes: int = 10,
) -> DataFrame:
    """Report how far each silver and gold table lags behind the raw tables at a UTC time, without rebuilding them.

    A warehouse uses the progress recorded by its refresh jobs, and a data folder uses its ``refresh_log``.
    """
    target_minutes = dict.fromkeys(catalog.PUBLISHED_TABLES, derived_lag_minutes)
    target_minutes |= {
        table.name: event_lag_minutes for table in catalog.SILVER_EVENTS.values()
    }
    return freshness.compute_freshness(
        _load_backlog(spark, data_dir), as_of, target_minutes
    )


def pending_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unprocessed raw offset ranges for each silver and gold table, to help scope a backfill.

    Progress is determined as in ``table_freshness``. Ranges are split at multiples of 4,096.
    """
    ranges = compute_offset_ranges(_load_backlog(spark, data_dir).pending, "table_name")
    return ranges.select(
        "table_name", *PARTITION_COLUMNS, "first_offset", "last_offset"
    )


def _load_backlog(spark: SparkSession, data_dir: str) -> freshness.Backlog:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    messages = get_raw_positions(inputs.raw(), "kafka_ingested_at")
    if warehouse.progress.versions or inputs.data_dir != data_dir:
        return freshness.get_backlog_from_warehouse(warehouse, messages)
    return freshness.get_backlog_from_log(inputs.read("refresh_log"), messages)


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each of a warehouse's unprocessed events as new, replacing a stored event, or superseded by one."""
    warehouse = Warehouse(spark, data_dir)
    raw = Inputs(spark, data_dir).raw()
    return refreshes.merge_outcomes(
        warehouse, filter_unprocessed_rows(warehouse, catalog.FULL_PLAN, raw)
    )


def pending_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field-level changes that unprocessed deliveries would make to a warehouse's stored events."""
    warehouse = Warehouse(spark, data_dir)
    raw = Inputs(spark, data_dir).raw()
    return refreshes.corrected_fields(
        warehouse, filter_unprocessed_rows(warehouse, catalog.FULL_PLAN, raw)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the raw tables."""
    return deliveries.offset_gaps(
        Tables(spark, data_dir).deliveries(
            EVENT_KINDS, "kafka_partition", "kafka_offset"
        )
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events delivered more than once, distinguishing exact duplicates from corrections."""
    tables = Tables(spark, data_dir)
    typed_deliveries = [
        tables.deliveries([kind], *kind.columns, *LINEAGE_COLUMNS)
        for kind in EVENT_KINDS
    ]
    return deliveries.find_redeliveries(
        union_all(map(deliveries.fingerprinted, typed_deliveries))
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event lateness to show how far back each day's deliveries restate the metrics."""
    return deliveries.compute_event_lateness(
        Tables(spark, data_dir).events(
            EVENT_KINDS, "event_timestamp", "kafka_ingested_at"
        )
    )


def late_event_restatement(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """List players whose cohort or segment was changed by newer deliveries, to explain restated historical metrics."""
    typed_deliveries = Tables(spark, data_dir).deliveries(
        EVENT_KINDS, "event_id", *catalog.ACTIVITY.columns, *LINEAGE_COLUMNS
    )
    return deliveries.find_restated_players(typed_deliveries, cut_off)


def player_restatements(
    spark: SparkSession, data_dir: str, first: int = 1
) -> DataFrame:
    """List players whose cohort or segment was changed by warehouse refreshes numbered ``first`` or later.

    Returns the same schema as ``late_event_restatement``, but reads only the stored changes and the affected
    players' daily activity.
    """
    return refreshes.find_players_restated_since(Warehouse(spark, data_dir), first)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across raw deliveries, deduplicated purchases and the two gold tables."""
    tables = Tables(spark, data_dir)
    # No other event kind or column affects revenue. The derived tables reuse the shuffle of these events.
    purchases = tables.events([PURCHASES], *catalog.ACTIVITY.columns)
    purchase_tables = tables.over_events(
        EventSelection((PURCHASES,), catalog.ACTIVITY.columns), purchases
    )
    purchase_deliveries = tables.deliveries([PURCHASES], "event_timestamp", "usd_price")
    return deliveries.compute_revenue_reconciliation(
        purchase_deliveries,
        purchases,
        purchase_tables.read(catalog.DAILY_REVENUE),
        purchase_tables.read(catalog.SPENDING),
    )


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a warehouse's tables with a full rebuild to verify that incremental refreshes are correct."""
    return storage.diff_against_rebuild(spark, data_dir)


def unused_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse folders that no current table references, with their sizes, as candidates for cleanup.

    Nothing is deleted. A folder is safe to delete once no refresh is writing to it and its last reader has finished.
    """
    return storage.unused_folders(Warehouse(spark, data_dir))
