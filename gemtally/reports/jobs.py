"""Job entry points for the reports.

``data_dir`` is either a warehouse, whose stored tables are read, or a data folder, from which the tables are derived.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gemtally.concurrency import run_concurrently
from gemtally.functions.sql import (
    aliased_exprs,
    create_empty_df,
    is_in,
    create_local_df,
)
from gemtally.functions.times import EVENT_DATE
from gemtally.model import EVENT_KINDS, EVENT_KINDS_BY_NAME, EventSelection
from gemtally.operators.joins import fits_broadcast, having_keys
from gemtally.plans import catalog
from gemtally.plans.retrieval import lookup_events_by_player, supports_player_lookup
from gemtally.plans.tables import Tables
from gemtally.reports import adhoc, dashboard, feed
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Warehouse


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table to verify that events have arrived."""
    return dashboard.count_raw_rows(Tables(spark, data_dir).inputs.raw())


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer, from raw deliveries to daily metrics."""
    tables = Tables(spark, data_dir)
    selection = EventSelection(EVENT_KINDS, ("event_timestamp",))
    day_start_exprs = aliased_exprs(
        event_timestamp=f"CAST({EVENT_DATE} AS TIMESTAMP_NTZ)"
    )
    daily_counts = checkpointed(
        tables.read(selection).groupBy("event_kind", *day_start_exprs).count()
    )
    # Daily revenue has one row per date, so its row count depends only on which dates have events.
    revenue = tables.over_events(selection, daily_counts).read(catalog.DAILY_REVENUE)
    return dashboard.layer_row_counts(tables.inputs.raw(), daily_counts, revenue)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's KPIs and the total number of events received."""
    tables = Tables(spark, data_dir)
    return dashboard.build_overview(
        tables.read(catalog.DAILY_REVENUE), tables.inputs.raw()
    )


def ordered_reports(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return the named gold table in display order, or the row positions of all five if no name is given."""
    tables = Tables(spark, data_dir)
    if name in dashboard.LAYOUTS:
        return dashboard.sort_for_display(name, tables.table(name))
    if name is not None:
        raise ValueError(
            f"There is no report {name!r}; choose from {', '.join(dashboard.LAYOUTS)}."
        )
    run_concurrently(spark, tables.pin, [catalog.PLAYER_DAYS, catalog.CARD_ECONOMY])
    return dashboard.get_display_positions(
        {report: tables.table(report) for report in dashboard.LAYOUTS}
    )


def segment_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with one column per spending segment."""
    return dashboard.pivot_segment_revenue(
        Tables(spark, data_dir).read(catalog.SPENDING)
    )


def latest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention metrics of the latest cohort."""
    return dashboard.get_latest_cohort(Tables(spark, data_dir).read(catalog.RETENTION))


def profile_sample(spark: SparkSession, data_dir: str, size: int = 1_000) -> DataFrame:
    """Return a deterministic sample of player profiles for plotting spend against activity."""
    return dashboard.sample_profiles(
        Tables(spark, data_dir).read(catalog.PROFILES), size
    )


def top_upgraded_cards(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the most upgraded cards of all time."""
    return dashboard.get_top_cards(
        Tables(spark, data_dir).read(catalog.CARD_ECONOMY), "upgrade_count", count
    )


def top_requested_cards(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the cards most requested in trades."""
    return dashboard.get_top_cards(
        Tables(spark, data_dir).read(catalog.CARD_ECONOMY), "trade_demand", count
    )


def card_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards that can be selected on the economy page."""
    return dashboard.card_list(Tables(spark, data_dir).read(catalog.CARD_ECONOMY))


def card_ratio_series(
    spark: SparkSession, data_dir: str, card_id: str | None = None
) -> DataFrame:
    """Return one card's daily demand-to-supply ratio. Defaults to the card with the lowest ``card_id``."""
    tables = Tables(spark, data_dir)
    economy = (
        tables.pin(catalog.CARD_ECONOMY)
        if card_id is None
        else tables.read(catalog.CARD_ECONOMY)
    )
    return dashboard.get_card_ratio_series(economy, card_id)


def top_card_imbalances(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the card-days with the highest ratio of trade demand to chest supply."""
    return dashboard.get_top_imbalances(
        Tables(spark, data_dir).read(catalog.CARD_ECONOMY), count
    )


def event_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable summary of every timestamped event, for browsing a player's history."""
    return feed.summarize_events(
        Tables(spark, data_dir).read(feed.build_feed_request())
    )


def player_timelines(
    spark: SparkSession,
    data_dir: str,
    players: Sequence[str] | None = None,
    segments: Sequence[str] = ("WHALE",),
) -> DataFrame:
    """Summarize the timestamped events of ``players``, or of all players in ``segments`` if ``players`` is None.

    If the warehouse maintains profiles, only the data pages that contain these players are read.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    if players is None:
        segment_profiles = tables.read(catalog.PROFILES).filter(
            is_in("player_segment", segments)
        )
        player_ids = checkpointed(segment_profiles.select("player_id").dropna())
    else:
        player_ids = create_local_df(
            spark, [(player,) for player in players], "player_id STRING"
        )
    if supports_player_lookup(warehouse):
        return feed.summarize_events(
            lookup_events_by_player(warehouse, feed.build_feed_request(), player_ids)
        )
    return feed.summarize_events(
        having_keys(
            tables.read(feed.build_feed_request()),
            player_ids,
            broadcast=fits_broadcast(player_ids),
        )
    )


def live_feed(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] = tuple(EVENT_KINDS_BY_NAME),
    length: int = feed.FEED_LENGTH,
) -> DataFrame:
    """Return human-readable summaries of the latest events of the given kinds."""
    selected_kinds = [EVENT_KINDS_BY_NAME[name] for name in dict.fromkeys(kinds)]
    if not selected_kinds:
        return create_empty_df(spark, feed.LIVE_FEED.schema)
    events = Tables(spark, data_dir).read(feed.build_feed_request(selected_kinds))
    return feed.rank_latest_summaries(
        feed.summarize_events(events, selected_kinds), length
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement with named parameters against all tables. Defaults to the whales' share of daily revenue."""
    if statement is None:
        statement = adhoc.SEGMENT_REVENUE_BY_DAY
        parameters = parameters or {"segment": "WHALE"}
    return adhoc.run_sql(Tables(spark, data_dir), statement, parameters)
