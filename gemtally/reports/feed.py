"""Live feed of the latest events, each with a human-readable summary."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import DataFrame

from gemtally.functions.sql import over, quoted
from gemtally.functions.times import EVENT_DATE
from gemtally.model import (
    CHESTS,
    FIELDS_BY_COLUMN,
    EVENT_KINDS,
    PURCHASES,
    TRADES,
    UPGRADES,
    EventKind,
    EventSelection,
    FieldType,
)
from gemtally.operators.sequences import rank_top_n
from gemtally.plans.catalog import DerivedTable, RecomputeScope
from gemtally.sources import locators

FEED_LENGTH = 50

# Display label and summary template for each event kind.
SUMMARY_TEMPLATES = {
    PURCHASES: ("Gem purchase", "Bought {gem_amount} gems for ${usd_price}"),
    UPGRADES: ("Card upgrade", "Upgraded {card_id} to level {new_level}"),
    CHESTS: ("Chest opening", "Opened {chest_type} chest ({chest_source})"),
    TRADES: (
        "Trade",
        "{trade_status}: offered {offered_card_id} for {requested_card_id}",
    ),
}

_NEWEST_FIRST = (
    "event_timestamp DESC",
    "player_id NULLS LAST",
    "event_type",
    "summary NULLS LAST",
)
_SUMMARY_SCHEMA = (
    "event_timestamp TIMESTAMP_NTZ, player_id STRING, event_type STRING, summary STRING"
)


def build_feed_request(kinds: Sequence[EventKind] = EVENT_KINDS) -> EventSelection:
    """Build the selection of columns that the feed needs for the given event kinds."""
    template_columns = [
        column
        for kind in kinds
        for _, column, _, _ in Formatter().parse(SUMMARY_TEMPLATES[kind][1])
        if column
    ]
    return EventSelection(
        tuple(kinds), ("event_timestamp", "player_id", *template_columns)
    )


def summarize_events(
    events: DataFrame, kinds: Sequence[EventKind] = EVENT_KINDS
) -> DataFrame:
    """Return each timestamped event's time, player, label and summary. The summary is null if any value in it is null."""
    label_cases = " ".join(
        f"WHEN '{kind.name}' THEN '{SUMMARY_TEMPLATES[kind][0]}'" for kind in kinds
    )
    summary_cases = " ".join(
        f"WHEN '{kind.name}' THEN {_template_to_sql(SUMMARY_TEMPLATES[kind][1])}"
        for kind in kinds
    )
    return events.filter("event_timestamp IS NOT NULL").selectExpr(
        "event_timestamp",
        "player_id",
        f"CASE event_kind {label_cases} END AS event_type",
        f"CASE event_kind {summary_cases} END AS summary",
    )


def rank_latest_summaries(summaries: DataFrame, length: int = FEED_LENGTH) -> DataFrame:
    """Return the latest summaries by event time, ranked from 1."""
    return rank_top_n(summaries, _NEWEST_FIRST, length, "feed_rank")


def _template_to_sql(template: str) -> str:
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(quoted(text))
        if column:
            is_money = FIELDS_BY_COLUMN[column].type is FieldType.MONEY
            parts.append(
                f"CAST({f'CAST({column} AS DECIMAL(15, 2))' if is_money else column} AS STRING)"
            )
    return f"concat({', '.join(parts)})"


def _get_latest_per_date(events: DataFrame) -> DataFrame:
    rank_expr = f"row_number() {over([EVENT_DATE], _NEWEST_FIRST)} AS place"
    latest_df = (
        summarize_events(events)
        .selectExpr("*", rank_expr)
        .filter(f"place <= {FEED_LENGTH}")
        .drop("place")
    )
    return latest_df.selectExpr(
        "*", f"{locators.by_date('event_timestamp')} AS date_locator"
    )


# Store each date's latest events so that the feed can be refreshed without reading the events of unchanged dates.
_FEED_CANDIDATES = DerivedTable(
    name="state_feed_reserve",
    schema=f"{_SUMMARY_SCHEMA}, date_locator BIGINT",
    keys=("date_locator",),
    inputs=(build_feed_request(),),
    build=_get_latest_per_date,
    restate=RecomputeScope.DATES,
)

LIVE_FEED = DerivedTable(
    name="gold_live_feed",
    schema=f"feed_rank INT, {_SUMMARY_SCHEMA}",
    inputs=(_FEED_CANDIDATES,),
    build=lambda candidates: rank_latest_summaries(candidates.drop("date_locator")),
    restate=RecomputeScope.WHOLE,
)
