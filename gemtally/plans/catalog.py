"""Catalog of stored tables: their schemas, inputs, build functions and recompute scopes."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

from gemtally.model import (
    CHESTS,
    FIELDS_BY_COLUMN,
    EVENT_KINDS,
    LINEAGE_FIELDS,
    LINEAGE_COLUMNS,
    PURCHASES,
    TRADES,
    UPGRADES,
    EventKind,
    EventSelection,
)
from gemtally.plans import gold, silver
from gemtally.sources import locators
from gemtally.sources.warehouse import StoredTable


class RecomputeScope(Enum):
    """How much of a derived table must be recomputed when events change."""

    EVENTS = "a row depends only on one event, and follows it as soon as it is merged"
    TOTALS = "a row adds up events or players, so what they gave before is taken back and what they give now is added"
    GROUPS = "a row depends only on the input rows of one player or date, which are at hand when those change"
    DATES = "a row depends only on the events of its own date, which are read again"
    WHOLE = "the input is a summary, so the table is simply built again"


@dataclass(frozen=True, kw_only=True)
class EventTable(StoredTable):
    """A table with the latest delivery of each event. It stores ``event_kind`` only if it holds several kinds."""

    events: EventSelection

    @property
    def index(self) -> StoredTable:
        """A narrow index table mapping each event ID to its row's locator and the lineage columns that give recency."""
        lineage_ddl = (
            f"{field.column} {field.column_type}" for field in LINEAGE_FIELDS
        )
        return StoredTable(
            name=f"state_index_of_{self.name}",
            schema=", ".join(
                [
                    *(f"{key} STRING" for key in self.keys),
                    "event_locator BIGINT",
                    *lineage_ddl,
                ]
            ),
            partitioned=True,
            keys=self.keys,
            located_by=locators.by_key("event_id"),
        )

    def index_entries(self, df: DataFrame) -> DataFrame:
        """Return the ``index`` entries for the given rows of this table."""
        return df.selectExpr(
            *self.keys, f"{self.located_by} AS event_locator", *LINEAGE_COLUMNS
        )


@dataclass(frozen=True, kw_only=True)
class DerivedTable(StoredTable):
    """A table that ``build`` computes from one DataFrame per input."""

    inputs: tuple[EventSelection | DerivedTable, ...]
    build: Callable[..., DataFrame]
    restate: RecomputeScope
    # (min, max) column pairs. All other measures in a TOTALS table are summed by ``keys``.
    extremes: tuple[tuple[str, str], ...] = ()
    # Published tables that this one is logically derived from, although ``build`` computes the same values directly.
    agrees_with: tuple[DerivedTable, ...] = ()

    @property
    def lineage(self) -> list[EventSelection | DerivedTable]:
        """All upstream dependencies in topological order, followed by this table."""
        branches = [
            source.lineage if isinstance(source, DerivedTable) else [source]
            for source in self.inputs
        ]
        return [*(node for branch in branches for node in branch), self]

    @property
    def events(self) -> EventSelection:
        """All event kinds and columns that this table depends on."""
        selections = [node for node in self.lineage if isinstance(node, EventSelection)]
        kinds = tuple(
            kind
            for kind in EVENT_KINDS
            if any(kind in selection.kinds for selection in selections)
        )
        return EventSelection(
            kinds,
            tuple(
                dict.fromkeys(
                    column for selection in selections for column in selection.columns
                )
            ),
        )


def make_event_table(
    name: str, kinds: tuple[EventKind, ...], columns: Iterable[str]
) -> EventTable:
    """Define a partitioned event table with the given columns plus those needed for deduplication."""
    stored_columns = tuple(
        dict.fromkeys(("event_id", "event_timestamp", *columns, *LINEAGE_COLUMNS))
    )
    kind_ddl = ["event_kind STRING"] if len(kinds) > 1 else []
    schema = ", ".join(
        kind_ddl
        + [
            f"{column} {FIELDS_BY_COLUMN[column].column_type}"
            for column in stored_columns
        ]
    )
    keys = ("event_id", "event_kind") if kind_ddl else ("event_id",)
    return EventTable(
        name=name,
        schema=schema,
        dated_by="event_timestamp",
        partitioned=True,
        keys=keys,
        located_by=locators.by_date_and_key(
            "event_timestamp",
            "player_id" if "player_id" in stored_columns else "event_id",
        ),
        then_by=("kafka_offset",),
        events=EventSelection(kinds, stored_columns),
    )


def _bigint_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} BIGINT" for column in columns)


SILVER_EVENTS = {
    kind: make_event_table(f"silver_{kind.name}", (kind,), kind.columns)
    for kind in EVENT_KINDS
}

# Event kinds and columns read by the derived tables.
ACTIVITY = EventSelection(EVENT_KINDS, ("player_id", "event_timestamp", "usd_price"))
SALES = EventSelection(
    (PURCHASES,), (*ACTIVITY.columns, "gem_amount", "is_first_purchase", "promotion_id")
)
CARD_UPGRADES = EventSelection(
    (UPGRADES,), ("event_timestamp", "card_id", "card_rarity", "gold_cost", "new_level")
)
CARD_REQUESTS = EventSelection(
    (TRADES,), ("event_timestamp", "requested_card_id", "trade_status")
)
CARD_SUPPLY = EventSelection(
    (CHESTS,),
    ("event_timestamp", "cards_received_raw"),
    drop_fields=("card_id", "quantity"),
)
CHEST_CONTENTS = EventSelection(
    (CHESTS,),
    (
        "event_id",
        "event_timestamp",
        "player_id",
        "chest_type",
        "chest_source",
        "cards_received_raw",
    ),
)

CARD_DROPS = DerivedTable(
    name="silver_chest_cards_flattened",
    schema=(
        "event_id STRING, event_timestamp TIMESTAMP_NTZ, player_id STRING, chest_type STRING, chest_source STRING, "
        "card_id STRING, card_rarity STRING, quantity INT"
    ),
    dated_by="event_timestamp",
    partitioned=True,
    comes_grouped=True,
    keys=("event_id",),
    inputs=(CHEST_CONTENTS,),
    build=silver.flatten_drops,
    restate=RecomputeScope.EVENTS,
)

PLAYER_DAYS = DerivedTable(
    name="state_player_days",
    schema=(
        "player_id STRING, activity_date DATE, first_seen_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ, "
        "purchases BIGINT, spend_cents BIGINT, first_purchase_at TIMESTAMP_NTZ, last_purchase_at TIMESTAMP_NTZ"
    ),
    partitioned=True,
    keys=("player_id", "activity_date"),
    located_by=locators.by_key("player_id"),
    inputs=(ACTIVITY,),
    build=silver.player_days,
    restate=RecomputeScope.TOTALS,
    extremes=(
        ("first_seen_at", "last_seen_at"),
        ("first_purchase_at", "last_purchase_at"),
    ),
)

PROFILES = DerivedTable(
    name="silver_player_profiles",
    schema=(
        "player_id STRING, first_seen_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ, active_days BIGINT, "
        "total_spend_usd DOUBLE, total_purchases BIGINT, first_purchase_at TIMESTAMP_NTZ, "
        "last_purchase_at TIMESTAMP_NTZ, player_segment STRING, account_age_days INT"
    ),
    keys=("player_id",),
    inputs=(PLAYER_DAYS,),
    build=silver.player_profiles,
    restate=RecomputeScope.GROUPS,
)

DAILY_COUNTS = DerivedTable(
    name="state_daily_counts",
    schema="activity_date DATE, "
    + _bigint_columns_ddl(
        ["player_days", "dau", "revenue_cents", "total_transactions", "paying_users"]
    ),
    keys=("activity_date",),
    inputs=(PLAYER_DAYS,),
    build=gold.daily_counts,
    restate=RecomputeScope.TOTALS,
)

DAILY_REVENUE = DerivedTable(
    name="gold_daily_revenue",
    schema=(
        "activity_date DATE, dau BIGINT, total_revenue DOUBLE, total_transactions BIGINT, paying_users BIGINT, "
        "arpdau DOUBLE, conversion_rate_pct DOUBLE"
    ),
    inputs=(DAILY_COUNTS,),
    build=gold.daily_revenue,
    restate=RecomputeScope.WHOLE,
)

RETENTION_COUNTS = DerivedTable(
    name="state_retention_counts",
    schema=f"cohort_date DATE, cohort_size BIGINT, {_bigint_columns_ddl(f'retained_d{day}' for day in gold.RETENTION_DAYS)}",
    keys=("cohort_date",),
    inputs=(PLAYER_DAYS,),
    build=gold.retention_counts,
    restate=RecomputeScope.TOTALS,
)

RETENTION = DerivedTable(
    name="gold_retention_cohorts",
    schema=", ".join(
        [
            RETENTION_COUNTS.schema,
            *(f"d{day}_retention_pct DOUBLE" for day in gold.RETENTION_DAYS),
        ]
    ),
    inputs=(RETENTION_COUNTS,),
    build=gold.retention_cohorts,
    restate=RecomputeScope.WHOLE,
)

SPEND_COUNTS = DerivedTable(
    name="state_spend_counts",
    schema=f"player_segment STRING, {_bigint_columns_ddl(['spend_cents', 'players', 'active_days', 'purchases'])}",
    keys=("player_segment", "spend_cents"),
    inputs=(PROFILES,),
    build=gold.spend_counts,
    restate=RecomputeScope.TOTALS,
)

LTV = DerivedTable(
    name="gold_ltv_by_segment",
    schema=(
        "player_segment STRING, player_count BIGINT, avg_ltv DOUBLE, median_ltv DOUBLE, max_ltv DOUBLE, "
        "total_revenue DOUBLE, avg_active_days DOUBLE, avg_purchases DOUBLE, avg_revenue_per_transaction DOUBLE"
    ),
    inputs=(SPEND_COUNTS,),
    build=gold.ltv_by_segment,
    restate=RecomputeScope.WHOLE,
)

CARD_COUNTS = DerivedTable(
    name="state_card_counts",
    schema="source STRING, card_id STRING, activity_date DATE, card_rarity STRING, "
    + _bigint_columns_ddl(["mentions", "amount", "amounts"]),
    keys=("source", "card_id", "activity_date", "card_rarity"),
    located_by=locators.by_date("activity_date"),
    inputs=(CARD_UPGRADES, CARD_REQUESTS, CARD_SUPPLY),
    build=gold.card_counts,
    restate=RecomputeScope.TOTALS,
)

CARD_ECONOMY = DerivedTable(
    name="gold_card_economy",
    schema=(
        "card_id STRING, activity_date DATE, card_rarity STRING, upgrade_count BIGINT, total_gold_spent BIGINT, "
        "avg_gold_cost DOUBLE, trade_demand BIGINT, trades_completed BIGINT, chest_supply BIGINT, "
        "demand_supply_ratio DOUBLE"
    ),
    keys=("activity_date",),
    inputs=(CARD_COUNTS,),
    build=gold.card_economy,
    restate=RecomputeScope.GROUPS,
    agrees_with=(CARD_DROPS,),
)

BUYER_DAYS = DerivedTable(
    name="state_buyer_days",
    schema=f"player_id STRING, purchase_date DATE, {_bigint_columns_ddl(gold.SALES_COLUMNS)}",
    partitioned=True,
    keys=("player_id", "purchase_date"),
    located_by=locators.by_key("player_id"),
    inputs=(SALES,),
    build=gold.buyer_days,
    restate=RecomputeScope.TOTALS,
)

SEGMENT_SALES = DerivedTable(
    name="state_segment_sales",
    schema=f"purchase_date DATE, player_segment STRING, buyers BIGINT, {_bigint_columns_ddl(gold.SALES_COLUMNS)}",
    keys=("purchase_date", "player_segment"),
    inputs=(BUYER_DAYS,),
    build=gold.segment_sales,
    restate=RecomputeScope.TOTALS,
)

SPENDING = DerivedTable(
    name="gold_spending_distribution",
    schema=(
        "purchase_date DATE, player_segment STRING, transaction_count BIGINT, unique_buyers BIGINT, "
        "total_revenue DOUBLE, avg_transaction_value DOUBLE, total_gems_sold BIGINT, first_time_buyers BIGINT, "
        "promo_purchases BIGINT"
    ),
    inputs=(SEGMENT_SALES,),
    build=gold.spending_distribution,
    restate=RecomputeScope.WHOLE,
    agrees_with=(PROFILES,),
)

PUBLISHED_TABLES: dict[str, EventTable | DerivedTable] = {
    table.name: table
    for table in (
        *SILVER_EVENTS.values(),
        CARD_DROPS,
        PROFILES,
        DAILY_REVENUE,
        RETENTION,
        LTV,
        CARD_ECONOMY,
        SPENDING,
    )
}


def published_table(name: str) -> EventTable | DerivedTable:
    """Look up a published silver or gold table by name."""
    if name not in PUBLISHED_TABLES:
        raise ValueError(
            f"There is no table {name!r}; choose from {', '.join(PUBLISHED_TABLES)}."
        )
    return PUBLISHED_TABLES[name]


@dataclass(frozen=True)
class Plan:
    """Tables that are refreshed together: event tables, and derived tables in dependency order."""

    event_tables: tuple[EventTable, ...]
    derived: tuple[DerivedTable, ...] = ()
    events_in: str = "silver"

    @property
    def tables(self) -> tuple[EventTable | DerivedTable, ...]:
        """All tables in the plan, in dependency order."""
        return self.event_tables + self.derived

    @property
    def kinds(self) -> list[EventKind]:
        """The event kinds that the plan's tables are built from."""
        return [kind for table in self.event_tables for kind in table.events.kinds]


def build_silver_plan(targets: Iterable[EventTable | DerivedTable]) -> Plan:
    """Build a plan for the targets and all their dependencies, sourced from the silver event tables."""
    targets = list(targets)
    kinds = {kind for target in targets for kind in target.events.kinds}
    nodes = [
        node
        for target in targets
        if isinstance(target, DerivedTable)
        for node in target.lineage
    ]
    derived_tables = dict.fromkeys(
        node for node in nodes if isinstance(node, DerivedTable)
    )
    return Plan(
        tuple(table for kind, table in SILVER_EVENTS.items() if kind in kinds),
        tuple(derived_tables),
    )


def build_refresh_plan(targets: Iterable[EventTable | DerivedTable]) -> Plan:
    """Build a silver plan for the targets and the published tables they must stay consistent with."""
    targets = list(targets)
    related_tables = [
        table
        for target in targets
        if isinstance(target, DerivedTable)
        for table in target.agrees_with
    ]
    return build_silver_plan([*related_tables, *targets])


def build_minimal_plan(target: DerivedTable) -> Plan:
    """Build a plan for one table and its dependencies, sourced from one event table with only the required columns."""
    event_table = make_event_table(
        f"state_events_for_{target.name}", target.events.kinds, target.events.columns
    )
    return Plan((event_table,), build_silver_plan([target]).derived, event_table.name)


FULL_PLAN = build_silver_plan(PUBLISHED_TABLES.values())
