"""Metrics and series for the dashboard pages, computed from the silver and gold tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtally.functions.money import SEGMENTS
from gemtally.functions.sql import aliased_exprs, over, total, union_all
from gemtally.model import CHESTS, PURCHASES, RAW_PREFIX, TRADES, UPGRADES
from gemtally.operators.deliveries import count_rows_per_kind
from gemtally.operators.sequences import with_row_number, sort_by_sql_keys, rank_top_n

# Short labels that operators use for the raw tables.
RAW_LABELS = {PURCHASES: "GEM", UPGRADES: "UPG", CHESTS: "CHS", TRADES: "TRD"}


@dataclass(frozen=True)
class ReportLayout:
    """The sort order, date column and label column used to display a gold table."""

    order: tuple[str, ...]
    date: str = "CAST(NULL AS DATE)"
    label: str = "CAST(NULL AS STRING)"
    # Whether the row count is bounded by the number of dates and the four segments.
    is_short: bool = True


LAYOUTS = {
    "gold_daily_revenue": ReportLayout(
        ("activity_date NULLS LAST",), date="activity_date"
    ),
    "gold_retention_cohorts": ReportLayout(
        ("cohort_date NULLS LAST",), date="cohort_date"
    ),
    "gold_spending_distribution": ReportLayout(
        ("purchase_date NULLS LAST", "player_segment"),
        date="purchase_date",
        label="player_segment",
    ),
    "gold_ltv_by_segment": ReportLayout(
        ("avg_ltv DESC", "player_segment"), label="player_segment"
    ),
    "gold_card_economy": ReportLayout(
        ("activity_date DESC NULLS LAST", "card_id NULLS LAST"),
        date="activity_date",
        label="card_id",
        is_short=False,
    ),
}


def count_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Count the rows in each raw table, identified by its short label."""
    label_cases = " ".join(
        f"WHEN '{kind.name}' THEN '{label}'" for kind, label in RAW_LABELS.items()
    )
    return count_rows_per_kind(raw_df).selectExpr(
        f"CASE event_kind {label_cases} END AS table_label", "row_count"
    )


def layer_row_counts(
    raw_df: DataFrame, event_counts: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Count the rows in each raw table, each silver event table and the daily revenue table."""
    layers = (
        ("Bronze", RAW_PREFIX, count_rows_per_kind(raw_df)),
        ("Silver", "silver_", count_rows_per_kind(event_counts, "count")),
    )
    layer_counts = [
        counts.selectExpr(
            f"'{layer}' AS layer",
            f"'{prefix}' || event_kind AS table_name",
            "row_count",
        )
        for layer, prefix, counts in layers
    ]
    gold_counts = revenue.selectExpr(
        "'Gold' AS layer", "'gold_daily_revenue' AS table_name", "count(*) AS row_count"
    )
    return union_all([*layer_counts, gold_counts])


def build_overview(revenue: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the latest date's KPIs and the total number of deliveries received."""
    kpis = _get_latest_row(
        revenue,
        "activity_date",
        "dau",
        "total_revenue",
        "arpdau",
        "conversion_rate_pct",
    )
    return kpis.withColumn("bronze_events", raw_df.selectExpr("count(*)").scalar())


def get_latest_cohort(retention: DataFrame) -> DataFrame:
    """Return the retention metrics of the latest cohort, regardless of its size or age."""
    return _get_latest_row(
        retention,
        "cohort_date",
        "cohort_size",
        "d1_retention_pct",
        "d7_retention_pct",
        "d30_retention_pct",
    )


def _get_latest_row(df: DataFrame, date_column: str, *columns: str) -> DataFrame:
    return (
        df.filter(f"{date_column} IS NOT NULL")
        .selectExpr(date_column, *columns)
        .orderBy(F.desc(date_column))
        .limit(1)
    )


def sort_for_display(name: str, df: DataFrame) -> DataFrame:
    """Sort the named gold table in its display order, keeping all columns."""
    return sort_by_sql_keys(df, LAYOUTS[name].order)


def get_display_positions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, date and label of every row of the given gold tables, as ordered by ``sort_for_display``."""

    def get_positions(name: str, df: DataFrame) -> DataFrame:
        layout = LAYOUTS[name]
        if layout.is_short:
            numbered_df = df.selectExpr(
                "*",
                f"CAST(row_number() {over(order=layout.order)} AS BIGINT) AS row_position",
            )
        else:
            numbered_df = with_row_number(df, layout.order, "row_position")
        return numbered_df.selectExpr(
            f"'{name}' AS report_name",
            "row_position",
            f"{layout.date} AS report_date",
            f"{layout.label} AS row_label",
        )

    return union_all(get_positions(name, df) for name, df in tables.items())


def pivot_segment_revenue(spending: DataFrame) -> DataFrame:
    """Pivot daily revenue to one column per segment, with 0 where a segment made no purchases."""
    segment_exprs = {
        name.lower(): total(f"IF(player_segment = '{name}', total_revenue, NULL)")
        for name in SEGMENTS
    }
    return (
        spending.filter("purchase_date IS NOT NULL")
        .groupBy("purchase_date")
        .agg(*aliased_exprs(**segment_exprs))
    )


def sample_profiles(profiles: DataFrame, size: int) -> DataFrame:
    """Sample the players whose ids have the smallest MD5 hashes, which is deterministic and independent of activity."""
    hashed_df = profiles.filter("player_id IS NOT NULL").selectExpr(
        "*", "md5(player_id) AS digest"
    )
    sample_df = hashed_df.orderBy("digest", "player_id").limit(size)
    return sample_df.selectExpr(
        "player_id", "total_spend_usd", "active_days", "player_segment"
    )


def get_top_cards(economy: DataFrame, measure: str, count: int) -> DataFrame:
    """Return the top cards by the all-time sum of the card economy column ``measure``."""
    card_totals = (
        economy.filter("card_id IS NOT NULL")
        .groupBy("card_id")
        .agg(*aliased_exprs(**{measure: f"sum({measure})"}))
    )
    return rank_top_n(card_totals, (f"{measure} DESC", "card_id"), count, "card_rank")


def card_list(economy: DataFrame) -> DataFrame:
    """List the distinct cards in the card economy, numbered in ``card_id`` order."""
    cards = economy.filter("card_id IS NOT NULL").select("card_id").distinct()
    return with_row_number(cards, ["card_id"], "position").selectExpr(
        "CAST(position AS INT) AS list_position", "card_id"
    )


def get_card_ratio_series(economy: DataFrame, card_id: str | None = None) -> DataFrame:
    """Return one card's demand-to-supply ratio by date. Defaults to the card with the lowest ``card_id``."""
    selected_card_id = (
        economy.selectExpr("min(card_id)").scalar()
        if card_id is None
        else F.lit(card_id)
    )
    card_days = economy.filter("activity_date IS NOT NULL").filter(
        F.col("card_id") == selected_card_id
    )
    position_expr = f"row_number() {over(['card_id'], ['activity_date', 'card_rarity NULLS LAST'])} AS series_position"
    return card_days.selectExpr(
        position_expr, "card_id", "activity_date", "card_rarity", "demand_supply_ratio"
    )


def get_top_imbalances(economy: DataFrame, count: int) -> DataFrame:
    """Return the card-days with the highest ratio of trade demand to chest supply."""
    ratios_df = economy.filter("demand_supply_ratio IS NOT NULL").selectExpr(
        "card_id",
        "card_rarity",
        "activity_date",
        "trade_demand",
        "chest_supply",
        "demand_supply_ratio",
    )
    tiebreakers = (
        "activity_date DESC NULLS LAST",
        "card_id NULLS LAST",
        "card_rarity NULLS LAST",
    )
    return rank_top_n(
        ratios_df, ("demand_supply_ratio DESC", *tiebreakers), count, "imbalance_rank"
    )
