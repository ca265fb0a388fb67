"""Gold table aggregations: revenue, retention, lifetime value, card economy and spending by segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gemtally.functions.money import (
    PRICE_CENTS,
    cents,
    cents_to_dollars,
    rounded_ratio,
    spend_segment,
)
from gemtally.functions.sql import aliased_exprs, over, total, union_all
from gemtally.functions.times import EVENT_DATE, days_between
from gemtally.operators.quantiles import twice_median, with_ranks
from gemtally.plans.silver import flatten_drops

RETENTION_DAYS = (1, 7, 10, 30)


def daily_counts(days: DataFrame) -> DataFrame:
    """Aggregate ``player_days`` by date into row count, active users, revenue, transactions and paying users.

    Purchases with a null player ID count toward revenue but not users. Events with a null date are grouped into one
    row that counts users but no sales.
    """
    has_date = "activity_date IS NOT NULL"
    return days.groupBy("activity_date").agg(
        *aliased_exprs(
            player_days="count(*)",
            dau="count(player_id)",
            revenue_cents=total(f"IF({has_date}, spend_cents, 0)"),
            total_transactions=total(f"IF({has_date}, purchases, 0)"),
            paying_users=f"count_if({has_date} AND player_id IS NOT NULL AND purchases > 0)",
        )
    )


def daily_revenue(counts: DataFrame) -> DataFrame:
    """Compute daily active users, revenue, ARPDAU and payer conversion rate from ``daily_counts``."""
    return counts.selectExpr(
        "activity_date",
        "dau",
        f"{cents_to_dollars('revenue_cents')} AS total_revenue",
        "total_transactions",
        "paying_users",
        f"coalesce({rounded_ratio('revenue_cents', '100 * dau', 4)}, 0) AS arpdau",
        f"coalesce({rounded_ratio('100 * paying_users', 'dau', 2)}, 0) AS conversion_rate_pct",
    )


def build_cohort_activity(days: DataFrame) -> DataFrame:
    """Add ``cohort_date`` (first active date) and the days since then to ``player_days``, dropping null player IDs."""
    return (
        days.filter("player_id IS NOT NULL")
        .selectExpr("*", f"min(activity_date) {over(['player_id'])} AS cohort_date")
        .selectExpr(
            "*", f"{days_between('cohort_date', 'activity_date')} AS day_number"
        )
    )


def retention_counts(
    days: DataFrame, after_days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Count the players in each cohort, and those active exactly N days later for each N in ``after_days``."""
    retained_exprs = {
        f"retained_d{day}": f"count_if(day_number = {day})" for day in after_days
    }
    size_expr = "count_if(activity_date <=> cohort_date)"
    return (
        build_cohort_activity(days)
        .groupBy("cohort_date")
        .agg(*aliased_exprs(cohort_size=size_expr, **retained_exprs))
    )


def retention_cohorts(
    counts: DataFrame, after_days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Add retention percentages to ``retention_counts``. Days that a cohort has not reached yet show 0."""
    return counts.selectExpr(
        "*",
        *(
            f"{rounded_ratio(f'100 * retained_d{day}', 'cohort_size', 2)} AS d{day}_retention_pct"
            for day in after_days
        ),
    )


def spend_counts(profiles: DataFrame) -> DataFrame:
    """Build a histogram of players by segment and lifetime spend, with their total active days and purchases."""
    return profiles.groupBy(
        "player_segment", *aliased_exprs(spend_cents=cents("total_spend_usd"))
    ).agg(
        *aliased_exprs(
            players="count(*)",
            active_days="sum(active_days)",
            purchases="sum(total_purchases)",
        )
    )


def ltv_by_segment(histogram: DataFrame) -> DataFrame:
    """Compute LTV to date (with an exact median), activity and purchase size per segment from ``spend_counts``."""
    ranked_df = with_ranks(
        histogram, keys=["player_segment"], value="spend_cents", weight="players"
    )
    revenue_expr = "sum(spend_cents * players)"
    players_expr = "sum(players)"
    return ranked_df.groupBy("player_segment").agg(
        *aliased_exprs(
            player_count=players_expr,
            avg_ltv=rounded_ratio(revenue_expr, f"100 * {players_expr}", 2),
            median_ltv=rounded_ratio(twice_median("spend_cents"), "200", 2),
            max_ltv=cents_to_dollars("max(spend_cents)"),
            total_revenue=cents_to_dollars(revenue_expr),
            avg_active_days=rounded_ratio("sum(active_days)", players_expr, 1),
            avg_purchases=rounded_ratio("sum(purchases)", players_expr, 1),
            avg_revenue_per_transaction=f"coalesce({rounded_ratio(revenue_expr, '100 * sum(purchases)', 2)}, 0)",
        )
    )


def aggregate_upgrade_demand(upgrades: DataFrame) -> DataFrame:
    """Aggregate upgrade count, gold spent and average level reached by card, date and rarity."""
    return upgrades.groupBy(
        "card_id", *aliased_exprs(activity_date=EVENT_DATE), "card_rarity"
    ).agg(
        *aliased_exprs(
            upgrade_count="count(*)",
            total_gold_spent="sum(gold_cost)",
            avg_gold_cost="try_divide(sum(gold_cost), count(gold_cost))",
            avg_level_reached="try_divide(sum(new_level), count(new_level))",
        )
    )


def aggregate_trade_demand(trades: DataFrame) -> DataFrame:
    """Count trade requests of any status and completed trades by requested card and date."""
    return trades.groupBy(
        *aliased_exprs(card_id="requested_card_id", activity_date=EVENT_DATE)
    ).agg(
        *aliased_exprs(
            trade_demand="count(*)",
            trades_completed="count_if(trade_status = 'COMPLETED')",
        )
    )


def aggregate_chest_supply(chests: DataFrame) -> DataFrame:
    """Sum the card copies dropped from chests by card and date."""
    drops_df = flatten_drops(chests)
    return drops_df.groupBy("card_id", *aliased_exprs(activity_date=EVENT_DATE)).agg(
        *aliased_exprs(chest_supply="sum(quantity)")
    )


def card_counts(upgrades: DataFrame, trades: DataFrame, chests: DataFrame) -> DataFrame:
    """Compute the row count, amount sum and non-null amount count per ``source``, card and date.

    The amount is the gold cost for upgrades, the completion flag for trades, and the quantity for chest drops.
    Upgrades are also grouped by rarity.
    """

    def aggregate_source(
        source: str, df: DataFrame, card_col: str, rarity_expr: str, amount_expr: str
    ) -> DataFrame:
        grouped = df.groupBy(
            *aliased_exprs(
                card_id=card_col, activity_date=EVENT_DATE, card_rarity=rarity_expr
            )
        )
        counts_df = grouped.agg(
            *aliased_exprs(
                mentions="count(*)",
                amount=total(amount_expr),
                amounts=f"count({amount_expr})",
            )
        )
        return counts_df.selectExpr(f"'{source}' AS source", "*")

    return union_all(
        [
            aggregate_source(
                "upgrades", upgrades, "card_id", "card_rarity", "gold_cost"
            ),
            aggregate_source(
                "requests",
                trades,
                "requested_card_id",
                "string(NULL)",
                "int(trade_status = 'COMPLETED')",
            ),
            aggregate_source(
                "drops", flatten_drops(chests), "card_id", "string(NULL)", "quantity"
            ),
        ]
    )


def card_economy(counts: DataFrame) -> DataFrame:
    """Compute daily demand and supply per card from ``card_counts``.

    Rarity comes from upgrades only, so a card upgraded under two rarities on one day yields two rows with the
    same trade and supply metrics. Groups with a null card or date never match across sources and stay separate rows.
    """
    key_cols = ["card_id", "activity_date"]
    keyed_df = counts.selectExpr(
        "*", "IF(card_id IS NULL OR activity_date IS NULL, source, NULL) AS unmatched"
    )
    window = over([*key_cols, "unmatched"])

    def when_source(source: str, value_expr: str) -> str:
        return f"IF(source = '{source}', {value_expr}, NULL)"

    measures = {
        "upgrade_count": when_source("upgrades", "mentions"),
        "total_gold_spent": when_source("upgrades", "amount"),
        "avg_gold_cost": when_source("upgrades", "try_divide(amount, amounts)"),
        "trade_demand": f"max({when_source('requests', 'mentions')}) {window}",
        "trades_completed": f"max({when_source('requests', 'amount')}) {window}",
        "chest_supply": f"max({when_source('drops', 'amount')}) {window}",
    }
    # For each card and date, keep only the rows of the highest-priority source: upgrades, then requests, then drops.
    priority = "CASE source WHEN 'upgrades' THEN 1 WHEN 'requests' THEN 2 WHEN 'drops' THEN 3 END"
    metrics_df = keyed_df.select(
        *key_cols,
        "card_rarity",
        *aliased_exprs(**measures, is_shown=f"{priority} = min({priority}) {window}"),
    )
    ratio_expr = rounded_ratio("coalesce(trade_demand, 0)", "chest_supply", 3)
    return metrics_df.filter("is_shown").selectExpr(
        *key_cols,
        "card_rarity",
        *(f"coalesce({measure}, 0) AS {measure}" for measure in measures),
        f"IF(chest_supply > 0, {ratio_expr}, NULL) AS demand_supply_ratio",
    )


# Purchase measures per buyer and date. All are additive across buyers.
_SALES_MEASURES = {
    "purchases": "count(*)",
    "purchases_with_price": "count(usd_price)",
    "spend_cents": total(PRICE_CENTS),
    "purchases_with_gems": "count(gem_amount)",
    "gems": total("gem_amount"),
    "first_purchases": "count_if(is_first_purchase)",
    "promo_purchases": "count(promotion_id)",
}
SALES_COLUMNS = tuple(_SALES_MEASURES)


def buyer_days(purchases: DataFrame) -> DataFrame:
    """Aggregate sales measures by buyer and purchase date, dropping null player IDs."""
    identified_df = purchases.filter("player_id IS NOT NULL")
    return identified_df.groupBy(
        "player_id", *aliased_exprs(purchase_date=EVENT_DATE)
    ).agg(*aliased_exprs(**_SALES_MEASURES))


def segment_sales(days: DataFrame) -> DataFrame:
    """Sum ``buyer_days`` by date and segment, attributing each buyer's full history to their current segment."""
    segment_expr = spend_segment("lifetime_cents")
    return (
        days.selectExpr(
            "*", f"sum(spend_cents) {over(['player_id'])} AS lifetime_cents"
        )
        .groupBy("purchase_date", *aliased_exprs(player_segment=segment_expr))
        .agg(
            *aliased_exprs(
                buyers="count(*)",
                **{column: f"sum({column})" for column in SALES_COLUMNS},
            )
        )
    )


def spending_distribution(sales: DataFrame) -> DataFrame:
    """Project ``segment_sales`` to the published schema. Revenue and gems are null if all their inputs are null."""
    return sales.selectExpr(
        "purchase_date",
        "player_segment",
        "purchases AS transaction_count",
        "buyers AS unique_buyers",
        f"IF(purchases_with_price > 0, {cents_to_dollars('spend_cents')}, NULL) AS total_revenue",
        "try_divide(spend_cents, 100 * purchases_with_price) AS avg_transaction_value",
        "IF(purchases_with_gems > 0, gems, NULL) AS total_gems_sold",
        "first_purchases AS first_time_buyers",
        "promo_purchases",
    )
