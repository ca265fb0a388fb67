"""Spending analytics: segments, revenue, promotions, purchase attribution and currency flow."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.money import (
    PRICE_CENTS,
    cents_to_dollars,
    percent,
    spend_segment,
)
from gemtally.functions.sql import (
    ALL_ROWS,
    RANGE_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    aliased_exprs,
    over,
    total,
)
from gemtally.functions.times import (
    EVENT_DATE,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    millis_between,
    time_bucket,
)
from gemtally.operators.deliveries import filter_attributed_events
from gemtally.operators.quantiles import with_ranks
from gemtally.operators.sequences import (
    with_running_maxima,
    with_running_totals,
    with_previous,
)
from gemtally.plans.silver import IS_PURCHASE

REPURCHASE_WINDOW_HOURS = 168
ATTRIBUTION_WINDOW_MINUTES = 30


def segment_transitions(purchases: DataFrame) -> DataFrame:
    """Return the purchases that moved a player to another spend segment, with each segment's validity period."""
    running_totals = with_running_totals(
        filter_attributed_events(purchases).selectExpr(
            "player_id",
            "event_timestamp",
            "event_id",
            f"coalesce({PRICE_CENTS}, 0) AS price_cents",
        ),
        keys=["player_id"],
        order=["event_timestamp", "event_id NULLS FIRST"],
        purchase_number="1",
        spend_cents="price_cents",
    )
    transitions = running_totals.selectExpr(
        "player_id",
        "purchase_number",
        "event_timestamp AS changed_at",
        f"{spend_segment('spend_cents - price_cents')} AS from_segment",
        f"{spend_segment('spend_cents')} AS to_segment",
        f"{cents_to_dollars('spend_cents')} AS spend_after_usd",
    ).filter("from_segment != to_segment")
    segment_periods = with_previous(
        transitions,
        keys=["player_id"],
        order=["purchase_number DESC"],
        slice_by="shiftright(purchase_number, 16)",
        valid_until="changed_at",
    )
    return segment_periods.selectExpr(
        "player_id",
        "purchase_number",
        "changed_at",
        "valid_until",
        "from_segment",
        "to_segment",
        "spend_after_usd",
    )


def revenue_concentration(purchases: DataFrame) -> DataFrame:
    """Compute revenue per percentile bucket of paying players, with the top spenders in bucket 1.

    Ranks come from a spend histogram, so payers are never ranked individually. Payers with equal spend share a
    range of ranks, which is split across the buckets it overlaps.
    """
    payers = (
        purchases.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(*aliased_exprs(spend=f"sum({PRICE_CENTS})"))
    )
    histogram = payers.filter("spend > 0").groupBy("spend").count()
    rank_ranges = with_ranks(
        histogram, keys=(), value="spend", weight="count"
    ).selectExpr(
        "spend",
        "last_rank_overall AS n",
        "last_rank_overall - last_rank + 1 AS best",
        "last_rank_overall - last_rank + count AS worst",
    )
    bucket_overlaps = rank_ranges.selectExpr(
        "*",
        "explode(sequence((100 * best + n - 1) DIV n, (100 * worst + n - 1) DIV n)) AS top",
    ).selectExpr(
        "top",
        "spend",
        "least(worst, top * n DIV 100) - greatest(best - 1, (top - 1) * n DIV 100) AS payers",
    )
    bucket_totals = (
        bucket_overlaps.filter("payers > 0")
        .groupBy(*aliased_exprs(top_percent="CAST(top AS INT)"))
        .agg(
            *aliased_exprs(
                payers="sum(payers)",
                revenue="sum(payers * spend)",
                least_spend="min(spend)",
            )
        )
    )
    cumulative, overall = (
        f"sum(revenue) {over(order=['top_percent'], frame=frame)}"
        for frame in (ROWS_THROUGH_CURRENT, ALL_ROWS)
    )
    return bucket_totals.selectExpr(
        "top_percent",
        "payers",
        f"{cents_to_dollars('revenue')} AS revenue_usd",
        f"{cents_to_dollars('least_spend')} AS min_spend_usd",
        f"{percent(cumulative, overall)} AS cumulative_share_pct",
    )


def compute_revenue_breakdown(purchases: DataFrame) -> DataFrame:
    """Compute a cube of sales and exact buyer counts by platform, payment method and package."""
    dimensions = ["platform", "payment_method", "gem_package_id"]
    per_buyer = purchases.groupBy(*dimensions, "player_id").agg(
        *aliased_exprs(
            purchases="count(*)",
            spend_cents=total(PRICE_CENTS),
            gems=total("gem_amount"),
        )
    )
    measures = {
        "transactions": "sum(purchases)",
        "buyers": "count(DISTINCT player_id)",
        "revenue_usd": cents_to_dollars("sum(spend_cents)"),
        "gems_sold": "sum(gems)",
    }
    cube = per_buyer.cube(*dimensions).agg(
        *aliased_exprs(total_level="CAST(grouping_id() AS INT)", **measures)
    )
    return cube.selectExpr("total_level", *dimensions, *measures)


def promotion_performance(purchases: DataFrame) -> DataFrame:
    """Compute sales, first-time payers and the seven-day repurchase rate per promotion.

    Purchases are pre-aggregated by player and hour. Any purchase before the bucket's last timestamp is followed by
    a repurchase within the window. Those at the last timestamp only need to be compared with the first purchase in
    the player's next non-empty bucket.
    """
    hourly = (
        filter_attributed_events(purchases)
        .groupBy("player_id", "event_timestamp", "promotion_id")
        .agg(
            *aliased_exprs(
                purchases="count(*)",
                spend_cents=total(PRICE_CENTS),
                hour=time_bucket("event_timestamp"),
            )
        )
        .selectExpr(
            "*", f"max(event_timestamp) {over(['player_id', 'hour'])} AS closed_at"
        )
        .groupBy("player_id", "hour", "closed_at", "promotion_id")
        .agg(
            *aliased_exprs(
                purchases="sum(purchases)",
                closing="sum(IF(event_timestamp = closed_at, purchases, 0))",
                first_at="min(event_timestamp)",
                spend_cents="sum(spend_cents)",
            )
        )
    )
    next_purchase_at = (
        f"min(first_at) {over(['player_id'], ['hour DESC'], RANGE_BEFORE_CURRENT)}"
    )
    flagged = hourly.selectExpr(
        "*",
        f"{millis_between('closed_at', next_purchase_at)} <= {REPURCHASE_WINDOW_HOURS * MS_PER_HOUR} AS is_followed",
        f"first_at = min(first_at) {over(['player_id'], ['hour DESC'], ALL_ROWS)} AS is_first",
    )
    per_buyer = flagged.groupBy("player_id", "promotion_id").agg(
        *aliased_exprs(
            purchases="sum(purchases)",
            spend_cents="sum(spend_cents)",
            was_won="bool_or(is_first)",
            followed="sum(IF(is_followed, purchases, purchases - closing))",
        )
    )
    return per_buyer.groupBy("promotion_id").agg(
        *aliased_exprs(
            purchases="sum(purchases)",
            buyers="count(*)",
            revenue_usd=cents_to_dollars("sum(spend_cents)"),
            new_payers="count_if(was_won)",
            followed_purchases="sum(followed)",
            follow_rate_pct=percent("sum(followed)", "sum(purchases)"),
        )
    )


def shop_chest_attribution(
    events: DataFrame, within_minutes: int = ATTRIBUTION_WINDOW_MINUTES
) -> DataFrame:
    """Attribute each shop chest to the player's latest purchase within the lookback window, if any.

    Implements an as-of join without a physical join by forward-filling the latest purchase over a single timeline
    of purchase and chest events.
    """
    timeline = with_running_maxima(
        filter_attributed_events(events)
        .filter(f"{IS_PURCHASE} OR chest_source = 'SHOP_PURCHASE'")
        .drop("chest_source"),
        keys=["player_id"],
        order=["event_timestamp", f"{IS_PURCHASE} DESC", "event_id NULLS FIRST"],
        latest=f"IF({IS_PURCHASE}, struct(event_timestamp AS bought_at, event_id, gem_package_id), NULL)",
    )
    is_within_window = f"{millis_between('latest.bought_at', 'event_timestamp')} <= {within_minutes * MS_PER_MINUTE}"
    return (
        timeline.filter(f"NOT {IS_PURCHASE}")
        .selectExpr("*", f"IF({is_within_window}, latest, NULL) AS purchase")
        .selectExpr(
            "event_id AS chest_event_id",
            "player_id",
            "event_timestamp AS opened_at",
            "purchase.event_id AS purchase_event_id",
            "purchase.gem_package_id",
            f"{millis_between('purchase.bought_at', 'event_timestamp')} AS delay_ms",
        )
    )


def compute_currency_flow(events: DataFrame) -> DataFrame:
    """Compute daily gold and gem inflows, gold spent, and the running balance of gold in circulation."""
    daily_totals = (
        events.filter("event_timestamp IS NOT NULL")
        .groupBy(*aliased_exprs(activity_date=EVENT_DATE))
        .agg(
            *aliased_exprs(
                gold_earned=total("gold_received"),
                gold_spent=total("gold_cost"),
                gems_bought=total("gem_amount"),
                gems_found=total("gems_received"),
            )
        )
    )
    return daily_totals.selectExpr(
        "activity_date",
        "gold_earned",
        "gold_spent",
        "gold_earned - gold_spent AS net_gold",
        f"sum(gold_earned - gold_spent) {over(order=['activity_date'], frame=ROWS_THROUGH_CURRENT)} AS gold_in_circulation",
        "gems_bought",
        "gems_found",
    )
