"""Player acquisition, retention, session and conversion metrics.

Windows partitioned by player run only on pre-aggregated rows, one per day, week or time bucket, so partition size
is bounded by the time range regardless of how many events a player sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemtally.functions.money import PRICE_CENTS, cents_to_dollars, percent
from gemtally.functions.sql import ROWS_THROUGH_CURRENT, aliased_exprs, over, total
from gemtally.functions.times import (
    MS_PER_HOUR,
    MS_PER_MINUTE,
    days_between,
    millis_between,
    monday_of,
    time_bucket,
)
from gemtally.model import CHESTS, PURCHASES, UPGRADES
from gemtally.operators.deliveries import filter_attributed_events
from gemtally.operators.quantiles import twice_median, with_ranks
from gemtally.plans.gold import build_cohort_activity
from gemtally.plans.silver import IS_PURCHASE

# Lookback windows, in calendar days, for daily, weekly and monthly active users.
ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}

SESSION_GAP_MINUTES = 30

_FUNNEL_BUCKET_MINUTES = 15


def _drop_null_keys(player_days: DataFrame) -> DataFrame:
    return player_days.filter("player_id IS NOT NULL AND activity_date IS NOT NULL")


def cohort_curves(player_days: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per player by cohort and day number."""
    curves = (
        build_cohort_activity(_drop_null_keys(player_days))
        .groupBy("cohort_date", "day_number")
        .agg(*aliased_exprs(active_players="count(*)", spend_cents="sum(spend_cents)"))
    )
    cumulative_window = over(["cohort_date"], ["day_number"], ROWS_THROUGH_CURRENT)
    cohort_size = f"first(active_players) {cumulative_window}"
    return curves.selectExpr(
        "cohort_date",
        "day_number",
        f"{cohort_size} AS cohort_size",
        "active_players",
        f"{percent('active_players', cohort_size)} AS retention_pct",
        f"{cents_to_dollars('spend_cents')} AS revenue_usd",
        f"{cents_to_dollars(f'sum(spend_cents) {cumulative_window}')} / {cohort_size} AS cumulative_ltv",
    )


def rolling_active_users(player_days: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU for every date with activity.

    Each active day contributes +1 on that date and -1 when it leaves the window or the player is next active,
    whichever comes first. The counts are running sums of these deltas, which avoids exploding each player across
    every date in the window.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS.values())
    next_date = f"lead(activity_date) {over(['player_id'], ['activity_date'])}"
    interval_counts = (
        _drop_null_keys(player_days)
        .selectExpr(
            "activity_date",
            f"least(datediff({next_date}, activity_date), {max_window_days}) AS until_next",
        )
        .groupBy("activity_date", "until_next")
        .count()
    )
    stack_args = ", ".join(
        f"'{metric}', activity_date, count, '{metric}', date_add(activity_date, least(until_next, {window_days})), -count"
        for metric, window_days in ACTIVE_USER_WINDOW_DAYS.items()
    )
    deltas = (
        interval_counts.selectExpr(
            f"stack({2 * len(ACTIVE_USER_WINDOW_DAYS)}, {stack_args}) AS (measure, activity_date, change)"
        )
        .groupBy("activity_date")
        .agg(
            *aliased_exprs(
                **{
                    metric: f"sum(IF(measure = '{metric}', change, 0))"
                    for metric in ACTIVE_USER_WINDOW_DAYS
                }
            )
        )
    )
    cumulative_window = over(order=["activity_date"], frame=ROWS_THROUGH_CURRENT)
    return (
        deltas.selectExpr(
            "activity_date",
            *(
                f"sum({metric}) {cumulative_window} AS {metric}"
                for metric in ACTIVE_USER_WINDOW_DAYS
            ),
        )
        .filter("dau > 0")
        .selectExpr("*", f"{percent('dau', 'mau')} AS stickiness_pct")
    )


def compute_weekly_lifecycle(player_days: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed players for every week with activity."""
    player_weeks = (
        _drop_null_keys(player_days)
        .selectExpr("player_id", f"{monday_of('activity_date')} AS week_start")
        .distinct()
    )
    gap_days = (
        f"datediff(week_start, lag(week_start) {over(['player_id'], ['week_start'])})"
    )
    weekly_counts = (
        player_weeks.selectExpr("week_start", f"{gap_days} AS days_since")
        .groupBy("week_start")
        .agg(
            *aliased_exprs(
                active_players="count(*)",
                new_players="count_if(days_since IS NULL)",
                retained_players="count_if(days_since = 7)",
                returned_players="count_if(days_since > 7)",
            )
        )
    )
    prior_week_window = over(
        order=["unix_date(week_start)"],
        frame="RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING",
    )
    return weekly_counts.selectExpr(
        "*",
        f"coalesce(sum(active_players) {prior_week_window}, 0) - retained_players AS lapsed_players",
    )


def play_sessions(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per session, splitting a player's events at inactivity gaps longer than ``gap_minutes``.

    A time bucket of that length cannot contain such a gap, so events are pre-aggregated per bucket and only the
    buckets are sorted.
    """
    buckets = (
        filter_attributed_events(events)
        .groupBy(
            "player_id",
            *aliased_exprs(slot=time_bucket("event_timestamp", gap_minutes)),
        )
        .agg(
            *aliased_exprs(
                first_at="min(event_timestamp)",
                last_at="max(event_timestamp)",
                events="count(*)",
                purchases=f"count_if({IS_PURCHASE})",
                spend_cents=total(PRICE_CENTS),
            )
        )
    )
    gap_ms = millis_between(f"lag(last_at) {over(['player_id'], ['slot'])}", "first_at")
    return (
        buckets.selectExpr(
            "*", f"{gap_ms} > {gap_minutes * MS_PER_MINUTE} AS follows_pause"
        )
        .selectExpr(
            "*",
            f"count_if(follows_pause) {over(['player_id'], ['slot'], ROWS_THROUGH_CURRENT)} AS session",
        )
        .groupBy("player_id", "session")
        .agg(
            *aliased_exprs(
                session_start="min(first_at)",
                session_end="max(last_at)",
                event_count="sum(events)",
                purchase_count="sum(purchases)",
                revenue_usd=cents_to_dollars("sum(spend_cents)"),
            )
        )
        .drop("session")
    )


def compute_funnel_stages(events: DataFrame) -> DataFrame:
    """Find the timestamps of each player's first event, first chest, next upgrade, next purchase and last purchase.

    Only a few timestamps in a time bucket can determine these stages, regardless of the stage the player reached
    earlier. Each bucket is reduced to those candidates before the stages are resolved. Timestamps are deduplicated
    first, so a bucket's row count is bounded by its length in milliseconds, without collecting rows into a set.
    """
    chest_ts, upgrade_ts, purchase_ts = (
        f"IF(event_kind = '{kind.name}', event_timestamp, NULL)"
        for kind in (CHESTS, UPGRADES, PURCHASES)
    )

    def min_since(ts_expr: str, start: str) -> str:
        return f"min(IF(event_timestamp >= {start}, {ts_expr}, NULL))"

    def array_min_since(array_col: str, start: str) -> str:
        return f"array_min(filter({array_col}, moment -> moment >= {start}))"

    bucket_window = over(["player_id", "slot"])
    post_upgrade_purchases = ", ".join(
        min_since(purchase_ts, start) for start in ("upgrade", "after_chest")
    )
    candidates = (
        filter_attributed_events(events)
        .select("player_id", "event_kind", "event_timestamp")
        .distinct()
        .selectExpr(
            "*", f"{time_bucket('event_timestamp', _FUNNEL_BUCKET_MINUTES)} AS slot"
        )
        .selectExpr(
            "*",
            f"min({chest_ts}) {bucket_window} AS chest",
            f"min({upgrade_ts}) {bucket_window} AS upgrade",
        )
        .selectExpr(
            "*", f"{min_since(upgrade_ts, 'chest')} {bucket_window} AS after_chest"
        )
        .groupBy("player_id", "slot")
        .agg(
            *aliased_exprs(
                opening="min(event_timestamp)",
                chest="min(chest)",
                upgrades="array(min(upgrade), min(after_chest))",
                purchases=f"array(min({purchase_ts}), {post_upgrade_purchases}, max({purchase_ts}))",
            )
        )
    )
    return (
        candidates.selectExpr("*", f"min(chest) {over(['player_id'])} AS chest_at")
        .selectExpr(
            "*",
            f"min({array_min_since('upgrades', 'chest_at')}) {over(['player_id'])} AS upgrade_at",
        )
        .groupBy("player_id", "chest_at", "upgrade_at")
        .agg(
            *aliased_exprs(
                first_seen_at="min(opening)",
                purchase_at=f"min({array_min_since('purchases', 'upgrade_at')})",
                last_purchase_at="max(array_max(purchases))",
            )
        )
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute the player count at each funnel stage and the median time to purchase per weekly cohort.

    See ``compute_funnel_stages`` for the stage definitions.
    """
    stage_aggs = {
        "players": "count(*)",
        "opened_chest": "count(chest_at)",
        "upgraded": "count(upgrade_at)",
        "purchased": "count(purchase_at)",
        "repurchased": "count_if(last_purchase_at > purchase_at)",
    }
    histogram = (
        compute_funnel_stages(events)
        .groupBy(
            *aliased_exprs(
                cohort_week=monday_of("first_seen_at"),
                wait_ms=millis_between("first_seen_at", "purchase_at"),
            )
        )
        .agg(*aliased_exprs(**stage_aggs))
    )
    ranked = with_ranks(
        histogram, keys=["cohort_week"], value="wait_ms", weight="players"
    )
    return ranked.groupBy("cohort_week").agg(
        *aliased_exprs(
            **{stage: f"sum({stage})" for stage in stage_aggs},
            median_hours_to_purchase=f"{twice_median('wait_ms')} / {2 * MS_PER_HOUR}",
        )
    )


def compute_first_purchase_curve(profiles: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of cumulative payer conversion by days since a player was first seen.

    Non-payers are right-censored at their last active day, so new and lapsed players do not bias the curve
    downward.
    """
    day_number = f"coalesce({days_between('first_seen_at', 'first_purchase_at')}, account_age_days)"
    exit_counts = (
        profiles.filter("player_id IS NOT NULL AND first_seen_at IS NOT NULL")
        .groupBy(*aliased_exprs(day_number=day_number))
        .agg(
            *aliased_exprs(
                leaving="count(*)", first_purchases="count(first_purchase_at)"
            )
        )
    )
    at_risk = f"sum(leaving) {over(order=['day_number DESC'], frame=ROWS_THROUGH_CURRENT)} AS players_at_risk"
    survival_prob = F.product(F.expr("1 - first_purchases / players_at_risk")).over(
        Window.orderBy("day_number")
    )
    risk_table = exit_counts.selectExpr("day_number", at_risk, "first_purchases")
    return risk_table.withColumn("converted_pct", 100 * (1 - survival_prob))
