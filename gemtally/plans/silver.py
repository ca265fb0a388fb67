"""Silver tables derived from typed, deduplicated events: card drops and player profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.money import PRICE_CENTS, cents_to_dollars, spend_segment
from gemtally.functions.sql import aliased_exprs, total
from gemtally.functions.times import EVENT_DATE, days_between
from gemtally.model import PURCHASES

IS_PURCHASE = f"(event_kind = '{PURCHASES.name}')"
HAS_LEGENDARY = "(array_contains(cards_received_raw.card_rarity, 'LEGENDARY') IS TRUE)"
IS_COMPLETED_TWO_PLAYER_TRADE = (
    "(trade_status = 'COMPLETED' AND player_id != counterparty_player_id)"
)


def flatten_drops(chests: DataFrame) -> DataFrame:
    """Explode chests into one row per card drop: the chest columns, then ``card_id``, ``card_rarity`` and ``quantity``."""
    return chests.selectExpr("*", "inline(cards_received_raw)").drop(
        "event_kind", "cards_received_raw"
    )


def player_days(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per player and date, including null players and dates.

    Profiles, daily revenue and retention are all derived from this table. Each task pre-aggregates a player's events
    to one row per date before the shuffle, and distinct counts of players or dates become plain counts downstream.
    """
    purchase_time = f"IF({IS_PURCHASE}, event_timestamp, NULL)"
    return events.groupBy("player_id", *aliased_exprs(activity_date=EVENT_DATE)).agg(
        *aliased_exprs(
            first_seen_at="min(event_timestamp)",
            last_seen_at="max(event_timestamp)",
            purchases=f"count_if({IS_PURCHASE})",
            spend_cents=total(PRICE_CENTS),
            first_purchase_at=f"min({purchase_time})",
            last_purchase_at=f"max({purchase_time})",
        )
    )


def player_profiles(days: DataFrame) -> DataFrame:
    """Compute each player's activity, lifetime spend and segment from ``player_days``.

    Events with a null ``player_id`` share one profile, which includes their activity but excludes their purchases.
    """

    def if_player_known(column: str) -> str:
        return f"IF(player_id IS NULL, NULL, {column})"

    total_spend_cents = total(if_player_known("spend_cents"))
    return days.groupBy("player_id").agg(
        *aliased_exprs(
            first_seen_at="min(first_seen_at)",
            last_seen_at="max(last_seen_at)",
            active_days="count(activity_date)",
            total_spend_usd=cents_to_dollars(total_spend_cents),
            total_purchases=total(if_player_known("purchases")),
            first_purchase_at=f"min({if_player_known('first_purchase_at')})",
            last_purchase_at=f"max({if_player_known('last_purchase_at')})",
            player_segment=spend_segment(total_spend_cents),
            account_age_days=days_between("min(activity_date)", "max(activity_date)"),
        )
    )
