"""Point-in-time features for each active player, with labels from the following two weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gemtally.functions.money import PRICE_CENTS, cents_to_dollars
from gemtally.functions.sql import aliased_exprs, total
from gemtally.functions.times import days_between, start_of_day
from gemtally.model import EVENT_KINDS, PURCHASES, EventSelection
from gemtally.operators.deliveries import filter_attributed_events

HORIZON_DAYS = 14

# Offsets of the training snapshots, in days before the cutoff. Every label horizon ends by the cutoff.
TRAINING_LAGS = (HORIZON_DAYS, HORIZON_DAYS + 7, HORIZON_DAYS + 14)

SNAPSHOT_EVENTS = EventSelection(
    EVENT_KINDS, ("player_id", "event_timestamp", "usd_price", "chest_source")
)


def _sum_over_lookback(value_expr: str, days: int) -> str:
    return f"sum(IF(age > 0 AND age <= {days}, {value_expr}, 0))"


def _sum_over_horizon(value_expr: str) -> str:
    return f"sum(IF(age <= 0, {value_expr}, 0))"


# Aggregates over a player's daily activity, where ``age`` is 1 for the day before the snapshot.
_FEATURES = {
    "days_since_seen": "min(IF(age > 0, age, NULL))",
    # Capped because training snapshots have less history available than the scoring snapshot.
    "tenure": "least(max(age), 28)",
    **{f"active_days_{days}": _sum_over_lookback("1", days) for days in (7, 14, 28)},
    **{
        f"spend_{days}": cents_to_dollars(
            f"greatest({_sum_over_lookback('spend_cents', days)}, 0)"
        )
        for days in (7, 14, 28)
    },
    **{
        f"{kind.name}_{days}": _sum_over_lookback(kind.name, days)
        for kind in EVENT_KINDS
        for days in (7, 28)
    },
    "shop_chests_28": _sum_over_lookback("shop_chests", 28),
}


def build_player_snapshots(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Build one row per snapshot for each player who was active in the preceding two weeks.

    ``lag_days`` is 0 for the snapshot at the cutoff and one of ``TRAINING_LAGS`` otherwise. ``inputs`` and ``has_paid``
    use only events before the snapshot; the labels ``churned``, ``converted`` and ``actual_usd`` cover its horizon.
    """
    daily_activity = (
        filter_attributed_events(events)
        .groupBy(
            "player_id",
            *aliased_exprs(
                days_to_cut_off=days_between(
                    "event_timestamp", start_of_day(cutoff_date)
                )
            ),
        )
        .agg(
            *aliased_exprs(
                **{
                    kind.name: f"count_if(event_kind = '{kind.name}')"
                    for kind in EVENT_KINDS
                },
                shop_chests="count_if(chest_source = 'SHOP_PURCHASE')",
                spend_cents=total(PRICE_CENTS),
            )
        )
    )
    return (
        daily_activity.selectExpr(
            "*", f"explode(array(0, {', '.join(map(str, TRAINING_LAGS))})) AS lag_days"
        )
        .selectExpr("*", "days_to_cut_off - lag_days AS age")
        .filter(f"age > -{HORIZON_DAYS}")
        .groupBy("player_id", "lag_days")
        .agg(
            *aliased_exprs(
                was_active=f"{_sum_over_lookback('1', HORIZON_DAYS)} > 0",
                has_paid=f"bool_or(age > 0 AND {PURCHASES.name} > 0)",
                inputs=f"array({', '.join(f'log1p({feature})' for feature in _FEATURES.values())})",
                churned=f"{_sum_over_horizon('1')} = 0",
                converted=f"{_sum_over_horizon(PURCHASES.name)} > 0",
                actual_usd=cents_to_dollars(
                    f"greatest({_sum_over_horizon('spend_cents')}, 0)"
                ),
            )
        )
        .filter("was_active")
        .drop("was_active")
    )
