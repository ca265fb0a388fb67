"""Approximate metrics from fixed-size sketches, which are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gemtally.analytics.engagement import ACTIVE_USER_WINDOW_DAYS
from gemtally.functions.sql import aliased_exprs
from gemtally.functions.times import EVENT_DATE
from gemtally.operators.deliveries import filter_attributed_events
from gemtally.sources.warehouse import StoredTable

# 2**14 HyperLogLog registers: 16 KB per date, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Players tracked per table by the frequent-items sketch. The count error is under 0.03% of the table's rows.
_MAX_TRACKED_PLAYERS = 10_000

SPEND_PERCENTILES = (25, 50, 75, 90, 99)
HEAVY_HITTER_MIN_SHARE = 0.0015

DAILY_SKETCHES = StoredTable(
    name="gold_daily_player_sketches", schema="activity_date DATE, players BINARY"
)


def build_daily_player_sketches(events: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of active players per date."""
    sketch_expr = f"hll_sketch_agg(player_id, {_HLL_LG_CONFIG_K})"
    return (
        filter_attributed_events(events)
        .groupBy(*aliased_exprs(activity_date=EVENT_DATE))
        .agg(*aliased_exprs(players=sketch_expr))
    )


def estimate_rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU for every date that has a sketch."""
    day_offsets = (
        f"explode(sequence(0, {max(ACTIVE_USER_WINDOW_DAYS.values()) - 1})) AS age"
    )
    estimates = {
        f"{metric}_estimate": f"hll_sketch_estimate(hll_union_agg(players) FILTER (WHERE age < {window_days}))"
        for metric, window_days in ACTIVE_USER_WINDOW_DAYS.items()
    }
    return (
        sketches.selectExpr("activity_date AS sketched_on", "players", day_offsets)
        .groupBy(*aliased_exprs(activity_date="date_add(sketched_on, age)"))
        .agg(*aliased_exprs(**estimates, is_active="min(age) = 0"))
        .filter("is_active")
        .drop("is_active")
    )


def estimate_active_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct players active between ``start_date`` and ``end_date``, inclusive."""
    in_range = sketches.filter(
        f"activity_date BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
    )
    return in_range.selectExpr(
        "hll_sketch_estimate(hll_union_agg(players)) AS players_estimate"
    )


def estimate_spend_quantiles(
    profiles: DataFrame, percentiles: Sequence[int] = SPEND_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of lifetime spend, per segment and overall (segment 'ALL')."""
    ranks = ", ".join(map(str, percentiles))
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = (
        f"approx_percentile(total_spend_usd, array({fractions}), {_QUANTILE_ACCURACY})"
    )
    return (
        profiles.filter("player_id IS NOT NULL")
        .selectExpr(
            "explode(array(player_segment, 'ALL')) AS player_segment", "total_spend_usd"
        )
        .groupBy("player_segment")
        .agg(
            *aliased_exprs(
                players="count(*)",
                estimates=f"map_from_arrays(array({ranks}), {estimates})",
            )
        )
        .selectExpr("*", "explode(estimates) AS (percentile_rank, spend_estimate)")
        .selectExpr("player_segment", "percentile_rank", "players", "spend_estimate")
    )


def find_heavy_hitters(deliveries: DataFrame) -> DataFrame:
    """Find the players estimated to account for at least ``HEAVY_HITTER_MIN_SHARE`` of a raw table's rows."""
    max_candidates = int(1.5 / HEAVY_HITTER_MIN_SHARE)
    top_k_expr = f"approx_top_k(player_id, {max_candidates}, {_MAX_TRACKED_PLAYERS})"
    return (
        deliveries.filter("player_id IS NOT NULL")
        .groupBy("event_kind")
        .agg(*aliased_exprs(frequent=top_k_expr, kind_rows="count(*)"))
        .selectExpr(
            "event_kind", "inline(frequent) AS (player_id, rows_estimate)", "kind_rows"
        )
        .filter(f"rows_estimate >= {HEAVY_HITTER_MIN_SHARE} * kind_rows")
    )
