"""Card collection, upgrade and co-occurrence analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.money import cents, cents_to_dollars
from gemtally.functions.sql import (
    ROWS_BEFORE_CURRENT,
    aliased_exprs,
    over,
    total,
    union_all,
)
from gemtally.functions.times import MS_PER_HOUR, millis_between
from gemtally.operators.cooccurrence import count_co_occurrences
from gemtally.operators.deliveries import filter_attributed_events
from gemtally.operators.joins import broadcast_if_small
from gemtally.operators.quantiles import twice_median, with_ranks
from gemtally.operators.sequences import with_row_number, with_slice_id, with_previous
from gemtally.plans.silver import HAS_LEGENDARY, IS_COMPLETED_TWO_PLAYER_TRADE
from gemtally.sources.scratch import checkpointed


def build_card_ledger(
    drops: DataFrame, upgrades: DataFrame, trades: DataFrame
) -> DataFrame:
    """Aggregate copy inflows and outflows from chests, trades and upgrades per player and card."""
    trade_legs = """stack(4,
        player_id, offered_card_id, 'traded_out', offered_card_quantity,
        counterparty_player_id, offered_card_id, 'traded_in', offered_card_quantity,
        player_id, requested_card_id, 'traded_in', requested_card_quantity,
        counterparty_player_id, requested_card_id, 'traded_out', requested_card_quantity
    ) AS (player_id, card_id, flow, copies)"""
    null_level = "CAST(NULL AS INT) AS new_level"
    entries = union_all(
        [
            drops.selectExpr(
                "player_id",
                "card_id",
                "'dropped' AS flow",
                "quantity AS copies",
                null_level,
            ),
            upgrades.selectExpr(
                "player_id",
                "card_id",
                "'consumed' AS flow",
                "cards_consumed AS copies",
                "new_level",
            ),
            trades.filter(IS_COMPLETED_TWO_PLAYER_TRADE).selectExpr(
                trade_legs, null_level
            ),
        ]
    )
    flows = ("dropped", "traded_in", "traded_out", "consumed")
    flow_totals = {flow: total(f"IF(flow = '{flow}', copies, 0)") for flow in flows}
    balance = "{dropped} + {traded_in} - {traded_out} - {consumed}".format(
        **flow_totals
    )
    return (
        entries.filter("player_id IS NOT NULL AND card_id IS NOT NULL")
        .groupBy("player_id", "card_id")
        .agg(*aliased_exprs(**flow_totals, balance=balance, top_level="max(new_level)"))
    )


def upgrade_progression(upgrades: DataFrame) -> DataFrame:
    """Compute upgrade and player counts, median time to upgrade and chain breaks per rarity and level.

    A chain break is an upgrade whose ``previous_level`` differs from the ``new_level`` of the player's preceding
    upgrade of that card.
    """
    valid_upgrades = filter_attributed_events(upgrades).dropna(
        subset=["card_id", "previous_level", "new_level"]
    )
    lagged = with_previous(
        valid_upgrades,
        keys=["player_id", "card_id"],
        order=["event_timestamp", "new_level", "event_id NULLS FIRST"],
        level_before="new_level",
        time_before="event_timestamp",
    )
    level_keys = ["card_rarity", "new_level"]
    steps = lagged.selectExpr(
        *level_keys,
        "player_id",
        "level_before != previous_level AS is_break",
        f"IF(level_before = previous_level, {millis_between('time_before', 'event_timestamp')}, NULL) AS wait_ms",
    )
    # Grouping sets produce the distinct players and the wait-time histogram in a single pass.
    counts = steps.groupingSets(
        [[*level_keys, "player_id"], [*level_keys, "wait_ms"]],
        *level_keys,
        "player_id",
        "wait_ms",
    ).agg(*aliased_exprs(steps="count(*)", breaks="count_if(is_break)"))
    histogram = counts.groupBy(*level_keys, "wait_ms").agg(
        *aliased_exprs(
            players="count(player_id)",
            upgrades="sum(IF(player_id IS NULL, steps, 0))",
            breaks="sum(IF(player_id IS NULL, breaks, 0))",
        )
    )
    ranked = with_ranks(histogram, keys=level_keys, value="wait_ms", weight="upgrades")
    return ranked.groupBy(*level_keys).agg(
        *aliased_exprs(
            upgrades="sum(upgrades)",
            players="sum(players)",
            chain_breaks="sum(breaks)",
            median_hours=f"{twice_median('wait_ms')} / {2 * MS_PER_HOUR}",
        )
    )


def compute_legendary_dry_streaks(chests: DataFrame) -> DataFrame:
    """Compute each player's longest and current streak of chests without a legendary card.

    Each slice of a player's chests is aggregated independently, and streaks that cross slice boundaries are
    derived from those aggregates.
    """
    sort_keys = ["event_timestamp", "event_id NULLS FIRST"]
    slice_keys = ["player_id", "slice"]
    chest_opens = filter_attributed_events(chests).selectExpr(
        "player_id", "event_timestamp", "event_id", f"{HAS_LEGENDARY} AS is_lucky"
    )
    slice_stats = (
        with_slice_id(chest_opens, ["player_id"], sort_keys)
        .selectExpr(
            "*",
            f"IF(is_lucky, CAST(row_number() {over(slice_keys, sort_keys)} AS BIGINT), NULL) AS lucky_place",
        )
        .selectExpr(
            "*",
            f"lucky_place - 1 - max(lucky_place) {over(slice_keys, sort_keys, ROWS_BEFORE_CURRENT)} AS run_ended",
        )
        .groupBy(*slice_keys)
        .agg(
            *aliased_exprs(
                chests="count(*)",
                lucky="count(lucky_place)",
                first_lucky="min(lucky_place)",
                last_lucky="max(lucky_place)",
                longest_inside="max(run_ended)",
            )
        )
    )
    preceding_window = over(["player_id"], ["slice"], ROWS_BEFORE_CURRENT)
    with_offsets = slice_stats.selectExpr(
        "*", f"coalesce(sum(chests) {preceding_window}, 0) AS earlier"
    ).selectExpr(
        "*",
        f"earlier + first_lucky - 1 - coalesce(max(earlier + last_lucky) {preceding_window}, 0) AS run_brought_in",
    )
    current_streak = "sum(chests) - coalesce(max(earlier + last_lucky), 0)"
    return with_offsets.groupBy("player_id").agg(
        *aliased_exprs(
            chests="sum(chests)",
            lucky_chests="sum(lucky)",
            longest_dry_streak=f"greatest(max(longest_inside), max(run_brought_in), {current_streak})",
            current_dry_streak=current_streak,
        )
    )


def compute_card_pair_lift(upgrades: DataFrame) -> DataFrame:
    """Compute the lift (observed over expected co-occurrence) of each pair of cards upgraded by the same player."""
    player_cards = checkpointed(
        upgrades.select("player_id", "card_id").dropna().distinct()
    )
    ranked_cards = with_row_number(
        player_cards.groupBy("card_id").count(), ["count DESC", "card_id"], "place"
    )
    card_lookup = broadcast_if_small(
        checkpointed(ranked_cards.selectExpr("place - 1 AS item", "card_id", "count"))
    )
    co_occurrences = count_co_occurrences(
        player_cards.join(card_lookup, "card_id").selectExpr(
            "player_id AS owner", "item"
        )
    )
    pairs = co_occurrences.filter("item_a != item_b")
    for side in ("a", "b"):
        side_lookup = card_lookup.selectExpr(
            f"item AS item_{side}", f"struct(card_id, count) AS {side}"
        )
        pairs = pairs.join(side_lookup, f"item_{side}")
    return (
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "owners")
        .withColumn(
            "everybody", player_cards.selectExpr("count(DISTINCT player_id)").scalar()
        )
        .selectExpr(
            "a.card_id AS card_a",
            "b.card_id AS card_b",
            "a.count AS players_a",
            "b.count AS players_b",
            "owners AS players_both",
            "CAST(owners AS DOUBLE) * everybody / (CAST(a.count AS DOUBLE) * b.count) AS lift",
        )
    )


def compute_arena_progress(
    upgrades: DataFrame, profiles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate players, payers and revenue by the highest arena each player is known to have reached.

    Events have no arena field, so it is inferred from upgrades: a card can be upgraded only after reaching the
    arena that unlocks it. Players who have not upgraded any catalog card are grouped under a null arena.
    """
    highest_arenas = (
        upgrades.join(catalog, "card_id")
        .groupBy("player_id")
        .agg(*aliased_exprs(arena="max(arena_unlock)"))
    )
    return (
        profiles.filter("player_id IS NOT NULL")
        .join(highest_arenas, "player_id", "left")
        .groupBy("arena")
        .agg(
            *aliased_exprs(
                players="count(*)",
                payers="count_if(total_purchases > 0)",
                revenue_usd=cents_to_dollars(f"sum({cents('total_spend_usd')})"),
                avg_active_days="avg(active_days)",
            )
        )
    )
