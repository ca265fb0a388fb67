"""Validate events against the game rules."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from gemtally.functions.money import PRICE_CENTS, percent
from gemtally.functions.sql import aliased_exprs, is_out_of_range, over, union_all
from gemtally.model import CHESTS, PURCHASES, TRADES, UPGRADES, EventKind
from gemtally.operators.deliveries import count_rows_per_kind
from gemtally.operators.sequences import with_running_totals
from gemtally.plans.silver import HAS_LEGENDARY

# (min, max) card quantity per drop and per trade side: first for COMMON cards, then for all other rarities.
DROP_QUANTITY_BOUNDS = ((1, 8), (1, 3))
TRADE_QUANTITY_BOUNDS = ((5, 50), (1, 10))

# Expected percentage of all events for each event kind.
EXPECTED_EVENT_MIX = {CHESTS: 35, UPGRADES: 25, PURCHASES: 25, TRADES: 15}


class Rule(NamedTuple):
    """SQL expressions for a rule's violation condition and, optionally, its expected and actual values."""

    broken: str
    expected: str = "NULL"
    actual: str = "NULL"


def find_violations(events: DataFrame, **rules: Rule) -> DataFrame:
    """Return ``event_id``, ``rule_name``, ``expected_value`` and ``actual_value`` for each rule violation."""
    violation_exprs = ", ".join(
        f"IF({rule.broken}, struct('{name}' AS rule_name, CAST({rule.expected} AS BIGINT) AS expected_value, "
        f"CAST({rule.actual} AS BIGINT) AS actual_value), NULL)"
        for name, rule in rules.items()
    )
    return events.selectExpr("event_id", f"inline(array({violation_exprs}))").filter(
        "rule_name IS NOT NULL"
    )


def _build_equality_rule(actual: str, expected: str) -> Rule:
    return Rule(
        f"{expected} IS NOT NULL AND NOT ({actual} <=> {expected})", expected, actual
    )


def _is_invalid_quantity(
    quantity: str, rarity: str, bounds: tuple[tuple[int, int], tuple[int, int]]
) -> str:
    common, other = bounds
    return f"IF({rarity} = 'COMMON', {is_out_of_range(quantity, *common)}, {is_out_of_range(quantity, *other)})"


def check_upgrade_costs(upgrades: DataFrame, costs: DataFrame) -> DataFrame:
    """Find upgrades that do not add exactly one level, or whose gold or card cost does not match the cost table."""
    expected_costs = costs.withColumnsRenamed(
        {"gold_cost": "listed_gold", "cards_consumed": "listed_cards"}
    )
    return find_violations(
        upgrades.join(expected_costs, ["card_rarity", "previous_level"], "left"),
        level_step=Rule(
            "(new_level = previous_level + 1L) IS NOT TRUE",
            "previous_level + 1L",
            "new_level",
        ),
        no_cost_rule=Rule("listed_gold IS NULL"),
        gold_cost=_build_equality_rule("gold_cost", "listed_gold"),
        cards_consumed=_build_equality_rule("cards_consumed", "listed_cards"),
    )


def check_package_prices(purchases: DataFrame, packages: DataFrame) -> DataFrame:
    """Find purchases of unknown packages, or whose gem amount or price in cents does not match the price list."""
    price_list = packages.selectExpr(
        "gem_package_id", "gem_amount AS listed_gems", f"{PRICE_CENTS} AS listed_cents"
    )
    return find_violations(
        purchases.join(price_list, "gem_package_id", "left"),
        unknown_package=Rule("listed_gems IS NULL"),
        gem_amount=_build_equality_rule("gem_amount", "listed_gems"),
        usd_price=_build_equality_rule(PRICE_CENTS, "listed_cents"),
    )


def check_chest_contents(chests: DataFrame, chest_rules: DataFrame) -> DataFrame:
    """Find chests with an invalid type, drop count, gold amount, card quantity or legendary flag."""
    is_invalid_drop = _is_invalid_quantity(
        "card.quantity", "card.card_rarity", DROP_QUANTITY_BOUNDS
    )
    return find_violations(
        chests.join(chest_rules, "chest_type", "left"),
        unknown_chest_type=Rule("drop_count IS NULL"),
        drop_count=Rule("coalesce(array_size(cards_received_raw), 0) != drop_count"),
        gold_range=Rule(
            f"gold_min IS NOT NULL AND {is_out_of_range('gold_received', 'gold_min', 'gold_max')}"
        ),
        quantity=Rule(f"exists(cards_received_raw, card -> {is_invalid_drop})"),
        legendary_flag=Rule(f"NOT (contained_legendary <=> {HAS_LEGENDARY})"),
    ).select("event_id", "rule_name")


def check_trade_rules(trades: DataFrame) -> DataFrame:
    """Find trades whose counterparty is inconsistent with their status, or whose quantities are out of range."""
    quantity_rules = {
        f"{side}_quantity": Rule(
            _is_invalid_quantity(
                f"{side}_card_quantity", f"{side}_card_rarity", TRADE_QUANTITY_BOUNDS
            )
        )
        for side in ("offered", "requested")
    }
    return find_violations(
        trades,
        missing_counterparty=Rule(
            "trade_status = 'COMPLETED' AND counterparty_player_id IS NULL"
        ),
        unexpected_counterparty=Rule(
            "NOT (trade_status <=> 'COMPLETED') AND counterparty_player_id IS NOT NULL"
        ),
        **quantity_rules,
    ).select("event_id", "rule_name")


def check_card_catalog(
    upgrades: DataFrame, drops: DataFrame, trades: DataFrame, cards: DataFrame
) -> DataFrame:
    """Find references to cards that are missing from the catalog or have a different rarity there."""
    stack_args = ", ".join(
        f"'{side}', {side}_card_id, {side}_card_rarity"
        for side in ("offered", "requested")
    )
    card_references = [
        upgrades.selectExpr(
            "event_id", "'upgrade' AS mentioned_in", "card_id", "card_rarity"
        ),
        drops.selectExpr(
            "event_id", "'drop' AS mentioned_in", "card_id", "card_rarity"
        ),
        trades.selectExpr(
            "event_id",
            f"stack(2, {stack_args}) AS (mentioned_in, card_id, card_rarity)",
        ),
    ]
    return (
        union_all(card_references)
        .join(
            cards.selectExpr("card_id", "card_rarity AS catalog_rarity"),
            "card_id",
            "left",
        )
        .filter("(card_rarity = catalog_rarity) IS NOT TRUE")
        .selectExpr(
            "*",
            "IF(catalog_rarity IS NULL, 'unknown_card', 'wrong_rarity') AS rule_name",
        )
        .groupBy(
            "mentioned_in",
            "event_id",
            "card_id",
            "card_rarity",
            "rule_name",
            "catalog_rarity",
        )
        .agg(*aliased_exprs(mentions="count(*)"))
    )


def check_first_purchase_flags(purchases: DataFrame) -> DataFrame:
    """Find purchases whose first-purchase flag is inconsistent with the player's Kafka ingestion order."""
    numbered_purchases = with_running_totals(
        purchases.filter("player_id IS NOT NULL"),
        keys=["player_id"],
        order=["kafka_ingested_at NULLS LAST", "kafka_partition", "kafka_offset"],
        purchase_number="1",
    )
    return numbered_purchases.filter(
        "(purchase_number = 1) != (is_first_purchase IS TRUE)"
    ).selectExpr(
        "event_id",
        "player_id",
        "purchase_number",
        "IF(purchase_number = 1, 'first_not_flagged', 'repeat_flagged') AS rule_name",
    )


def compare_drop_rates(drops: DataFrame, drop_rates: DataFrame) -> DataFrame:
    """Compare the observed share of drops with the published weight for each chest type and rarity."""
    keys = ["chest_type", "card_rarity"]
    counts = (
        drops.dropna(subset=keys).groupBy(*keys).count().join(drop_rates, keys, "full")
    )
    observed_count = "coalesce(count, 0)"
    observed_pct = percent(observed_count, f"sum(count) {over(['chest_type'])}")
    return counts.selectExpr(
        *keys,
        f"{observed_count} AS observed_drops",
        f"{observed_pct} AS observed_pct",
        "weight_pct",
    )


def compare_event_mix(
    events: DataFrame, expected_mix: Mapping[EventKind, int] = EXPECTED_EVENT_MIX
) -> DataFrame:
    """Compare each event kind's share of all events with its expected share."""
    when_clauses = " ".join(
        f"WHEN '{kind.name}' THEN {pct}" for kind, pct in expected_mix.items()
    )
    return count_rows_per_kind(events).selectExpr(
        "event_kind",
        "row_count AS event_count",
        f"{percent('row_count', f'sum(row_count) {over()}')} AS observed_pct",
        f"CASE event_kind {when_clauses} END AS expected_pct",
    )
