"""Card recommendations from an item-to-item model, for a catalog of any size.

The gain from card A to card B is P(B | A) - P(B): how much more likely players who interacted with A are to interact
with B than players overall. Each card keeps its top neighbours by gain, and a player is recommended the cards with the
highest total gain over their interaction history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, over, union_all
from gemtally.functions.times import start_of_day
from gemtally.model import TRADES, UPGRADES, EventSelection
from gemtally.operators.cooccurrence import count_co_occurrences
from gemtally.operators.deliveries import filter_attributed_events
from gemtally.operators.joins import broadcast_if_small
from gemtally.operators.sequences import with_row_number
from gemtally.sources.scratch import checkpointed

NUM_RECOMMENDATIONS = 5
NUM_NEIGHBOURS = 20
INTERACTION_EVENTS = EventSelection(
    (UPGRADES, TRADES), ("player_id", "event_timestamp", "card_id", "requested_card_id")
)


def recommend_cards(
    events: DataFrame,
    catalog: DataFrame,
    cutoff_date: date,
    top_k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend up to ``top_k`` cards to each player who upgraded or requested a catalog card before the cutoff.

    Cards the player has already interacted with are excluded. Popularity breaks ties and is the fallback when a
    player's history yields too few candidates.
    """
    interactions = checkpointed(
        filter_attributed_events(events)
        .filter(f"event_timestamp < {start_of_day(cutoff_date)}")
        .selectExpr("player_id", "coalesce(card_id, requested_card_id) AS card_id")
        .join(catalog, "card_id", "left_semi")
        .distinct()
    )
    catalog_and_interactions = catalog.select("card_id").unionByName(
        interactions, allowMissingColumns=True
    )
    player_counts = catalog_and_interactions.groupBy("card_id").agg(
        *aliased_exprs(fans="count(player_id)")
    )
    by_popularity = with_row_number(player_counts, ["fans DESC", "card_id"], "item")
    cards = broadcast_if_small(
        checkpointed(by_popularity.select("item", "card_id", "fans"))
    )
    player_items = interactions.join(cards, "card_id").selectExpr(
        "player_id AS owner", "item"
    )

    neighbour_candidates = player_items.join(
        broadcast_if_small(checkpointed(_find_item_neighbours(player_items, cards))),
        "item",
    )
    popular_candidates = (
        player_items.groupBy("owner")
        .count()
        .selectExpr("owner", f"explode(sequence(1, count + {top_k})) AS item")
    )
    candidates = union_all(
        [
            neighbour_candidates.selectExpr(
                "owner", "neighbour AS item", "gain", "false AS is_wanted"
            ),
            popular_candidates.selectExpr("*", "0D AS gain", "false AS is_wanted"),
            player_items.selectExpr("*", "0D AS gain", "true AS is_wanted"),
        ]
    )
    # Round the scores so that floating-point summation order cannot affect tie-breaking.
    scores = candidates.groupBy("owner", "item").agg(
        *aliased_exprs(score="round(sum(gain), 9)", is_wanted="bool_or(is_wanted)")
    )
    ranked = scores.filter("NOT is_wanted").selectExpr(
        "owner AS player_id",
        "item",
        f"row_number() {over(['owner'], ['score DESC', 'item'])} AS offer_rank",
    )
    return (
        ranked.filter(f"offer_rank <= {top_k}")
        .join(cards, "item")
        .select("player_id", "offer_rank", "card_id")
    )


def _find_item_neighbours(player_items: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each ``item``'s top ``neighbour`` items by positive ``gain``, P(neighbour | item) - P(neighbour)."""
    pairs = count_co_occurrences(player_items).filter("item_a != item_b")
    symmetric_pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, neighbour)", "owners"
    )
    return (
        symmetric_pairs.join(cards, "item")
        .join(cards.selectExpr("item AS neighbour", "fans AS their_fans"), "neighbour")
        .withColumn(
            "everybody", player_items.selectExpr("count(DISTINCT owner)").scalar()
        )
        .selectExpr(
            "item", "neighbour", "owners / fans - their_fans / everybody AS gain"
        )
        .selectExpr(
            "*", f"row_number() {over(['item'], ['gain DESC', 'neighbour'])} AS place"
        )
        .filter(f"gain > 0 AND place <= {NUM_NEIGHBOURS}")
        .drop("place")
    )
