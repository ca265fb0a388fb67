"""Graph analytics on completed trades between players."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs
from gemtally.operators.components import connected_components
from gemtally.operators.cycles import find_three_cycles
from gemtally.operators.joins import find_hot_keys, salted_join
from gemtally.operators.pagerank import pagerank
from gemtally.plans.silver import IS_COMPLETED_TWO_PLAYER_TRADE
from gemtally.sources.scratch import checkpointed

EDGE_COLUMNS = ("trade_status", "player_id", "counterparty_player_id")
PAGERANK_ITERATIONS = 20


def build_trade_edges(trades: DataFrame) -> DataFrame:
    """Build directed edges from player (``source``) to counterparty (``target``), weighted by completed trade count."""
    completed = trades.filter(IS_COMPLETED_TWO_PLAYER_TRADE)
    return completed.groupBy(
        *aliased_exprs(source="player_id", target="counterparty_player_id")
    ).agg(*aliased_exprs(weight="count(*)"))


def _build_trader_vertices(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (vertex, started, accepted)"
    )
    return endpoints.groupBy("vertex").agg(
        *aliased_exprs(out_weight="sum(started)", in_weight="sum(accepted)")
    )


def find_trade_components(trades: DataFrame) -> DataFrame:
    """Assign each trader to a connected component, identified by its smallest player ID (``circle_id``)."""
    edges = checkpointed(build_trade_edges(trades))
    members = checkpointed(
        connected_components(edges).join(_build_trader_vertices(edges), "vertex")
    )
    component_stats = members.groupBy("component").agg(
        *aliased_exprs(
            circle_id="min(vertex)",
            circle_size="count(*)",
            circle_trades="sum(out_weight)",
        )
    )
    salts = find_hot_keys(component_stats, "component", "circle_size")
    return salted_join(
        members, component_stats, "component", salts=salts, spread_by="vertex"
    ).selectExpr("vertex AS player_id", "circle_id", "circle_size", "circle_trades")


def compute_trader_pagerank(
    trades: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each trader's PageRank, with edges directed from the initiating player to the counterparty."""
    edges = checkpointed(build_trade_edges(trades))
    vertices = checkpointed(_build_trader_vertices(edges))
    return vertices.join(pagerank(edges, vertices, iterations), "vertex").selectExpr(
        "vertex AS player_id",
        "out_weight AS trades_started",
        "in_weight AS trades_accepted",
        "score AS influence",
    )


def trade_rings(trades: DataFrame) -> DataFrame:
    """Find all three-player cycles in the trade graph, with the trade count on each edge."""
    edges = trades.filter(IS_COMPLETED_TWO_PLAYER_TRADE).selectExpr(
        "player_id AS source", "counterparty_player_id AS target", "1L AS weight"
    )
    return find_three_cycles(edges).toDF(
        "player_a", "player_b", "player_c", "trades_ab", "trades_bc", "trades_ca"
    )
