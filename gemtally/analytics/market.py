"""Card valuation and demand metrics derived from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, over
from gemtally.operators.joins import broadcast_if_small
from gemtally.operators.least_squares import fit_differences
from gemtally.operators.quantiles import twice_median, with_ranks
from gemtally.plans.gold import aggregate_trade_demand
from gemtally.plans.silver import IS_COMPLETED_TWO_PLAYER_TRADE
from gemtally.sources.scratch import checkpointed

BASELINE_DAYS = 14

SWAP_COLUMNS = (
    "trade_status",
    "offered_card_id",
    "offered_card_quantity",
    "requested_card_id",
    "requested_card_quantity",
)

_VALID_SWAP_CONDITION = (
    "trade_status = 'COMPLETED' AND offered_card_id != requested_card_id "
    "AND offered_card_quantity > 0 AND requested_card_quantity > 0"
)


def get_completed_swaps(trades: DataFrame) -> DataFrame:
    """Return completed trades of two different cards, normalized so that ``card_a`` has the smaller ID."""
    is_a_offered = "offered_card_id < requested_card_id"
    return trades.filter(_VALID_SWAP_CONDITION).selectExpr(
        "least(offered_card_id, requested_card_id) AS card_a",
        "greatest(offered_card_id, requested_card_id) AS card_b",
        f"IF({is_a_offered}, offered_card_quantity, requested_card_quantity) AS copies_a",
        f"IF({is_a_offered}, requested_card_quantity, offered_card_quantity) AS copies_b",
    )


def compute_exchange_rates(trades: DataFrame) -> DataFrame:
    """Compute each card pair's trade volume and exact median rate, in copies of ``card_b`` per copy of ``card_a``."""
    pair_keys = ["card_a", "card_b"]
    histogram = (
        get_completed_swaps(trades)
        .groupBy(*pair_keys, *aliased_exprs(rate="copies_b / copies_a"))
        .agg(
            *aliased_exprs(
                trades="count(*)", copies_a="sum(copies_a)", copies_b="sum(copies_b)"
            )
        )
    )
    ranked = with_ranks(histogram, keys=pair_keys, value="rate", weight="trades")
    return ranked.groupBy(*pair_keys).agg(
        *aliased_exprs(
            trade_count="sum(trades)",
            quantity_a="sum(copies_a)",
            quantity_b="sum(copies_b)",
            median_rate=f"{twice_median('rate')} / 2",
        )
    )


def compute_value_index(trades: DataFrame) -> DataFrame:
    """Fit one value per card by least squares on log exchange rates, normalized to a geometric mean of 1."""
    pair_stats = (
        get_completed_swaps(trades)
        .groupBy(*aliased_exprs(item_a="card_a", item_b="card_b"))
        .agg(
            *aliased_exprs(
                observations="count(*)", difference="sum(ln(copies_b / copies_a))"
            )
        )
    )
    log_values = fit_differences(pair_stats)
    return log_values.selectExpr(
        "item AS card_id", "observations AS trade_count", "exp(level) AS value_index"
    )


def compute_value_flow(trades: DataFrame) -> DataFrame:
    """Compute the value of the cards each player gave and received in trades, priced by ``compute_value_index``.

    An account that consistently receives far more than it gives is accumulating cards from others, often in
    exchange for real money.
    """
    trades = checkpointed(trades.filter(_VALID_SWAP_CONDITION))
    card_values = broadcast_if_small(compute_value_index(trades).drop("trade_count"))
    priced_trades = trades.filter(IS_COMPLETED_TWO_PLAYER_TRADE)
    for side in ("offered", "requested"):
        priced_trades = priced_trades.join(
            card_values.toDF(f"{side}_card_id", f"{side}_value"), f"{side}_card_id"
        )
    offered = "offered_value * offered_card_quantity"
    requested = "requested_value * requested_card_quantity"
    trade_legs = f"stack(2, player_id, {offered}, {requested}, counterparty_player_id, {requested}, {offered})"
    return (
        priced_trades.selectExpr(f"{trade_legs} AS (player_id, given, received)")
        .groupBy("player_id")
        .agg(
            *aliased_exprs(
                trades="count(*)",
                value_given="sum(given)",
                value_received="sum(received)",
                net_value="sum(received - given)",
            )
        )
    )


def compute_demand_spikes(
    trades: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the z-score of each card's daily requests against the preceding ``baseline_days`` calendar days."""
    daily_demand = aggregate_trade_demand(trades).filter(
        "card_id IS NOT NULL AND activity_date IS NOT NULL"
    )
    baseline_frame = f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    baseline_window = over(["card_id"], ["unix_date(activity_date)"], baseline_frame)
    # Integer arithmetic keeps the standard deviation exactly 0 when all counts are equal.
    baseline_sums = daily_demand.selectExpr(
        "card_id",
        "activity_date",
        "trade_demand AS requests",
        f"coalesce(sum(trade_demand) {baseline_window}, 0) AS total",
        f"coalesce(sum(CAST(trade_demand AS DECIMAL(18, 0)) * trade_demand) {baseline_window}, 0) AS squares",
    )
    mean = f"total / {baseline_days}"
    stddev = f"sqrt({baseline_days} * squares - CAST(total AS DECIMAL(18, 0)) * total) / {baseline_days}"
    return baseline_sums.selectExpr(
        "card_id",
        "activity_date",
        "requests",
        f"{mean} AS baseline_mean",
        f"{stddev} AS baseline_stddev",
        f"try_divide(requests - {mean}, {stddev}) AS spike_score",
    )
