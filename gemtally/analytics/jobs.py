"""Job entry points for the analytics modules.

``data_dir`` is either a warehouse, whose stored tables are read, or a data folder from which the tables are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemtally.analytics import cards, engagement, market, network, sketches, spending
from gemtally.model import (
    CHESTS,
    EVENT_KINDS,
    PURCHASES,
    TRADES,
    UPGRADES,
    EventSelection,
)
from gemtally.plans import catalog
from gemtally.plans.revision import Revision
from gemtally.plans.tables import Tables
from gemtally.sources.scratch import resolve_output_folder
from gemtally.sources.warehouse import Warehouse

_PLAYER_TIME_COLUMNS = ("player_id", "event_timestamp")


def cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per player by cohort and day number."""
    return engagement.cohort_curves(Tables(spark, data_dir).read(catalog.PLAYER_DAYS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, weekly and monthly active users, and stickiness, for every day."""
    return engagement.rolling_active_users(
        Tables(spark, data_dir).read(catalog.PLAYER_DAYS)
    )


def player_lifecycle_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly growth accounting: new, retained, returned and lapsed players."""
    return engagement.compute_weekly_lifecycle(
        Tables(spark, data_dir).read(catalog.PLAYER_DAYS)
    )


def play_sessions(
    spark: SparkSession,
    data_dir: str,
    pause_minutes: int = engagement.SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each player's events by inactivity gap, since session IDs are unreliable."""
    return engagement.play_sessions(
        Tables(spark, data_dir).read(catalog.ACTIVITY), pause_minutes
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's conversion funnel: first chest, upgrade, purchase and repeat purchase."""
    return engagement.conversion_funnel(
        Tables(spark, data_dir).events(EVENT_KINDS, *_PLAYER_TIME_COLUMNS)
    )


def first_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative payer conversion by account age, to help time a starter offer."""
    return engagement.compute_first_purchase_curve(
        Tables(spark, data_dir).read(catalog.PROFILES)
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchases at which each player's spending segment changed."""
    purchases = Tables(spark, data_dir).events(
        [PURCHASES], "event_id", *_PLAYER_TIME_COLUMNS, "usd_price"
    )
    return spending.segment_transitions(purchases)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of total revenue from each top percentile of paying players."""
    return spending.revenue_concentration(
        Tables(spark, data_dir).events([PURCHASES], "player_id", "usd_price")
    )


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and buyers by platform, payment method and package, including all subtotals."""
    columns = (
        "player_id",
        "platform",
        "payment_method",
        "gem_package_id",
        "usd_price",
        "gem_amount",
    )
    return spending.compute_revenue_breakdown(
        Tables(spark, data_dir).events([PURCHASES], *columns)
    )


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promotions by revenue, new payers acquired and repeat purchases within a week."""
    purchases = Tables(spark, data_dir).events(
        [PURCHASES], *_PLAYER_TIME_COLUMNS, "usd_price", "promotion_id"
    )
    return spending.promotion_performance(purchases)


def shop_chest_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each shop chest to the gem purchase that most likely funded it."""
    columns = ("event_id", *_PLAYER_TIME_COLUMNS, "gem_package_id", "chest_source")
    return spending.shop_chest_attribution(
        Tables(spark, data_dir).events([PURCHASES, CHESTS], *columns)
    )


def currency_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily gold and gem inflows with gold spent on upgrades, to monitor inflation."""
    columns = (
        "event_timestamp",
        "gem_amount",
        "gold_cost",
        "gold_received",
        "gems_received",
    )
    return spending.compute_currency_flow(
        Tables(spark, data_dir).events([PURCHASES, UPGRADES, CHESTS], *columns)
    )


def player_card_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inflow, outflow and balance of copies per player and card."""
    tables = Tables(spark, data_dir)
    upgrades = tables.events(
        [UPGRADES], "player_id", "card_id", "cards_consumed", "new_level"
    )
    trades = tables.events(
        [TRADES], "player_id", "counterparty_player_id", *market.SWAP_COLUMNS
    )
    return cards.build_card_ledger(
        tables.drops("player_id", "card_id", "quantity"), upgrades, trades
    )


def upgrade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report player counts, median time to upgrade and upgrade-history discontinuities per rarity and level."""
    columns = (
        "event_id",
        *_PLAYER_TIME_COLUMNS,
        "card_id",
        "card_rarity",
        "previous_level",
        "new_level",
    )
    return cards.upgrade_progression(
        Tables(spark, data_dir).events([UPGRADES], *columns)
    )


def legendary_dry_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current streak of chests without a legendary card."""
    chest_selection = EventSelection(
        (CHESTS,),
        ("event_id", *_PLAYER_TIME_COLUMNS, "cards_received_raw"),
        drop_fields=("card_rarity",),
    )
    return cards.compute_legendary_dry_streaks(
        Tables(spark, data_dir).read(chest_selection)
    )


def card_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of card pairs upgraded by the same players, as a proxy for popular decks."""
    return cards.compute_card_pair_lift(
        Tables(spark, data_dir).events([UPGRADES], "player_id", "card_id")
    )


def arena_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players, payers and revenue by highest arena reached."""
    tables = Tables(spark, data_dir)
    upgrades = tables.events([UPGRADES], "player_id", "card_id")
    return cards.compute_arena_progress(
        upgrades, tables.read(catalog.PROFILES), tables.inputs.lookup("card_catalog")
    )


def card_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median exchange rate for each pair of cards in completed trades."""
    return market.compute_exchange_rates(
        Tables(spark, data_dir).events([TRADES], *market.SWAP_COLUMNS)
    )


def card_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a relative value for each card to the quantities exchanged in completed trades."""
    return market.compute_value_index(
        Tables(spark, data_dir).events([TRADES], *market.SWAP_COLUMNS)
    )


def trade_value_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value each player gave and received in trades, to detect accounts that extract value from others."""
    trades = Tables(spark, data_dir).events(
        [TRADES], "player_id", "counterparty_player_id", *market.SWAP_COLUMNS
    )
    return market.compute_value_flow(trades)


def card_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card's daily trade requests against a trailing two-week baseline, to detect demand spikes."""
    return market.compute_demand_spikes(
        Tables(spark, data_dir).read(catalog.CARD_REQUESTS)
    )


def trade_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the completed-trade graph."""
    return network.find_trade_components(
        Tables(spark, data_dir).events([TRADES], *network.EDGE_COLUMNS)
    )


def trader_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = network.PAGERANK_ITERATIONS
) -> DataFrame:
    """Score players by PageRank in the trade graph, to identify market hubs and accounts that accumulate cards."""
    return network.compute_trader_pagerank(
        Tables(spark, data_dir).events([TRADES], *network.EDGE_COLUMNS), iterations
    )


def trade_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-player cycles in the trade graph, a sign of card laundering."""
    return network.trade_rings(
        Tables(spark, data_dir).events([TRADES], *network.EDGE_COLUMNS)
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches of active players and use them to estimate DAU, WAU and MAU."""
    # Write to a separate folder so this job can run concurrently with the warehouse refresh.
    warehouse = Warehouse(spark, f"{resolve_output_folder(spark, output_dir)}/sketches")
    events = Tables(spark, data_dir).events(EVENT_KINDS, *_PLAYER_TIME_COLUMNS)
    revision = Revision(warehouse)
    revision.replace(
        sketches.DAILY_SKETCHES, sketches.build_daily_player_sketches(events)
    )
    revision.publish()
    return sketches.estimate_rolling_active_users(
        warehouse.read(sketches.DAILY_SKETCHES)
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of lifetime spend, per segment and overall."""
    return sketches.estimate_spend_quantiles(
        Tables(spark, data_dir).read(catalog.PROFILES)
    )


def approx_heavy_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts in each raw table without computing exact per-player counts."""
    return sketches.find_heavy_hitters(
        Tables(spark, data_dir).deliveries(EVENT_KINDS, "player_id")
    )
