"""Test silver and gold tables against hand-computed results for fifteen deliveries."""

from datetime import date

import pytest

from gemtally.model import CHESTS, PURCHASES, TRADES, UPGRADES
from gemtally.plans import catalog
from gemtally.plans.jobs import refresh_all_tables
from gemtally.plans.tables import Tables
from gemtally.reports import jobs as reports
from tests.comparing import assert_same_rows, collect_rows
from tests.games import DataFolder, drop, make_event


def make_date(day):
    return date(2024, 1, day)


def make_noon_timestamp(day):
    return f"2024-01-{day:02} 12:00"


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build the example warehouse and return its root path.

    Prices fall on the segment thresholds, g1 has a correction, and chest c2 moves player D to an earlier cohort.
    """
    first_purchase = {"is_first_purchase": True}
    promotion = {"promotion_id": "spring"}
    completed_trade = {"trade_status": "COMPLETED", "counterparty_player_id": "Z"}
    folder = DataFolder(tmp_path_factory.mktemp("example"))
    folder.deliver(
        make_event(
            PURCHASES,
            "g1",
            "A",
            make_noon_timestamp(1),
            sent=make_noon_timestamp(1),
            usd_price=400.0,
            **first_purchase,
        ),
        make_event(
            PURCHASES,
            "g1",
            "A",
            make_noon_timestamp(1),
            sent=make_noon_timestamp(2),
            usd_price=500.0,
            **first_purchase,
        ),
        make_event(
            PURCHASES, "g2", "A", make_noon_timestamp(2), usd_price=0.99, **promotion
        ),
        make_event(
            PURCHASES,
            "g3",
            "B",
            "2024-01-01 23:59",
            usd_price=50.0,
            gem_amount=500,
            **first_purchase,
        ),
        make_event(
            PURCHASES,
            "g4",
            "C",
            make_noon_timestamp(2),
            usd_price=0.99,
            **first_purchase,
        ),
        make_event(
            PURCHASES,
            "g5",
            "E",
            make_noon_timestamp(2),
            usd_price=500.0,
            gem_amount=1200,
            **first_purchase,
            **promotion,
        ),
        make_event(UPGRADES, "u1", "B", "2024-01-02 00:01", card_id="x", gold_cost=100),
        make_event(
            UPGRADES, "u2", "A", make_noon_timestamp(8), card_id="x", gold_cost=200
        ),
        make_event(
            UPGRADES,
            "u3",
            "D",
            make_noon_timestamp(8),
            card_id="x",
            gold_cost=400,
            card_rarity="RARE",
        ),
        make_event(
            CHESTS,
            "c1",
            "A",
            make_noon_timestamp(11),
            cards_received=[drop("x", 2), drop("x", 1), drop("y", 3)],
        ),
        make_event(CHESTS, "c2", "D", make_noon_timestamp(1), cards_received=[]),
        make_event(
            CHESTS, "c3", "C", make_noon_timestamp(8), cards_received=[drop("x", 3)]
        ),
        make_event(
            TRADES,
            "t1",
            "A",
            make_noon_timestamp(31),
            requested_card_id="y",
            **completed_trade,
        ),
        make_event(TRADES, "t2", "D", make_noon_timestamp(8), requested_card_id="x"),
        make_event(
            TRADES,
            "t3",
            "C",
            make_noon_timestamp(8),
            requested_card_id="x",
            **completed_trade,
        ),
    )
    root = str(tmp_path_factory.mktemp("warehouse"))
    refresh_all_tables(spark, folder.path, root)
    return root


@pytest.fixture
def tables(spark, warehouse):
    return Tables(spark, warehouse)


def test_segment_thresholds_are_exclusive_and_counterparties_have_no_profile(tables):
    columns = (
        "player_id",
        "active_days",
        "total_spend_usd",
        "total_purchases",
        "player_segment",
        "account_age_days",
    )
    assert_same_rows(
        tables.read(catalog.PROFILES).select(*columns),
        [
            ("A", 5, 500.99, 2, "WHALE", 30),
            ("B", 2, 50.00, 1, "MINNOW", 1),
            ("C", 2, 0.99, 1, "FREE_TO_PLAY", 6),
            ("D", 2, 0.00, 0, "FREE_TO_PLAY", 7),
            ("E", 1, 500.00, 1, "DOLPHIN", 0),
        ],
    )


def test_daily_revenue_keeps_active_days_without_sales(tables):
    assert_same_rows(
        tables.read(catalog.DAILY_REVENUE),
        [
            (make_date(1), 3, 550.00, 2, 2, 183.3333, 66.67),
            (make_date(2), 4, 501.98, 3, 3, 125.4950, 75.00),
            (make_date(8), 3, 0, 0, 0, 0, 0),
            (make_date(11), 1, 0, 0, 0, 0, 0),
            (make_date(31), 1, 0, 0, 0, 0, 0),
        ],
    )


def test_retention_counts_only_the_exact_day(tables):
    assert_same_rows(
        tables.read(catalog.RETENTION),
        [
            (make_date(1), 3, 2, 2, 1, 1, 66.67, 66.67, 33.33, 33.33),
            (make_date(2), 2, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_lifetime_value_rounds_half_away_from_zero(spark, warehouse):
    assert collect_rows(
        reports.ordered_reports(spark, warehouse, "gold_ltv_by_segment")
    ) == [
        ("WHALE", 1, 500.99, 500.99, 500.99, 500.99, 5.0, 2.0, 250.50),
        ("DOLPHIN", 1, 500.00, 500.00, 500.00, 500.00, 1.0, 1.0, 500.00),
        ("MINNOW", 1, 50.00, 50.00, 50.00, 50.00, 2.0, 1.0, 50.00),
        ("FREE_TO_PLAY", 2, 0.50, 0.50, 0.99, 0.99, 2.0, 0.5, 0.99),
    ]


def test_card_economy_repeats_daily_demand_and_supply_for_each_rarity(tables):
    assert_same_rows(
        tables.read(catalog.CARD_ECONOMY),
        [
            ("x", make_date(2), "COMMON", 1, 100, 100, 0, 0, 0, None),
            ("x", make_date(8), "COMMON", 1, 200, 200, 2, 1, 3, 0.667),
            ("x", make_date(8), "RARE", 1, 400, 400, 2, 1, 3, 0.667),
            ("x", make_date(11), None, 0, 0, 0, 0, 0, 3, 0),
            ("y", make_date(11), None, 0, 0, 0, 0, 0, 3, 0),
            ("y", make_date(31), None, 0, 0, 0, 1, 1, 0, None),
        ],
    )


def test_historical_purchases_are_attributed_to_current_segment(tables):
    assert_same_rows(
        tables.read(catalog.SPENDING),
        [
            (make_date(1), "MINNOW", 1, 1, 50.00, 50.00, 500, 1, 0),
            (make_date(1), "WHALE", 1, 1, 500.00, 500.00, 100, 1, 0),
            (make_date(2), "DOLPHIN", 1, 1, 500.00, 500.00, 1200, 1, 1),
            (make_date(2), "FREE_TO_PLAY", 1, 1, 0.99, 0.99, 100, 1, 0),
            (make_date(2), "WHALE", 1, 1, 0.99, 0.99, 100, 0, 1),
        ],
    )


def test_live_feed_filters_by_event_kind(spark, warehouse):
    def get_descriptions(kinds):
        return [
            row[-1]
            for row in collect_rows(
                reports.live_feed(spark, warehouse, kinds, length=3)
            )
        ]

    assert get_descriptions(["gem_purchases"]) == ["Bought 100 gems for $0.99"] * 2 + [
        "Bought 1200 gems for $500.00"
    ]
    assert get_descriptions(["player_trades", "chest_openings", "card_upgrades"]) == [
        "COMPLETED: offered ant for y",
        "Opened SILVER chest (CLAN_WAR)",
        "Upgraded x to level 2",
    ]
    assert get_descriptions([]) == []


def test_ratio_series_for_selected_card_keeps_null_ratios(spark, warehouse):
    series = reports.card_ratio_series(spark, warehouse, card_id="y")
    assert_same_rows(
        series, [(1, "y", make_date(11), None, 0), (2, "y", make_date(31), None, None)]
    )


def test_adhoc_sql_exposes_all_fifteen_tables(spark, warehouse):
    view_names = {
        row[1]
        for row in collect_rows(
            reports.adhoc_sql(
                spark, warehouse, "SHOW VIEWS LIKE 'raw_*|silver_*|gold_*'"
            )
        )
    }
    assert len(view_names) == 15
    statement = "SELECT (SELECT count(*) FROM raw_gem_purchases), count(*) FROM silver_gem_purchases"
    assert collect_rows(reports.adhoc_sql(spark, warehouse, statement)) == [(6, 5)]


def test_adhoc_sql_parameters_prevent_sql_injection(spark, warehouse):
    statement = (
        "SELECT player_id FROM silver_player_profiles WHERE player_segment = :segment"
    )
    assert collect_rows(
        reports.adhoc_sql(spark, warehouse, statement, {"segment": "WHALE"})
    ) == [("A",)]
    assert (
        collect_rows(
            reports.adhoc_sql(
                spark, warehouse, statement, {"segment": "WHALE' OR '1' = '1"}
            )
        )
        == []
    )


def test_reports_read_materialized_warehouse_tables(spark, warehouse):
    files = reports.top_upgraded_cards(spark, warehouse).inputFiles()
    assert files and all("/gold/gold_card_economy/" in path for path in files)
