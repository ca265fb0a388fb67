"""Edge-case tests for the analytics jobs, with hand-computed expected rows. All events are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from gemtally.analytics import jobs
from gemtally.cli import JOBS
from gemtally.model import CHESTS, EVENT_KINDS, PURCHASES, TRADES, UPGRADES
from tests.comparing import assert_same_rows
from tests.games import DAY, MINUTE, at, drop, make_event

HOUR = 60 * MINUTE
MONDAY = date(2025, 1, 6)


def write_events(folder, *event_specs):
    """Write events with IDs e0, e1, ... from (kind, player, milliseconds since MONDAY[, extra fields]) tuples."""
    folder.deliver(
        *(
            make_event(
                kind, f"e{index}", player, at(str(MONDAY)) + millis, **dict(*fields)
            )
            for index, (kind, player, millis, *fields) in enumerate(event_specs)
        )
    )


def date_at(day_offset):
    return MONDAY + timedelta(day_offset)


def timestamp_at(millis):
    return datetime(2025, 1, 6) + timedelta(milliseconds=millis)


def purchase_fields(price, **fields):
    return {"usd_price": price, **fields}


def test_cohort_curves(spark, folder):
    write_events(
        folder,
        (PURCHASES, "p", DAY - 1, purchase_fields(3.0)),
        (TRADES, "q", 0),
        (PURCHASES, "p", DAY, purchase_fields(1.0)),
    )
    expected = [(MONDAY, 0, 2, 2, 100.0, 3.0, 1.5), (MONDAY, 1, 2, 1, 50.0, 1.0, 2.0)]
    assert_same_rows(jobs.cohort_curves(spark, folder.path), expected)


def test_active_users_leave_rolling_windows_after_exactly_7_and_30_days(spark, folder):
    write_events(
        folder,
        (TRADES, "p", 0),
        *((TRADES, "q", day_offset * DAY) for day_offset in (6, 7, 29, 30)),
    )
    expected = [
        (0, 1, 1, 1, 100.0),
        (6, 1, 2, 2, 50.0),
        (7, 1, 1, 2, 50.0),
        (29, 1, 1, 2, 50.0),
        (30, 1, 1, 1, 100.0),
    ]
    assert_same_rows(
        jobs.rolling_active_users(spark, folder.path),
        [(date_at(n), *rest) for n, *rest in expected],
    )
    expected_weekly = [
        (date_at(0), 2, 2, 0, 0, 0),
        (date_at(7), 1, 0, 1, 0, 1),
        (date_at(28), 1, 0, 0, 1, 0),
    ]
    assert_same_rows(jobs.player_lifecycle_weekly(spark, folder.path), expected_weekly)


def test_gap_of_exactly_30_minutes_continues_session(spark, folder):
    start_ms = DAY - 10 * MINUTE
    end_ms = DAY + 20 * MINUTE
    write_events(
        folder,
        (TRADES, "p", start_ms),
        (PURCHASES, "p", end_ms),
        (TRADES, "p", end_ms + 30 * MINUTE + 1),
    )
    last_event_ts = timestamp_at(end_ms + 30 * MINUTE + 1)
    expected = [
        ("p", timestamp_at(start_ms), timestamp_at(end_ms), 2, 1, 0.99),
        ("p", last_event_ts, last_event_ts, 1, 0, 0.0),
    ]
    assert_same_rows(jobs.play_sessions(spark, folder.path), expected)


def test_funnel_allows_tied_timestamps_except_for_repurchase(spark, folder):
    simultaneous = [
        (kind, "at once", 0) for kind in (CHESTS, UPGRADES, PURCHASES, PURCHASES)
    ]
    in_order = [
        (kind, "in turn", n * HOUR)
        for n, kind in enumerate((TRADES, CHESTS, UPGRADES, PURCHASES, PURCHASES))
    ]
    out_of_order = [
        (kind, "backwards", n) for n, kind in enumerate((UPGRADES, CHESTS, PURCHASES))
    ]
    write_events(folder, *simultaneous, *in_order, *out_of_order)
    assert_same_rows(
        jobs.conversion_funnel(spark, folder.path), [(MONDAY, 3, 3, 2, 2, 1, 1.5)]
    )


def test_funnel_skips_out_of_order_steps_minutes_apart(spark, folder):
    steps = (PURCHASES, UPGRADES, PURCHASES, CHESTS, PURCHASES, UPGRADES, PURCHASES)
    without_prior_chest = [
        (kind, "hurried", n * MINUTE) for n, kind in enumerate(steps)
    ]
    with_prior_chest = [
        (CHESTS, "prepared", 7 * DAY),
        *(
            (kind, "prepared", 8 * DAY + millis)
            for kind, _, millis in without_prior_chest
        ),
    ]
    write_events(folder, *without_prior_chest, *with_prior_chest)
    expected = [
        (MONDAY, 1, 1, 1, 1, 0, 6 / 60),
        (date_at(7), 1, 1, 1, 1, 1, 24 + 2 / 60),
    ]
    assert_same_rows(jobs.conversion_funnel(spark, folder.path), expected)


def test_first_purchase_curve_censors_players_after_last_activity(spark, folder):
    first_events = [
        (TRADES, player, 0) for player in ("quick", "leaves", "slow", "stays")
    ]
    write_events(
        folder,
        *first_events,
        (PURCHASES, "quick", 0),
        (PURCHASES, "slow", 2 * DAY),
        (TRADES, "stays", 3 * DAY),
    )
    assert_same_rows(
        jobs.first_purchase_curve(spark, folder.path),
        [(0, 4, 1, 25.0), (2, 2, 1, 62.5), (3, 1, 0, 62.5)],
    )


def test_segments_change_one_cent_above_thresholds_and_on_refunds(spark, folder):
    write_events(
        folder,
        *(
            (PURCHASES, "p", n, purchase_fields(price))
            for n, price in enumerate((1.0, 0.01, 499.0, None, -0.01))
        ),
    )
    expected = [
        ("p", 2, timestamp_at(1), timestamp_at(2), "FREE_TO_PLAY", "MINNOW", 1.01),
        ("p", 3, timestamp_at(2), timestamp_at(4), "MINNOW", "WHALE", 500.01),
        ("p", 5, timestamp_at(4), None, "WHALE", "DOLPHIN", 500.0),
    ]
    assert_same_rows(jobs.segment_transitions(spark, folder.path), expected)


def test_revenue_concentration_and_breakdown_subtotals(spark, folder):
    sales = zip(
        [*"pqqrs", None],
        [6.0, 1.0, 1.0, 2.0, 0.0, 9.0],
        ["PC", "PC", None, None, None, "PC"],
    )
    write_events(
        folder,
        *(
            (PURCHASES, player, 0, purchase_fields(price, platform=platform))
            for player, price, platform in sales
        ),
    )
    expected = [
        (34, 1, 6.0, 6.0, 60.0),
        (67, 1, 2.0, 2.0, 80.0),
        (100, 1, 2.0, 2.0, 100.0),
    ]
    assert_same_rows(jobs.revenue_concentration(spark, folder.path), expected)
    totals_df = jobs.revenue_breakdown(spark, folder.path).filter(
        "total_level IN (3, 7)"
    )
    expected = [
        (3, "PC", 3, 2, 16.0, 300),
        (3, None, 3, 3, 3.0, 300),
        (7, None, 6, 4, 19.0, 600),
    ]
    assert_same_rows(totals_df.drop("payment_method", "gem_package_id"), expected)


def test_promotion_follow_up_window_includes_exactly_168_hours(spark, folder):
    promo_fields = {"promotion_id": "sale"}
    promo_purchases = [(PURCHASES, player, 0, promo_fields) for player in "pqq"]
    write_events(
        folder,
        *promo_purchases,
        (PURCHASES, "p", 168 * HOUR),
        (PURCHASES, "q", 168 * HOUR + 1, {"promotion_id": ""}),
    )
    expected = [
        ("sale", 3, 2, 2.97, 2, 1, 100 / 3),
        (None, 1, 1, 0.99, 0, 0, 0.0),
        ("", 1, 1, 0.99, 0, 0, 0.0),
    ]
    assert_same_rows(jobs.promotion_performance(spark, folder.path), expected)


def test_shop_chest_is_attributed_to_purchase_within_prior_30_minutes(spark, folder):
    chests = [
        (CHESTS, "p", millis, {"chest_source": "SHOP_PURCHASE"})
        for millis in (0, 30 * MINUTE, 30 * MINUTE + 1)
    ]
    write_events(
        folder,
        (PURCHASES, "p", 0),
        (PURCHASES, "p", 0, {"gem_package_id": "large"}),
        *chests,
        (CHESTS, "p", 0),
    )
    expected = [
        ("e2", "e1", "large", 0),
        ("e3", "e1", "large", 30 * MINUTE),
        ("e4", None, None, None),
    ]
    assert_same_rows(
        jobs.shop_chest_attribution(spark, folder.path).drop("player_id", "opened_at"),
        expected,
    )


def test_currency_and_card_ledgers(spark, folder):
    trade_fields = {"trade_status": "COMPLETED", "counterparty_player_id": "q"}
    chest = (CHESTS, "p", 0, {"gems_received": 3})
    upgrade = (UPGRADES, "p", DAY, {"gold_cost": 70})
    write_events(
        folder,
        chest,
        upgrade,
        (PURCHASES, None, DAY),
        (TRADES, "p", 0, trade_fields),
        (TRADES, "q", 0, trade_fields),
    )
    expected_flow = [
        (date_at(0), 50, 0, 50, 50, 0, 3),
        (date_at(1), 0, 70, -70, -20, 100, 0),
    ]
    assert_same_rows(jobs.currency_flow_daily(spark, folder.path), expected_flow)
    expected_ledger = [
        ("p", "ant", 1, 0, 5, 2, -6, 2),
        ("p", "cod", 1, 1, 0, 0, 2, None),
        ("q", "ant", 0, 5, 0, 0, 5, None),
        ("q", "cod", 0, 0, 1, 0, -1, None),
    ]
    assert_same_rows(jobs.player_card_ledger(spark, folder.path), expected_ledger)


def test_upgrade_progression(spark, folder):
    upgrades = (("p", 0, 1), ("p", 1, 2), ("q", 0, 1), ("q", 4, 2), ("q", 5, 2))
    write_events(
        folder,
        *(
            (UPGRADES, p, h * HOUR, {"previous_level": level, "new_level": level + 1})
            for p, h, level in upgrades
        ),
    )
    expected = [("COMMON", 2, 2, 2, 0, None), ("COMMON", 3, 3, 2, 1, 2.5)]
    assert_same_rows(jobs.upgrade_progression(spark, folder.path), expected)


def test_dry_streaks_end_only_with_a_legendary_drop(spark, folder):
    cards = ("ant", "fox", "ant", "elk", "elk", "ant")
    write_events(
        folder, *((CHESTS, "p", 0, {"cards_received": [drop(card)]}) for card in cards)
    )
    assert_same_rows(
        jobs.legendary_dry_streaks(spark, folder.path), [("p", 6, 2, 3, 1)]
    )


def test_card_pair_affinity_and_arena_progress(spark, folder):
    folder.add("card_catalog", [("gnu", "EPIC", 4)])
    upgrades = (
        ("p", "ant"),
        ("p", "gnu"),
        ("p", "gnu"),
        ("q", "ant"),
        ("r", "unlisted"),
    )
    write_events(
        folder,
        *((UPGRADES, player, 0, {"card_id": card}) for player, card in upgrades),
        (PURCHASES, "p", DAY),
    )
    assert_same_rows(
        jobs.card_pair_affinity(spark, folder.path), [("ant", "gnu", 2, 1, 1, 1.5)]
    )
    expected_arenas = [
        (4, 1, 1, 0.99, 2.0),
        (1, 1, 0, 0.0, 1.0),
        (None, 1, 0, 0.0, 1.0),
    ]
    assert_same_rows(jobs.arena_progress(spark, folder.path), expected_arenas)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("play_sessions", 3),
        ("promotion_performance", 1),
        ("rolling_active_users", 3),
        ("refresh_all_tables", 11),
    ],
)
def test_min_and_max_timestamps_do_not_overflow(spark, folder, job, rows):
    boundary_millis = (-(2**63 // 1000), 0, 2**63 // 1000)
    folder.deliver(
        *(
            make_event(kind, str(millis), "p", millis)
            for kind in EVENT_KINDS
            for millis in boundary_millis
        )
    )
    assert JOBS[job](spark, folder.path).toArrow().num_rows == rows
