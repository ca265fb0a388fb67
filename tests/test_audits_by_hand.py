"""Edge-case tests for the audit jobs, with hand-computed expected rows. All events are synthetic."""

from dataclasses import replace
from datetime import date, datetime

from gemtally.audits import jobs
from gemtally.functions.times import to_epoch_ms
from gemtally.model import CHESTS, PURCHASES, TRADES, UPGRADES
from gemtally.plans.jobs import refresh_incremental, silver_gem_purchases
from tests.comparing import assert_same_rows
from tests.games import DAY, Delivery, at, drop, make_event, make_topic_record

MONDAY = "2025-01-06"


def deliver(folder, kind, **overrides_by_id):
    """Write one event per ID for player p on MONDAY, applying the field overrides to valid defaults."""
    folder.deliver(
        *(
            make_event(kind, event_id, "p", MONDAY, **fields)
            for event_id, fields in overrides_by_id.items()
        )
    )


def test_upgrade_costs(spark, folder):
    deliver(
        folder,
        UPGRADES,
        clean={},
        skips={"new_level": 3},
        dear={"gold_cost": 11, "cards_consumed": None},
        unlisted={"card_rarity": "common", "gold_cost": 0},
        last={"previous_level": 2**31 - 1},
    )
    expected = [
        ("skips", "level_step", 2, 3),
        ("dear", "gold_cost", 10, 11),
        ("dear", "cards_consumed", 2, None),
        ("unlisted", "no_cost_rule", None, None),
        ("last", "level_step", 2**31, 2),
        ("last", "no_cost_rule", None, None),
    ]
    assert_same_rows(jobs.audit_upgrade_costs(spark, folder.path), expected)


def test_package_prices(spark, folder):
    deliver(
        folder,
        PURCHASES,
        noise={"usd_price": 0.9900000095367432},
        cent={"usd_price": 0.98, "promotion_id": "sale"},
        gemless={"gem_amount": None},
        unknown={"gem_package_id": "Small", "usd_price": 5.0},
    )
    expected = [("cent", "usd_price", 99, 98), ("gemless", "gem_amount", 100, None)]
    expected += [("unknown", "unknown_package", None, None)]
    assert_same_rows(jobs.audit_package_prices(spark, folder.path), expected)


def test_chest_contents(spark, folder):
    deliver(
        folder,
        CHESTS,
        fullest={
            "cards_received": [drop("ant", 8), drop("fox", 3)],
            "gold_received": 100,
        },
        over={"cards_received": [drop("ant", 9), drop("cod", 4)], "gold_received": 101},
        unflagged={"cards_received": [drop("elk"), drop("ant")]},
        empty={"cards_received": None, "gold_received": 49},
        strange={
            "chest_type": "GIANT",
            "gold_received": 0,
            "contained_legendary": True,
        },
    )
    expected = [
        ("over", "quantity"),
        ("over", "gold_range"),
        ("unflagged", "legendary_flag"),
        ("empty", "drop_count"),
    ]
    expected += [
        ("empty", "gold_range"),
        ("strange", "unknown_chest_type"),
        ("strange", "legendary_flag"),
    ]
    assert_same_rows(jobs.audit_chest_contents(spark, folder.path), expected)


def test_drop_rates_and_goodness_of_fit(spark, folder):
    folder.add("drop_rates", [("GOLD", "COMMON", 75), ("GOLD", "RARE", 25)])
    drops = [drop("ant", 5)] * 20 + [drop("cod")] * 20 + [drop("elk")] * 10
    deliver(folder, CHESTS, only={"chest_type": "GOLD", "cards_received": drops})
    expected = [
        ("GOLD", "COMMON", 20, 40.0, 75),
        ("GOLD", "RARE", 20, 40.0, 25),
        ("GOLD", "LEGENDARY", 10, 20.0, None),
    ]
    expected += [("SILVER", "COMMON", 0, None, 100), ("SILVER", "CHAMPION", 0, None, 0)]
    assert_same_rows(
        jobs.audit_drop_rates(spark, folder.path),
        [*expected, ("MAGICAL", "EPIC", 0, None, 100)],
    )
    # The 40 drops with a configured rate have expected counts of 30 and 10: chi-square = 10² / 30 + 10² / 10.
    expected_fit = [("GOLD", date(2025, 1, 6), 50, 10, 13.333333, 1, 3.38)]
    assert_same_rows(jobs.audit_drop_rate_fit(spark, folder.path), expected_fit)


def test_card_catalog(spark, folder):
    deliver(folder, UPGRADES, u={"card_id": "Ant"}, clean={})
    deliver(
        folder,
        CHESTS,
        c={"cards_received": [drop("ant") | {"card_rarity": "EPIC"}] * 2},
    )
    deliver(folder, TRADES, t={"offered_card_id": None, "requested_card_rarity": None})
    expected = [
        ("upgrade", "u", "Ant", "COMMON", "unknown_card", None, 1),
        ("drop", "c", "ant", "EPIC", "wrong_rarity", "COMMON", 2),
        ("offered", "t", None, "COMMON", "unknown_card", None, 1),
        ("requested", "t", "cod", None, "wrong_rarity", "RARE", 1),
    ]
    assert_same_rows(jobs.audit_card_catalog(spark, folder.path), expected)


def test_trade_rules(spark, folder):
    deliver(
        folder,
        TRADES,
        largest={"offered_card_quantity": 50, "requested_card_quantity": 10},
        beyond={"offered_card_quantity": 4, "requested_card_quantity": 11},
        alone={"trade_status": "COMPLETED"},
        early={"trade_status": None, "counterparty_player_id": "q"},
        oneself={"trade_status": "COMPLETED", "counterparty_player_id": "p"},
    )
    expected = [
        ("beyond", "offered_quantity"),
        ("beyond", "requested_quantity"),
        ("alone", "missing_counterparty"),
    ]
    assert_same_rows(
        jobs.audit_trade_rules(spark, folder.path),
        [*expected, ("early", "unexpected_counterparty")],
    )


def test_first_purchase_uses_send_order_and_event_mix_deduplicates(spark, folder):
    folder.deliver(
        make_event(PURCHASES, "untimed", "p", "2025-01-01", is_first_purchase=True),
        make_event(PURCHASES, "first", "p", "2025-01-09", sent="2025-01-10"),
        make_event(PURCHASES, "second", "p", "2025-01-02", sent="2025-01-10"),
        *[make_event(TRADES, None, None, None)] * 2,
    )
    expected = [
        ("first", "p", 1, "first_not_flagged"),
        ("untimed", "p", 3, "repeat_flagged"),
    ]
    assert_same_rows(jobs.audit_first_purchase(spark, folder.path), expected)
    expected_mix = [
        ("gem_purchases", 3, 75.0, 25),
        ("card_upgrades", 0, 0.0, 25),
        ("chest_openings", 0, 0.0, 35),
    ]
    assert_same_rows(
        jobs.audit_event_mix(spark, folder.path),
        [*expected_mix, ("player_trades", 1, 25.0, 15)],
    )


def test_field_drift(spark, folder):
    first_delivery = Delivery(
        PURCHASES,
        {"gem_amount": "5", "Extra": {"inner": 1}},
        at("2025-01-01"),
        copies=2,
    )
    folder.deliver(
        first_delivery,
        Delivery(PURCHASES, {"gem_amount": "6", "usd_price": None}),
        Delivery(PURCHASES, [1]),
    )
    first_last_seen = [datetime(2025, 1, 1)] * 2
    expected = [
        ("gem_amount", "string", 2, *first_last_seen, True),
        ("Extra", "object", 1, *first_last_seen, False),
    ]
    expected += [("usd_price", "null", 1, None, None, True)]
    assert_same_rows(
        jobs.payload_field_drift(spark, folder.path).drop("event_kind"), expected
    )


def test_offset_gaps_across_bitmask_boundaries_and_ingest_lag(spark, folder):
    # Offsets 62, 65, 127, 128 and 192.
    folder.deliver(
        *(
            Delivery(CHESTS, {}, offsets_skipped=skipped)
            for skipped in (62, 2, 61, 0, 63)
        )
    )
    expected_gaps = [(0, 63, 64, 2), (0, 66, 126, 61), (0, 129, 191, 63)]
    assert_same_rows(
        jobs.offset_gaps(spark, folder.path).drop("event_kind"), expected_gaps
    )

    topic_records = [
        (CHESTS, 192, "01"),
        (CHESTS, 193, "03"),
        (CHESTS, 200, "02"),
        (TRADES, 0, "04"),
    ]
    folder.add(
        "topic_records",
        [
            make_topic_record(kind, offset, None, f"2025-04-{day}")
            for kind, offset, day in topic_records
        ],
    )
    expected_lag = [(CHESTS.topic, 0, 200, 192, 8, 2, datetime(2025, 4, 2))]
    expected_lag += [(TRADES.topic, 0, 0, None, 1, 1, datetime(2025, 4, 4))]
    assert_same_rows(jobs.ingest_lag(spark, folder.path), expected_lag)


def test_redelivery_report_and_revenue_reconciliation(spark, folder):
    folder.deliver(
        replace(make_event(PURCHASES, "a", "p", MONDAY, sent="2025-01-07"), copies=2),
        make_event(PURCHASES, "a", "p", MONDAY, usd_price="0.99", store_region="EU"),
        make_event(PURCHASES, "a", "p", "2025-01-07", sent="2025-01-08", usd_price=5.0),
        make_event(PURCHASES, "nobody's", None, "2025-01-07", usd_price=2.0),
        make_event(PURCHASES, "undated", "p", None, usd_price=3.0),
    )
    expected_redeliveries = [
        ("gem_purchases", "a", 4, 3, 2, datetime(2025, 1, 7), datetime(2025, 1, 8))
    ]
    assert_same_rows(jobs.redelivery_report(spark, folder.path), expected_redeliveries)
    expected = [
        (date(2025, 1, 6), 2.97, 2.97, 0.0, 0.0, 0.0, 0.0),
        (date(2025, 1, 7), 7.0, 0.0, 7.0, 2.0, 7.0, 5.0),
        (None, 3.0, 0.0, 3.0, 0.0, 0.0, 3.0),
    ]
    assert_same_rows(jobs.reconcile_revenue(spark, folder.path), expected)


def test_lateness_and_release_health(spark, folder):
    noon = "2025-01-07 12:00"
    delays = (-1, 3_600_000, 3_600_001, DAY)
    folder.deliver(
        *(
            make_event(TRADES, str(delay), "p", at(noon) - delay, sent=noon)
            for delay in delays
        )
    )
    folder.deliver(make_event(TRADES, "broken", "q", None, sent=noon))
    expected = [("player_trades", date(2025, 1, 7), 4, 1, 1, 3_600_000, DAY, DAY)]
    assert_same_rows(jobs.event_lateness(spark, folder.path), expected)
    assert_same_rows(
        jobs.client_release_health(spark, folder.path),
        [("PC", "1.0.0", 5, 2, 20.0, 40.0)],
    )


def test_microsecond_timestamp_is_treated_as_milliseconds(spark, folder):
    micros = 1000 * at("2025-01-07")
    folder.deliver(make_event(PURCHASES, "e", "p", micros, sent="2025-01-07"))
    assert_same_rows(
        silver_gem_purchases(spark, folder.path).selectExpr(
            to_epoch_ms("event_timestamp")
        ),
        [(micros,)],
    )
    expected = [
        ("gem_purchases", date(2025, 1, 7), 1, 1, 0, *[at("2025-01-07") - micros] * 3)
    ]
    assert_same_rows(jobs.event_lateness(spark, folder.path), expected)


def test_out_of_range_values_are_reported_and_null_in_silver(spark, folder):
    max_ms = (2**63 - 1) // 1000
    folder.deliver(
        make_event(PURCHASES, "held", "p", max_ms, usd_price=10**13 - 1),
        make_event(PURCHASES, "beyond", "p", max_ms + 1, usd_price=10**13),
        make_event(
            PURCHASES, "quoted", "p", 0, event_timestamp=str(-max_ms), usd_price="1e13"
        ),
    )
    expected = [
        ("beyond", "event_timestamp"),
        ("beyond", "usd_price"),
        ("quoted", "usd_price"),
    ]
    violations_df = jobs.audit_event_fields(spark, folder.path).select(
        "event_id", "field_name", "problem"
    )
    assert_same_rows(violations_df, [(*row, "bad_type") for row in expected])
    silver_df = silver_gem_purchases(spark, folder.path)
    null_flags_df = silver_df.selectExpr(
        "event_id", "event_timestamp IS NULL", "usd_price IS NULL"
    )
    assert_same_rows(
        null_flags_df,
        [("held", False, False), ("beyond", True, True), ("quoted", False, True)],
    )


def test_enum_drift(spark, folder):
    day_platforms = zip(
        [MONDAY] * 4 + ["2025-01-13"] * 2, ["PC", "PC", "PC", "IOS", "PC", "ios"]
    )
    folder.deliver(
        *(
            make_event(TRADES, str(n), "p", day, platform=platform)
            for n, (day, platform) in enumerate(day_platforms)
        )
    )
    drift_df = (
        jobs.enum_mix_shifts(spark, folder.path)
        .filter("field_name = 'platform'")
        .drop("event_kind", "field_name")
    )
    assert_same_rows(
        drift_df, [(date(2025, 1, 6), 4, None), (date(2025, 1, 13), 2, 50.0)]
    )


def test_deliveries_at_or_after_cutoff_restate_tables(spark, folder):
    before_cutoff = "2025-03-02 23:59:59.999"
    cutoff = "2025-03-03"
    folder.deliver(
        make_event(
            PURCHASES, "a", "grows", "2025-02-02", sent=before_cutoff, usd_price=50.0
        ),
        make_event(PURCHASES, "b", "grows", "2025-02-01", sent=cutoff, usd_price=0.01),
        make_event(PURCHASES, "c", "vanishes", "2025-02-02"),
        make_event(PURCHASES, "c", "appears", "2025-02-02", sent=cutoff),
    )
    expected_restatements = [
        ("grows", date(2025, 2, 2), date(2025, 2, 1), "MINNOW", "DOLPHIN", 1),
        ("vanishes", date(2025, 2, 2), None, "FREE_TO_PLAY", None, 1),
    ]
    assert_same_rows(
        jobs.late_event_restatement(spark, folder.path), expected_restatements
    )
    expected_changes = [
        ("silver_gem_purchases", 2, 3, 2, 1),
        ("silver_player_profiles", 2, 2, 2, 2),
        ("gold_daily_revenue", 1, 2, 1, 0),
        ("gold_retention_cohorts", 1, 2, 2, 1),
        ("gold_ltv_by_segment", 2, 2, 1, 1),
        ("gold_spending_distribution", 2, 3, 2, 1),
    ]
    assert_same_rows(
        refresh_incremental(spark, folder.path).filter("rows_after > 0"),
        expected_changes,
    )
