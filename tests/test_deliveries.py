"""Tests for payload parsing and event deduplication. The malformed payloads are synthetic."""

from datetime import datetime
from gemtally.model import CHESTS, EVENT_KINDS, PURCHASES, UPGRADES
from gemtally.plans.tables import Tables
from tests.comparing import assert_same_rows, collect_rows
from tests.games import drop, make_event


def read(spark, folder, kind, payloads, *columns):
    """Parse the JSON payloads and return the requested typed columns in input order."""
    folder.add(
        kind.raw_table,
        [
            (payload, f'{{"partition":0,"offset":{n}}}', None)
            for n, payload in enumerate(payloads)
        ],
    )
    parsed_df = Tables(spark, folder.path).deliveries([kind], "kafka_offset", *columns)
    return [
        row[2:] if len(columns) > 1 else row[2]
        for row in collect_rows(parsed_df.orderBy("kafka_offset"))
    ]


def test_parses_integers_in_any_numeric_format(spark, folder):
    valid_cases = {
        "3": 3,
        '"3"': 3,
        "3.0": 3,
        '"3.0"': 3,
        "3e2": 300,
        "-2147483648": -(2**31),
    }
    invalid_cases = dict.fromkeys(
        [
            "3.5",
            '"3.5"',
            "2147483648",
            "true",
            '"n/a"',
            '""',
            "null",
            "[3]",
            '{"amount":3}',
        ]
    )
    cases = valid_cases | invalid_cases
    payloads = [f'{{"gem_amount":{text},"player_id":"after"}}' for text in cases]
    assert read(spark, folder, PURCHASES, payloads, "gem_amount", "player_id") == [
        (n, "after") for n in cases.values()
    ]


def test_prices_round_to_cents_half_away_from_zero(spark, folder):
    prices = {
        "3.490000009536743": 3.49,
        "1.005": 1.01,
        '"1.005"': 1.01,
        "-0.125": -0.13,
        "5": 5.0,
        "1e-9": 0.0,
    }
    cases = prices | dict.fromkeys(['"NaN"', '"Infinity"', '"1,99"', "1e300", "false"])
    payloads = [f'{{"usd_price":{text}}}' for text in cases]
    assert read(spark, folder, PURCHASES, payloads, "usd_price") == list(cases.values())


def test_timestamps_are_utc_during_session_timezone_dst_gap(spark, folder):
    cases = {
        1741487400000: datetime(2025, 3, 9, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        2**63 - 1: None,
    }
    payloads = [f'{{"event_timestamp":{millis}}}' for millis in cases]
    assert read(spark, folder, PURCHASES, payloads, "event_timestamp") == list(
        cases.values()
    )


def test_parses_only_top_level_fields_with_exact_name(spark, folder):
    cases = {
        ' { "player\\u005fid" : " \\u00e9 " } ': " é ",
        '{"PLAYER_ID":"a"}': None,
        '{"debug":{"player_id":"a"}}': None,
        '{"_misfit":"x","player_id":"a"}': "a",
        '[{"player_id":"a"}]': None,
        '"ping"': None,
        "null": None,
        '{"player_id":': None,
        None: None,
    }
    assert read(spark, folder, PURCHASES, cases, "player_id") == list(cases.values())


def test_malformed_card_drop_does_not_affect_its_array_or_later_fields(spark, folder):
    payloads = [
        '{"cards_received":[7,null,{"card_id":"a","quantity":"2","chest_type":"inner"}],"chest_type":"GOLD"}',
        '{"cards_received":[null],"chest_type":"GOLD"}',
        '{"cards_received":"[]","chest_type":"GOLD"}',
        '{"cards_received":{"card_id":"a"},"chest_type":"GOLD"}',
    ]
    null_drop = {"card_id": None, "card_rarity": None, "quantity": None}
    expected = [
        [null_drop, null_drop, null_drop | {"card_id": "a", "quantity": 2}],
        [null_drop],
        None,
        None,
    ]
    assert read(
        spark, folder, CHESTS, payloads, "cards_received_raw", "chest_type"
    ) == [(x, "GOLD") for x in expected]


def test_deduplicates_by_latest_send_time_then_partition_then_offset(spark, folder):
    early, late = "2025-01-01", "2025-01-02"
    higher_partition_event = make_event(
        PURCHASES, "by partition", "winner", early, sent=early
    )
    higher_partition_event.partition = 1
    folder.deliver(
        make_event(PURCHASES, "by time", "winner", early, sent=late),
        make_event(PURCHASES, "by time", "loser", early, sent=early),
        make_event(PURCHASES, "by time", "loser", early, sent=None),
        higher_partition_event,
        make_event(PURCHASES, "by partition", "loser", early, sent=early),
        make_event(PURCHASES, None, "loser", early),
        make_event(PURCHASES, None, "winner", early),
        make_event(UPGRADES, "by time", "other kind", early),
    )
    assert_same_rows(
        Tables(spark, folder.path)
        .events(EVENT_KINDS, "event_id", "player_id")
        .drop("event_kind"),
        [
            ("by time", "winner"),
            ("by partition", "winner"),
            (None, "winner"),
            ("by time", "other kind"),
        ],
    )
