"""Tests that card_economy combines each card's upgrade, request and drop counts in a single pass."""

from datetime import date

from gemtally.functions.sql import create_local_df
from gemtally.plans.catalog import CARD_COUNTS
from gemtally.plans.gold import card_economy
from tests.comparing import assert_same_rows, collect_rows
from tests.test_plans import get_executed_plan

DAY = date(2025, 1, 7)


def make_card_counts(card, day, *sources):
    """Build synthetic counts for one card and date, with upgrades under two rarities, optionally filtered by source."""
    rows = [
        ("upgrades", card, day, "RARE", 2, 100, 2),
        ("upgrades", card, day, None, 1, 0, 0),
        ("requests", card, day, None, 3, 1, 3),
        ("drops", card, day, None, 5, 12, 5),
    ]
    return [row for row in rows if row[0] in sources or not sources]


def test_counts_are_scanned_and_shuffled_once(spark, output_dir):
    create_local_df(
        spark, make_card_counts("knight", DAY), CARD_COUNTS.schema
    ).write.parquet(output_dir)
    plan = get_executed_plan(card_economy(spark.read.parquet(output_dir)))
    assert plan.count("Scan parquet") == plan.count("Exchange") == 1


def test_missing_sources_default_to_zero_and_null_keys_do_not_match(spark):
    counts = [
        *make_card_counts("", DAY),
        *make_card_counts("traded", DAY, "requests", "drops"),
        *make_card_counts("wanted", DAY, "requests"),
        *make_card_counts("dropped", DAY, "drops"),
    ]
    expected = [
        ("", DAY, "RARE", 2, 100, 50.0, 3, 1, 12, 0.25),
        ("", DAY, None, 1, 0, 0.0, 3, 1, 12, 0.25),
        ("traded", DAY, None, 0, 0, 0.0, 3, 1, 12, 0.25),
        ("wanted", DAY, None, 0, 0, 0.0, 3, 1, 0, None),
        ("dropped", DAY, None, 0, 0, 0.0, 0, 0, 12, 0.0),
    ]
    for card, day in [(None, DAY), ("traded", None), (None, None)]:
        counts += make_card_counts(card, day)
        expected += [
            (card, day, "RARE", 2, 100, 50.0, 0, 0, 0, None),
            (card, day, None, 1, 0, 0.0, 0, 0, 0, None),
            (card, day, None, 0, 0, 0.0, 3, 1, 0, None),
            (card, day, None, 0, 0, 0.0, 0, 0, 12, 0.0),
        ]
    assert_same_rows(
        card_economy(create_local_df(spark, counts, CARD_COUNTS.schema)), expected
    )
    assert (
        collect_rows(card_economy(create_local_df(spark, [], CARD_COUNTS.schema))) == []
    )
