"""Test that the incremental change report matches a full-table diff and scans each table only once."""

from collections import Counter
from dataclasses import replace

import pytest

from gemtally.model import CHESTS
from gemtally.plans import catalog, changes
from gemtally.plans.changes import merge_and_count_changes
from gemtally.plans.rebuild import rebuild
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import Warehouse
from tests.comparing import collect_rows
from tests.games import DataFolder, make_event
from tests.scans import counting_rows_read

DROPS_PLAN = catalog.build_silver_plan([catalog.CARD_DROPS])
CHEST_TABLE = catalog.SILVER_EVENTS[CHESTS]


def make_chest_event(event_id, cards, sent, time="2025-01-07", player="p"):
    """Build a synthetic chest event with one drop per card."""
    drops = [{"card_id": card, "card_rarity": "RARE", "quantity": 1} for card in cards]
    return make_event(CHESTS, event_id, player, time, sent=sent, cards_received=drops)


@pytest.mark.parametrize("small", [True, False], ids=["whole rows", "checksums"])
def test_report_matches_full_table_diff(spark, folder, output_dir, monkeypatch, small):
    def snapshot_tables():
        return [
            Counter(map(repr, warehouse.read(table).collect()))
            for table in DROPS_PLAN.tables
        ]

    monkeypatch.setattr(changes, "fits_broadcast", lambda _: small)
    warehouse = Warehouse(spark, output_dir)
    event_ids = [None, "", "repeated", "corrected", "moved", "emptied", "stays"]
    folder.deliver(
        *(
            make_chest_event(event_id, ["a", "a", None], "2025-01-08")
            for event_id in event_ids
        )
    )
    rebuild(warehouse, DROPS_PLAN, Inputs(spark, folder.path).raw())
    folder.deliver(
        make_chest_event(None, ["a", None], "2025-02-01"),
        make_chest_event("", ["a", "a", None], "2025-02-01", time=None, player=None),
        *(
            make_chest_event("repeated", ["a", "a", None], "2025-02-01")
            for _ in range(2)
        ),
        make_chest_event("corrected", ["a", "a", "a", "b"], "2025-02-01"),
        make_chest_event("moved", ["a", "a", None], "2025-02-01", time="2025-01-21"),
        make_chest_event("emptied", [], "2025-02-01"),
        make_chest_event("stays", ["loses"], "2025-01-07"),
        make_chest_event("new", ["a", "a"], "2025-02-01"),
    )
    raw_df = Inputs(spark, folder.path).raw()
    for batch_df in (raw_df.limit(0), raw_df, raw_df):
        before = snapshot_tables()
        report = collect_rows(merge_and_count_changes(warehouse, DROPS_PLAN, batch_df))
        assert report == [
            (
                table.name,
                old.total(),
                new.total(),
                (new - old).total(),
                (old - new).total(),
            )
            for table, old, new in zip(DROPS_PLAN.tables, before, snapshot_tables())
        ]


def test_report_scans_stored_events_and_drops_once(spark, folder, output_dir, tmp_path):
    warehouse = Warehouse(spark, output_dir)
    batch_folder = DataFolder(tmp_path / "batch")
    folder.deliver(
        *(
            make_chest_event(f"e{n}", "ab", "2025-01-08", player=f"p{n}")
            for n in range(3_000)
        )
    )
    rebuild(warehouse, DROPS_PLAN, Inputs(spark, folder.path).raw())
    batch_folder.deliver(
        make_chest_event("e1", "ac", "2025-02-01", player="p1"),
        make_chest_event("new", "a", "2025-02-01"),
    )
    with counting_rows_read(spark) as rows_read:
        report = collect_rows(
            merge_and_count_changes(
                warehouse, DROPS_PLAN, Inputs(spark, batch_folder.path).raw()
            )
        )
    assert report == [
        (CHEST_TABLE.name, 3_000, 3_001, 2, 1),
        (catalog.CARD_DROPS.name, 6_000, 6_001, 2, 1),
    ]
    assert (
        0 < rows_read[CHEST_TABLE.name] < 2 * 3_000
        and rows_read[catalog.CARD_DROPS.name] <= 6_000
    )


def test_out_of_sync_table_is_recounted(spark, folder, output_dir):
    warehouse = Warehouse(spark, output_dir)
    folder.deliver(make_chest_event("first", "ab", "2025-01-08"))
    rebuild(warehouse, DROPS_PLAN, Inputs(spark, folder.path).raw())
    warehouse.publish(replace(warehouse.progress, in_step=[]))
    folder.deliver(make_chest_event("second", "abc", "2025-01-09"))
    report_df = merge_and_count_changes(
        warehouse, DROPS_PLAN, Inputs(spark, folder.path).raw()
    )
    assert collect_rows(report_df.select("rows_before", "rows_after")) == [
        (1, 2),
        (2, 5),
    ]
