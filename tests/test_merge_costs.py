"""Test that merging a batch shuffles its rows in compact form and never shuffles its card drops."""

import pytest

from gemtally.model import CHESTS
from gemtally.plans import catalog
from gemtally.plans.change_feed import read_change_folders
from gemtally.plans.incremental import merge_deliveries
from gemtally.plans.rebuild import rebuild
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.costs import counting_costs
from tests.games import make_event
from tests.scans import counting_rows_read
from tests.test_build_costs import (
    CHEST_TABLE,
    generate_chest_events,
    measure_single_shuffle_bytes,
)


def test_merge_shuffles_less_than_three_times_the_batch_size(spark, folder, output_dir):
    warehouse = Warehouse(spark, output_dir)
    plan = catalog.build_silver_plan([catalog.CARD_DROPS])
    folder.deliver(*generate_chest_events(1, 2))
    rebuild(warehouse, plan, Inputs(spark, folder.path).raw())
    folder.deliver(*generate_chest_events(2, 5_000))
    with counting_costs(spark) as costs:
        merge_deliveries(warehouse, plan, Inputs(spark, folder.path).raw())
    assert (
        warehouse.read(CHEST_TABLE).count() == 5_002
        and warehouse.read(catalog.CARD_DROPS).count() == 8 * 5_002
    )
    assert (
        0
        < costs.shuffled_bytes
        < 3 * measure_single_shuffle_bytes(warehouse.read(CHEST_TABLE))
    )


@pytest.mark.parametrize(
    "corrected", [[None, "", "known"], []], ids=["corrections", "only new events"]
)
def test_change_sign_filter_scans_only_matching_rows(
    spark, folder, output_dir, corrected
):
    warehouse = Warehouse(spark, output_dir)
    plan = catalog.build_silver_plan([CHEST_TABLE])
    folder.deliver(
        *(
            make_event(CHESTS, event_id, "p", "2025-01-07", sent="2025-01-08")
            for event_id in [*corrected, "stays"]
        )
    )
    rebuild(warehouse, plan, Inputs(spark, folder.path).raw())
    before_df = warehouse.read(CHEST_TABLE)
    upserted_ids = [*corrected, *(f"new{n}" for n in range(50))]
    folder.deliver(
        *(
            make_event(
                CHESTS, event_id, None, None, sent="2025-02-01", cards_received=[]
            )
            for event_id in 2 * upserted_ids
        )
    )
    merge_deliveries(warehouse, plan, Inputs(spark, folder.path).raw())

    for sign, snapshot_df, expected_count in (
        (-1, before_df, len(corrected)),
        (1, warehouse.read(CHEST_TABLE), len(upserted_ids)),
    ):
        with counting_rows_read(spark) as rows_read:
            changes_df = read_change_folders(
                warehouse, CHEST_TABLE, [warehouse.progress.changed[CHEST_TABLE.name]]
            )
            changed_rows = collect_rows(
                changes_df.filter(f"change_sign = {sign}").drop("change_sign")
            )
        assert_same_rows(changed_rows, snapshot_df.filter("NOT event_id <=> 'stays'"))
        assert rows_read.total() == len(changed_rows) == expected_count
