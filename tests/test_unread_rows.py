"""Test that a warehouse's unprocessed rows are found even when their offsets are non-contiguous."""

from gemtally.model import PURCHASES
from gemtally.plans import catalog
from gemtally.plans.coverage import filter_unprocessed_rows
from gemtally.sources.warehouse import Warehouse
from tests.costs import counting_costs


def test_fragmented_offset_ranges_are_not_broadcast(spark, output_dir, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_df = spark.range(300_000).selectExpr(
        f"'{PURCHASES.name}' AS event_kind",
        "'{}' AS record_content",
        "to_json(map('partition', 0, 'offset', 2 * id)) AS record_metadata",
    )
    plan = catalog.build_silver_plan([catalog.SILVER_EVENTS[PURCHASES]])
    with counting_costs(spark) as costs:
        assert (
            filter_unprocessed_rows(Warehouse(spark, output_dir), plan, raw_df).count()
            == 300_000
        )
    assert costs.most_rows_broadcast == 0
