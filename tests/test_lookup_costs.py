"""Test that query plan size and scan count stay bounded regardless of the number of lookup keys."""

import pytest

from gemtally.plans.revision import Revision
from gemtally.sources import locators, lookups
from gemtally.sources.lookups import lookup_by_locator, look_up
from gemtally.sources.warehouse import StoredTable, Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.costs import counting_costs

VISITS = StoredTable(
    name="state_visits",
    schema="id BIGINT, turn BIGINT",
    partitioned=True,
    located_by=locators.by_key("id"),
    then_by=("turn",),
)


@pytest.fixture
def visits(spark, output_dir):
    """Return a warehouse with one row per ID from 0 to 39,999, plus 100 rows for the hot key -1."""
    revision = Revision(warehouse := Warehouse(spark, output_dir))
    revision.replace(
        VISITS,
        spark.range(-100, 40_000).selectExpr("greatest(id, -1) AS id", "id AS turn"),
    )
    revision.publish()
    return warehouse


def test_large_key_set_is_not_inlined_in_query_plan(spark, visits):
    with counting_costs(spark) as costs:
        matched_rows = collect_rows(look_up(visits, VISITS, spark.range(0, 60_000, 2)))
    assert_same_rows(matched_rows, [(n, n) for n in range(0, 40_000, 2)])
    assert 0 < costs.longest_plan < 30_000


def test_hot_locator_over_scan_limit_neither_loses_nor_duplicates_rows(
    spark, visits, monkeypatch
):
    monkeypatch.setattr(lookups, "LOCATORS_PER_SCAN", 3)
    monkeypatch.setattr(lookups, "BYTES_PER_LOOKUP", 1)
    keys_df = spark.range(-50, 5).selectExpr("greatest(id, -1) AS id", "id AS turn")
    matched_df = lookup_by_locator(
        visits, VISITS, keys_df.selectExpr(f"{VISITS.located_by} AS locator", "turn")
    )
    assert_same_rows(matched_df.filter("turn >= -50"), keys_df)
    assert matched_df.inputFiles() == []


def test_keys_spanning_most_pages_use_a_single_scan(spark, visits, monkeypatch):
    scan_calls, original_scan = [], Warehouse.scan
    monkeypatch.setattr(
        Warehouse, "scan", lambda *args: scan_calls.append(args) or original_scan(*args)
    )
    assert look_up(visits, VISITS, spark.range(20_000)).count() == 20_000
    assert len(scan_calls) == 1
