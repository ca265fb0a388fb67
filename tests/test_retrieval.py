"""Tests for file pruning in key lookups and for retrieving full events by event ID or player."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gemtally.audits.jobs import pending_corrections
from gemtally.functions.sql import create_local_df
from gemtally.model import CHESTS, DEFAULT_CUT_OFF, PURCHASES, EventSelection
from gemtally.operators.deliveries import split_by_send_time
from gemtally.plans import catalog
from gemtally.plans.incremental import merge_deliveries, restate
from gemtally.plans.rebuild import rebuild
from gemtally.plans.retrieval import lookup_events_by_id, lookup_events_by_player
from gemtally.plans.revision import Revision
from gemtally.reports.jobs import player_timelines
from gemtally.sources import file_spans, locators
from gemtally.sources.inputs import Inputs
from gemtally.sources.lookups import look_up, on_dates
from gemtally.sources.warehouse import StoredTable, Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_tables_match_sql,
    collect_rows,
)
from tests.games import DAY, at, make_event

PURCHASE_TABLE = catalog.SILVER_EVENTS[PURCHASES]
PROFILE_PLAN = catalog.build_silver_plan([catalog.PROFILES])
NUMBERS = StoredTable(
    name="state_numbers",
    schema="id BIGINT",
    partitioned=True,
    keys=("id",),
    located_by=locators.by_key("id"),
)
MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


def keys(spark, column, *values):
    return create_local_df(spark, [(value,) for value in values], f"{column} STRING")


def get_event_ids_for_players(warehouse, *player_ids):
    selection = EventSelection((PURCHASES,), ("event_id",))
    events_df = lookup_events_by_player(
        warehouse, selection, keys(warehouse.spark, "player_id", *player_ids)
    )
    return sorted(row.event_id for row in events_df.collect())


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_point_lookup_reads_one_file_regardless_of_table_size(
    spark, output_dir, set_option, size
):
    set_option(MAX_RECORDS_PER_FILE_KEY, "100")
    revision = Revision(warehouse := Warehouse(spark, output_dir))
    revision.replace(NUMBERS, spark.range(size))
    revision.publish()
    assert warehouse.read(NUMBERS).count() == size

    single_key_df = look_up(warehouse, NUMBERS, spark.range(7, 8))
    assert (
        collect_rows(single_key_df) == [(7,)] and len(single_key_df.inputFiles()) == 1
    )
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(Path(output_dir).rglob("shard=*/*.parquet"))[:5]
    ]
    boundary_keys = [(key,) for ids in ids_per_file for key in {ids[0], ids[-1]}]
    matched_df = look_up(
        warehouse, NUMBERS, create_local_df(spark, boundary_keys, NUMBERS.schema)
    )
    assert_same_rows(matched_df, boundary_keys)
    assert len(matched_df.inputFiles()) == 5
    assert collect_rows(look_up(warehouse, NUMBERS, spark.range(-5, 0))) == []


def test_correcting_one_players_event_reads_only_three_existing_files(
    spark, folder, output_dir, set_option, monkeypatch
):
    set_option(MAX_RECORDS_PER_FILE_KEY, "50")
    start = at("2025-01-06")
    warehouse = Warehouse(spark, output_dir)
    folder.deliver(
        *(
            make_event(
                PURCHASES, f"e{n}", f"p{n}", start + n % 7 * DAY, sent="2025-01-20"
            )
            for n in range(2_100)
        )
    )
    rebuild(warehouse, PROFILE_PLAN, Inputs(spark, folder.path).raw())

    date_locator_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-01-08' AS time").selectExpr(
        f"{locators.by_date('time')} AS locator"
    )
    by_date_df = on_dates(warehouse, PURCHASE_TABLE, date_locator_df)
    assert by_date_df.count() == 300 and len(by_date_df.inputFiles()) <= 8
    by_id_df = lookup_events_by_id(
        warehouse, PURCHASE_TABLE, keys(spark, "event_id", "e9", "e9", "absent", None)
    )
    assert (
        collect_rows(by_id_df.select("event_id", "player_id")) == [("e9", "p9")]
        and len(by_id_df.inputFiles()) == 1
    )

    existing_files = set(Path(output_dir).rglob("*.parquet"))
    scanned_files = set()
    original_scan = Warehouse.scan

    def scan_and_record_files(self, table, folders):
        df = original_scan(self, table, folders)
        scanned_files.update(
            Path(path.removeprefix("file://"))
            for path in df.inputFiles()
            if table.partitioned
        )
        return df

    folder.deliver(
        make_event(
            PURCHASES, "e9", "p9", "2025-01-02", sent="2025-03-10", usd_price=600.0
        )
    )
    _, late_df = split_by_send_time(Inputs(spark, folder.path).raw(), DEFAULT_CUT_OFF)
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "scan", scan_and_record_files)
        merge_deliveries(warehouse, PROFILE_PLAN, late_df)
        assert get_event_ids_for_players(warehouse, "p9", "p9") == ["e9"]
        restate(warehouse, PROFILE_PLAN)
        assert get_event_ids_for_players(warehouse, "p9") == ["e9"]
    # Expect one file each from the index, purchases and player dates tables.
    assert len(existing_files) > 120 and len(scanned_files & existing_files) == 3
    assert_tables_match_sql(spark, output_dir, [catalog.PROFILES.name], folder.path)


def test_corrections_and_timelines_handle_edge_case_events(
    spark, odd_data, output_dir, monkeypatch
):
    monkeypatch.setattr(file_spans, "FEW_FILES", 0)
    earlier_df, _ = split_by_send_time(
        Inputs.feeding(spark, odd_data, output_dir).raw(), DEFAULT_CUT_OFF
    )
    rebuild(warehouse := Warehouse(spark, output_dir), PROFILE_PLAN, earlier_df)
    assert_matches_sql(
        pending_corrections(spark, output_dir), "corrected_fields", odd_data
    )
    assert_matches_sql(
        player_timelines(spark, output_dir), "earlier_whale_timelines", odd_data
    )
    assert_matches_sql(player_timelines(spark, odd_data), "whale_timelines", odd_data)
    assert collect_rows(player_timelines(spark, output_dir, players=[])) == []

    chest_table = catalog.SILVER_EVENTS[CHESTS]
    stored_df = warehouse.read(chest_table)
    assert_same_rows(lookup_events_by_id(warehouse, chest_table, stored_df), stored_df)
    assert_same_rows(
        lookup_events_by_player(warehouse, chest_table.events, stored_df).drop(
            "event_kind"
        ),
        stored_df,
    )


def test_empty_warehouse_has_no_corrections_and_rejects_player_lookups(spark, odd_data):
    assert collect_rows(pending_corrections(spark, odd_data)) == []
    with pytest.raises(ValueError, match="does not keep player profiles"):
        get_event_ids_for_players(Warehouse(spark, odd_data), "p")
