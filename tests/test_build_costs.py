"""Tests that table builds and audits keep shuffle and scan costs low without altering values."""

from itertools import pairwise
from random import Random
from uuid import UUID

import pyarrow.parquet as pq
import pytest

from gemtally.audits.jobs import audit_stored_tables
from gemtally.functions.compact import compacted, decode_columns
from gemtally.functions.sql import create_local_df
from gemtally.model import CHESTS
from gemtally.plans import catalog
from gemtally.plans.incremental import merge_deliveries
from gemtally.plans.rebuild import rebuild
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.costs import counting_costs
from tests.games import make_event
from tests.scans import counting_rows_read

CHEST_TABLE = catalog.SILVER_EVENTS[CHESTS]


def generate_chest_events(seed, count):
    """Yield synthetic chest events with random IDs and eight card drops each."""
    rng = Random(seed)
    for _ in range(count):
        event_id, player_id, session_id = (
            str(UUID(int=rng.getrandbits(128))) for _ in range(3)
        )
        cards = rng.sample(range(100), 8)
        drops = [
            {
                "card_id": f"card_{n}",
                "card_rarity": "RARE",
                "quantity": rng.randint(1, 9),
            }
            for n in cards
        ]
        yield make_event(
            CHESTS,
            event_id,
            player_id,
            "2025-01-07",
            session_id=session_id,
            cards_received=drops,
        )


def measure_single_shuffle_bytes(df):
    with counting_costs(df.sparkSession) as costs:
        df.repartition("event_id").write.save(format="noop", mode="overwrite")
    return costs.shuffled_bytes


def test_compact_encoding_round_trips(spark):
    uuid = "0a1b2c3d-00ff-4abc-8def-0123456789ab"
    noncanonical_uuids = [
        uuid.upper(),
        f"{uuid}\n",
        f" {uuid}",
        uuid[:-1],
        f"{uuid[:-1]}\n",
        uuid.replace("-", ""),
    ]
    ids = [
        uuid,
        *noncanonical_uuids,
        None,
        "",
        " " * 16,
        "é" * 8,
        *("x" * length for length in (15, 16, 17)),
    ]
    arrays = [
        None,
        [],
        [None],
        [{"name": None, "n": None}],
        [{"name": '"\\\0é😀', "n": -(2**31)}, {"name": "", "n": 0}],
    ]
    schema = "owner_id STRING, items ARRAY<STRUCT<name: STRING, n: INT>>"
    rows = [(owner_id, items) for owner_id in ids for items in arrays]
    encoded_df = compacted(create_local_df(spark, rows, schema))
    assert collect_rows(decode_columns(encoded_df, schema)) == rows
    assert (
        len(set(collect_rows(encoded_df))) == len(rows)
        and len(encoded_df.first().owner_id) == 16
    )


def test_audit_shuffles_less_than_one_copy_of_the_tables(spark, folder, output_dir):
    warehouse = Warehouse(spark, output_dir)
    inputs = Inputs.feeding(spark, folder.path, output_dir)
    folder.deliver(*generate_chest_events(1, 4_000))
    rebuild(warehouse, catalog.build_silver_plan([catalog.CARD_DROPS]), inputs.raw())
    folder.deliver(*generate_chest_events(2, 10))
    with counting_costs(spark) as costs:
        report = collect_rows(audit_stored_tables(spark, output_dir))
    assert report == [(CHEST_TABLE.name, 10, 0), (catalog.CARD_DROPS.name, 80, 0)]
    assert (
        0
        < costs.shuffled_bytes
        < sum(
            measure_single_shuffle_bytes(warehouse.read(table))
            for table in (CHEST_TABLE, catalog.CARD_DROPS)
        )
    )


def test_unclustered_tables_reject_incremental_merge(spark, folder, output_dir):
    warehouse = Warehouse(spark, output_dir, arranged=False)
    plan = catalog.build_silver_plan([CHEST_TABLE])
    folder.deliver(*generate_chest_events(1, 2))
    rebuild(warehouse, plan, Inputs(spark, folder.path).raw())
    folder.deliver(*generate_chest_events(2, 2))
    with pytest.raises(ValueError, match="only to be read whole"):
        merge_deliveries(warehouse, plan, Inputs(spark, folder.path).raw())


@pytest.mark.parametrize(
    "ids",
    [[], [None, None, "", *["flood"] * 500, *map(str, range(2_000))]],
    ids=["none", "odd"],
)
def test_index_build_scans_events_once(spark, folder, output_dir, ids):
    warehouse = Warehouse(spark, output_dir)
    event_times = [None, "2025-01-07", "2025-01-14"]
    folder.deliver(
        *(
            make_event(CHESTS, event_id, "p", event_times[n % 3], sent="2025-02-01")
            for n, event_id in enumerate(ids)
        )
    )
    raw_df = Inputs(spark, folder.path).raw()
    assert raw_df.count() == len(ids)
    with counting_rows_read(spark) as rows_read:
        rebuild(warehouse, catalog.build_silver_plan([CHEST_TABLE]), raw_df)
    assert rows_read[CHEST_TABLE.name] == len(set(ids))
    assert_same_rows(
        warehouse.read(CHEST_TABLE.index),
        CHEST_TABLE.index_entries(warehouse.read(CHEST_TABLE)),
    )


def test_index_files_hold_disjoint_sorted_ranges_despite_player_skew(
    spark, folder, output_dir, many_tasks
):
    warehouse = Warehouse(spark, output_dir)
    folder.deliver(
        *(make_event(CHESTS, f"e{n}", "hot", "2025-01-07") for n in range(4_000))
    )
    rebuild(
        warehouse,
        catalog.build_silver_plan([CHEST_TABLE]),
        Inputs(spark, folder.path).raw(),
    )
    paths = [
        path.removeprefix("file://")
        for path in warehouse.read(CHEST_TABLE.index).inputFiles()
    ]
    locators_per_file = sorted(
        pq.ParquetFile(path).read(["locator"])["locator"].to_pylist() for path in paths
    )
    assert (
        sum(map(len, locators_per_file)) == 4_000
        and max(map(len, locators_per_file)) < 1.25 * 4_000 / 8
    )
    assert all(
        low < high
        for low, high in pairwise(
            locator for file_locators in locators_per_file for locator in file_locators
        )
    )
