"""Test that added and removed row counts match a full-row diff, and that large batches are not broadcast."""

from collections import Counter
from random import Random

import pytest

from gemtally.functions.sql import create_local_df
from gemtally.model import PURCHASES
from gemtally.operators import differences
from gemtally.operators.differences import count_added_and_removed
from gemtally.plans import catalog
from gemtally.plans.changes import merge_and_count_changes
from gemtally.plans.rebuild import rebuild
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import Warehouse
from tests.comparing import collect_rows
from tests.costs import counting_costs
from tests.games import make_event

SCHEMA = "id STRING, a STRING, b STRING, items ARRAY<STRING>"


@pytest.mark.parametrize("broadcast", [True, False])
def test_counts_handle_duplicate_keys_null_keys_and_swapped_nulls(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(differences, "fits_broadcast", lambda _: broadcast)
    rng = Random(1)
    strings = [None, "", "x"]
    arrays = [None, (), (None,), ("x", None), (None, "x")]
    choices = ([None, *map(str, range(150))], strings, strings, arrays)
    rows = [tuple(map(rng.choice, choices)) for _ in range(400)]
    old = [
        *rows[:300],
        *rows[:20],
        ("moved", "x", None, None),
        ("turned", None, None, ("x", None)),
    ]
    new = [
        *rows[50:],
        *rows[60:70],
        ("moved", None, "x", None),
        ("turned", None, None, (None, "x")),
    ]
    counts_df = count_added_and_removed(
        create_local_df(spark, old, SCHEMA), create_local_df(spark, new, SCHEMA), ["id"]
    )
    assert collect_rows(counts_df) == [
        ((Counter(new) - Counter(old)).total(), (Counter(old) - Counter(new)).total())
    ]


def test_large_incremental_batch_ids_are_not_broadcast(
    spark, folder, output_dir, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = catalog.SILVER_EVENTS[PURCHASES]
    warehouse = Warehouse(spark, output_dir)
    plan = catalog.build_silver_plan([table])
    ids = [f"{n:02000}" for n in range(3_000)]
    folder.deliver(
        *(
            make_event(PURCHASES, event_id, "p", "2025-01-07", sent="2025-01-08")
            for event_id in ids[:10]
        )
    )
    rebuild(warehouse, plan, Inputs(spark, folder.path).raw())
    folder.deliver(
        *(
            make_event(PURCHASES, event_id, "q", "2025-01-14", sent="2025-01-15")
            for event_id in ids[6:]
        )
    )
    with counting_costs(spark) as costs:
        report = collect_rows(
            merge_and_count_changes(warehouse, plan, Inputs(spark, folder.path).raw())
        )
    assert report == [(table.name, 10, 3_000, 2_994, 4)]
    assert 0 < costs.most_rows_broadcast <= 10
