"""Windowed streaming aggregations for message throughput and purchase burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemtally.functions.sql import aliased_exprs, create_empty_df, over
from gemtally.functions.times import (
    date_of,
    from_instant,
    millis_between,
    time_bucket_start,
    time_bucket,
)
from gemtally.operators.deliveries import filter_attributed_events
from gemtally.operators.joins import fits_broadcast, having_keys
from gemtally.plans.revision import Revision, collect_distinct_periods
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import StoredTable, Warehouse
from gemtally.streaming.schedule import Schedule, start_stateful

THROUGHPUT_WINDOW_SECONDS = 10

# The state holds one count per window, so it grows with elapsed time rather than message volume.
THROUGHPUT_PARTITIONS = 4

BURST_WINDOW_MINUTES = 10
BURST_SLIDE_MINUTES = 5
BURST_PURCHASES = 5
# Number of slots (slide intervals) that a window spans after its first.
_EXTRA_WINDOWS_PER_SLOT = BURST_WINDOW_MINUTES // BURST_SLIDE_MINUTES - 1

MESSAGE_COUNTS = StoredTable(
    name="state_message_counts",
    schema="window_start TIMESTAMP_NTZ, messages BIGINT",
    dated_by="window_start",
    partitioned=True,
    keys=("window_start",),
)

# One row per distinct (player, event ID, slot) seen in any delivery.
SLOTTED_PURCHASES = StoredTable(
    name="state_placed_purchases",
    schema="player_id STRING, event_id STRING, slot BIGINT",
    dated_by=time_bucket_start("slot", BURST_SLIDE_MINUTES),
    partitioned=True,
)

BURST_ALERTS = StoredTable(
    name="gold_purchase_bursts",
    schema="player_id STRING, window_start TIMESTAMP_NTZ, purchase_count BIGINT",
    dated_by="window_start",
    partitioned=True,
    keys=("player_id", "window_start"),
)


def open_monitor_warehouse(
    spark: SparkSession, root: str, table: StoredTable
) -> Warehouse:
    """Open a separate warehouse at ``ROOT/monitors/TABLE`` so the monitor can run alongside ROOT's refresh job."""
    return Warehouse(spark, f"{root}/monitors/{table.name}")


def read_or_empty(warehouse: Warehouse, table: StoredTable) -> DataFrame:
    """Read a monitor table, or return an empty DataFrame if no batch has been written yet."""
    return (
        warehouse.read(table)
        if warehouse.has(table)
        else create_empty_df(warehouse.spark, table.schema)
    )


def maintain_message_counts(
    records_df: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> None:
    """Upsert windowed counts into ``MESSAGE_COUNTS`` until the topic record stream terminates."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        revision = Revision(warehouse)
        revision.upsert(MESSAGE_COUNTS, batch_df)
        revision.publish()

    counts_df = count_messages_per_window(records_df)
    job_name = MESSAGE_COUNTS.name
    start_stateful(
        counts_df,
        upsert_batch,
        schedule,
        warehouse.root,
        job_name,
        THROUGHPUT_PARTITIONS,
    ).awaitTermination()


def count_messages_per_window(records_df: DataFrame) -> DataFrame:
    """Count topic records per tumbling window of ``record_time``."""
    counts_df = records_df.groupBy(
        *aliased_exprs(
            span=f"window(record_time, '{THROUGHPUT_WINDOW_SECONDS} seconds')"
        )
    ).count()
    return counts_df.selectExpr(
        f"{from_instant('span.start')} AS window_start", "count AS messages"
    )


def compute_throughput(counts_df: DataFrame) -> DataFrame:
    """Add the running total and cumulative average rate to the output of ``count_messages_per_window``.

    A late message changes both values for every later window, so they are computed on read rather than stored.
    """
    dated_df = counts_df.selectExpr("*", f"{date_of('window_start')} AS day")
    daily_df = dated_df.groupBy("day").agg(
        *aliased_exprs(messages="sum(messages)", began_at="min(window_start)")
    )
    cumulative_window = over(order=["day"])
    prior_totals_df = daily_df.selectExpr(
        "day",
        f"sum(messages) {cumulative_window} - messages AS earlier",
        f"min(began_at) {cumulative_window} AS began_at",
    )
    running_total = f"earlier + sum(messages) {over(['day'], ['window_start'])}"
    elapsed_seconds = f"{millis_between('began_at', 'window_start')} / 1000 + {THROUGHPUT_WINDOW_SECONDS}"
    return dated_df.join(prior_totals_df, "day").selectExpr(
        "window_start",
        "messages",
        f"{running_total} AS running_total",
        f"({running_total}) / ({elapsed_seconds}) AS events_per_second",
    )


def assign_purchase_slots(deliveries_df: DataFrame) -> DataFrame:
    """Assign purchases to time slots. Duplicates are dropped, and corrections do not retract earlier assignments."""
    slot_expr = f"{time_bucket('event_timestamp', BURST_SLIDE_MINUTES)} AS slot"
    return (
        filter_attributed_events(deliveries_df.filter("event_id IS NOT NULL"))
        .selectExpr("player_id", "event_id", slot_expr)
        .distinct()
    )


def purchase_bursts(
    slotted_df: DataFrame, min_purchases: int = BURST_PURCHASES
) -> DataFrame:
    """Return sliding windows, keyed by player and ``first_slot``, with at least ``min_purchases`` distinct events."""
    counts_df = (
        _explode_windows(slotted_df)
        .groupBy("player_id", "first_slot")
        .agg(*aliased_exprs(events="count(DISTINCT event_id)"))
    )
    return counts_df.filter(f"events >= {min_purchases}")


def update_burst_alerts(warehouse: Warehouse, deliveries_df: DataFrame) -> None:
    """Store the new purchases in a batch and recompute alerts for the affected windows only."""
    revision = Revision(warehouse)
    slotted_df = checkpointed(assign_purchase_slots(deliveries_df))
    if warehouse.has(SLOTTED_PURCHASES):
        nearby_slots_df = slotted_df.selectExpr(
            "player_id",
            f"explode(sequence(slot - {_EXTRA_WINDOWS_PER_SLOT}, slot + {_EXTRA_WINDOWS_PER_SLOT})) AS slot",
        )
        periods = collect_distinct_periods(
            nearby_slots_df, warehouse.period_of(SLOTTED_PURCHASES.dated_by)
        )
        stored_df = warehouse.read(SLOTTED_PURCHASES, periods)
        existing_df = checkpointed(
            having_keys(
                stored_df,
                nearby_slots_df.distinct(),
                broadcast=fits_broadcast(nearby_slots_df),
            )
        )
        slotted_df = checkpointed(
            slotted_df.join(existing_df, slotted_df.columns, "left_anti")
        )
        if slotted_df.isEmpty():
            return
        revision.patch(SLOTTED_PURCHASES, slotted_df, slotted_df.limit(0), periods)
        affected_windows_df = (
            _explode_windows(slotted_df).drop("event_id", "slot").distinct()
        )
        bursts_df = having_keys(
            purchase_bursts(existing_df.unionByName(slotted_df)),
            affected_windows_df,
            broadcast=False,
        )
    else:
        revision.replace(SLOTTED_PURCHASES, slotted_df)
        bursts_df = purchase_bursts(slotted_df)
    window_start_expr = (
        f"{time_bucket_start('first_slot', BURST_SLIDE_MINUTES)} AS window_start"
    )
    revision.upsert(
        BURST_ALERTS,
        bursts_df.selectExpr(
            "player_id", window_start_expr, "events AS purchase_count"
        ),
    )
    revision.publish()


def _explode_windows(slotted_df: DataFrame) -> DataFrame:
    return slotted_df.selectExpr(
        "*", f"explode(sequence(slot - {_EXTRA_WINDOWS_PER_SLOT}, slot)) AS first_slot"
    )
