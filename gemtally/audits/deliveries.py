"""Audits of pending, missing, duplicate and late deliveries to the raw tables, and their impact on metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gemtally.functions.money import PRICE_CENTS, cents, cents_to_dollars, spend_segment
from gemtally.functions.sql import aliased_exprs, total, union_all
from gemtally.functions.times import EVENT_DATE, date_of, from_instant, millis_between
from gemtally.model import LINEAGE_COLUMNS, TOPIC_PREFIX
from gemtally.operators.deliveries import RECENCY_KEY, sent_before_sql
from gemtally.operators.joins import broadcast_if_small
from gemtally.operators.quantiles import exact_percentile, with_ranks
from gemtally.operators.sequences import with_previous
from gemtally.plans.silver import IS_PURCHASE
from gemtally.sources.scratch import checkpointed


def get_latest_offsets(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``landed_offset`` per topic partition, using a full scan of the typed deliveries."""
    by_partition = deliveries.groupBy(
        *aliased_exprs(topic=f"concat('{TOPIC_PREFIX}', event_kind)"), "kafka_partition"
    )
    return checkpointed(
        by_partition.agg(*aliased_exprs(landed_offset="max(kafka_offset)"))
    )


def compute_ingest_lag(records: DataFrame, latest_offsets: DataFrame) -> DataFrame:
    """Compute how far each topic partition's ``landed_offset`` lags behind the topic records.

    ``records`` only needs to include messages from the landed offsets onward.
    """
    join_keys = ["topic", "kafka_partition"]
    is_pending = "(landed_offset IS NULL OR kafka_offset > landed_offset)"
    pending_stats = (
        records.join(broadcast_if_small(latest_offsets), join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            *aliased_exprs(
                source_offset="max(kafka_offset)",
                pending_messages=f"count_if({is_pending})",
                oldest_pending_at=from_instant(
                    f"min(IF({is_pending}, record_time, NULL))"
                ),
            )
        )
    )
    return pending_stats.join(latest_offsets, join_keys, "full").selectExpr(
        *join_keys,
        "source_offset",
        "landed_offset",
        "greatest(source_offset - coalesce(landed_offset, -1), 0) AS offset_lag",
        "coalesce(pending_messages, 0) AS pending_messages",
        "oldest_pending_at",
    )


def offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between the ingested offsets of each partition.

    Offsets are packed into 64-bit masks before the shuffle. Only the boundaries of contiguous offset ranges are
    unpacked and sorted.
    """
    partition_keys = ["event_kind", "kafka_partition"]
    bitmasks = deliveries.groupBy(
        *partition_keys, *aliased_exprs(word="shiftright(kafka_offset, 6)")
    ).agg(*aliased_exprs(bits="bit_or(shiftleft(1L, CAST(kafka_offset & 63 AS INT)))"))

    def unpack_offsets(mask: str) -> str:
        return f"transform(filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1), bit -> 64 * word + bit)"

    boundaries = bitmasks.selectExpr(
        *partition_keys,
        f"{unpack_offsets('bits & ~shiftleft(bits, 1)')} AS run_start",
        f"{unpack_offsets('bits & ~shiftrightunsigned(bits, 1)')} AS run_end",
    )
    offset_ranges = with_previous(
        boundaries.selectExpr(
            *partition_keys, "inline(arrays_zip(run_start, run_end))"
        ),
        keys=partition_keys,
        order=["run_start"],
        slice_by="shiftright(run_start, 22)",
        previous_end="run_end",
    )
    return offset_ranges.filter("run_start - 1 > previous_end").selectExpr(
        *partition_keys,
        "previous_end + 1 AS first_missing",
        "run_start - 1 AS last_missing",
        "run_start - 1 - previous_end AS missing_count",
    )


def fingerprinted(deliveries: DataFrame) -> DataFrame:
    """Replace the payload columns of typed deliveries with a SHA-256 ``fingerprint`` to reduce shuffle size."""
    payload_columns = [
        column
        for column in deliveries.columns
        if column not in ("event_kind", "event_id", *LINEAGE_COLUMNS)
    ]
    fingerprint = f"unhex(sha2(to_json(struct({', '.join(payload_columns)})), 256))"
    return deliveries.selectExpr(
        "event_kind", "event_id", *LINEAGE_COLUMNS, f"{fingerprint} AS fingerprint"
    )


def find_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Find events with multiple rows and count their distinct messages and payload versions.

    Expects the output of ``fingerprinted``.
    """
    event_keys = ["event_kind", "event_id"]
    messages = (
        deliveries.filter("event_id IS NOT NULL")
        .groupBy(*event_keys, *LINEAGE_COLUMNS, "fingerprint")
        .count()
    )
    event_stats = messages.groupBy(*event_keys).agg(
        *aliased_exprs(
            row_count="sum(count)",
            messages="count(*)",
            versions="count(DISTINCT fingerprint)",
            first_sent_at="min(kafka_ingested_at)",
            last_sent_at="max(kafka_ingested_at)",
        )
    )
    return event_stats.filter("row_count > 1")


def compute_event_lateness(events: DataFrame) -> DataFrame:
    """Compute the delay from event time to Kafka ingestion per event kind and arrival date, with exact percentiles."""
    group_keys = ["event_kind", "arrival_date"]
    delays = events.filter(
        "event_timestamp IS NOT NULL AND kafka_ingested_at IS NOT NULL"
    ).selectExpr(
        "event_kind",
        f"{date_of('kafka_ingested_at')} AS arrival_date",
        f"{millis_between('event_timestamp', 'kafka_ingested_at')} AS delay_ms",
        f"{EVENT_DATE} AS event_date",
    )
    histogram = delays.groupBy(*group_keys, "delay_ms").agg(
        *aliased_exprs(
            events="count(*)", backdated="count_if(event_date < arrival_date)"
        )
    )
    ranked = with_ranks(histogram, keys=group_keys, value="delay_ms", weight="events")
    return ranked.groupBy(*group_keys).agg(
        *aliased_exprs(
            event_count="sum(events)",
            early_events="sum(IF(delay_ms < 0, events, 0))",
            backdated_events="sum(backdated)",
            median_delay_ms=exact_percentile("delay_ms", 50),
            p99_delay_ms=exact_percentile("delay_ms", 99),
            max_delay_ms="max(delay_ms)",
        )
    )


def find_restated_players(deliveries: DataFrame, cut_off: date) -> DataFrame:
    """Find players whose cohort or segment was changed by typed deliveries sent on or after ``cut_off``.

    One aggregation per event selects both the latest delivery before the cut-off and the latest overall. A second
    aggregation per player derives the old and new cohort and segment.
    """
    delivery_struct = f"struct({RECENCY_KEY} AS recency, player_id, {EVENT_DATE} AS day, {PRICE_CENTS} AS cents)"
    latest_deliveries = deliveries.groupBy("event_id", "event_kind").agg(
        *aliased_exprs(
            old=f"max(IF({sent_before_sql(cut_off)}, {delivery_struct}, NULL))",
            new=f"max({delivery_struct})",
        )
    )
    versions = latest_deliveries.selectExpr(
        "event_kind", "stack(2, true, old, false, new) AS (is_old, event)"
    )
    return find_cohort_segment_changes(
        versions.selectExpr("is_old", "event.*", f"int({IS_PURCHASE}) AS purchases")
    )


def find_cohort_segment_changes(activity: DataFrame) -> DataFrame:
    """Find existing players whose cohort or segment changed, with the number of purchases restated as a result.

    Each input row holds activity for a ``player_id`` on a ``day``, with its ``cents`` and ``purchases``. Rows where
    ``is_old`` is true describe the earlier state, and the rest describe the later state.
    """

    def build_state_aggs(prefix: str, condition: str) -> dict[str, str]:
        segment = spend_segment(total(f"IF({condition}, cents, NULL)"))
        return {
            f"{prefix}_cohort_date": f"min(IF({condition}, day, NULL))",
            f"{prefix}_segment": f"IF(bool_or({condition}), {segment}, NULL)",
        }

    state_aggs = build_state_aggs("old", "is_old") | build_state_aggs(
        "new", "NOT is_old"
    )
    return (
        activity.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            *aliased_exprs(
                **state_aggs, old_purchases=total("IF(is_old, purchases, 0)")
            )
        )
        .filter(
            "old_segment IS NOT NULL AND NOT (old_cohort_date <=> new_cohort_date AND old_segment <=> new_segment)"
        )
        .selectExpr(
            "player_id",
            "old_cohort_date",
            "new_cohort_date",
            "old_segment",
            "new_segment",
            "IF(old_segment <=> new_segment, 0, old_purchases) AS restated_purchases",
        )
    )


def compute_revenue_reconciliation(
    deliveries: DataFrame,
    purchases: DataFrame,
    daily_revenue: DataFrame,
    spending: DataFrame,
) -> DataFrame:
    """Reconcile revenue per purchase date across all deliveries, deduplicated purchases and the two gold tables."""

    def to_ledger_entries(
        df: DataFrame, date_expr: str, source_expr: str, amount_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{date_expr} AS revenue_date",
            f"{source_expr} AS source",
            f"{cents(amount_column)} AS amount",
        )

    def sum_revenue(*sources: str) -> str:
        return " + ".join(
            total(f"IF(source = '{source}', amount, NULL)") for source in sources
        )

    ledger = union_all(
        [
            to_ledger_entries(deliveries, EVENT_DATE, "'delivered'", "usd_price"),
            to_ledger_entries(
                purchases,
                EVENT_DATE,
                "IF(player_id IS NULL, 'unattributed', 'attributed')",
                "usd_price",
            ),
            to_ledger_entries(
                daily_revenue, "activity_date", "'daily'", "total_revenue"
            ),
            to_ledger_entries(spending, "purchase_date", "'segments'", "total_revenue"),
        ]
    )
    silver_revenue = sum_revenue("attributed", "unattributed")
    daily_totals = ledger.groupBy("revenue_date").agg(
        *aliased_exprs(
            has_deliveries="bool_or(source = 'delivered')",
            delivered_usd=cents_to_dollars(sum_revenue("delivered")),
            superseded_usd=cents_to_dollars(
                f"{sum_revenue('delivered')} - ({silver_revenue})"
            ),
            silver_usd=cents_to_dollars(silver_revenue),
            unattributed_usd=cents_to_dollars(sum_revenue("unattributed")),
            daily_report_usd=cents_to_dollars(sum_revenue("daily")),
            segment_report_usd=cents_to_dollars(sum_revenue("segments")),
        )
    )
    return daily_totals.filter("has_deliveries").drop("has_deliveries")
