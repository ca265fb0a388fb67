"""Preview how a warehouse's next refresh would change its events, and report players restated by past refreshes.

The reports look up only the affected event IDs or players, so reads of the stored tables scale with the batch size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gemtally.audits.deliveries import find_cohort_segment_changes
from gemtally.concurrency import run_concurrently
from gemtally.functions.money import PRICE_CENTS
from gemtally.functions.sql import aliased_exprs, create_empty_df, total, union_all
from gemtally.functions.times import EVENT_DATE, to_epoch_ms
from gemtally.model import (
    EVENT_KINDS,
    LINEAGE_COLUMNS,
    EventKind,
    EventSelection,
    Field,
    FieldType,
)
from gemtally.operators.deliveries import (
    RECENCY_KEY,
    get_latest_events,
    filter_by_kinds,
)
from gemtally.operators.joins import null_safe_join_condition
from gemtally.plans.catalog import ACTIVITY, FULL_PLAN, PLAYER_DAYS, SILVER_EVENTS
from gemtally.plans.changes import read_silver_changes
from gemtally.plans.incremental import compare_with_stored
from gemtally.plans.rebuild import validate_event_tables, read_stored_events
from gemtally.plans.retrieval import lookup_events_by_id
from gemtally.plans.silver import IS_PURCHASE
from gemtally.sources.lookups import look_up
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Warehouse

_MERGE_OUTCOME_EXPR = (
    "CASE WHEN rival IS NULL THEN 'new' WHEN wins THEN 'replaces' ELSE 'superseded' END"
)
_CORRECTIONS_SCHEMA = (
    "event_kind STRING, event_id STRING, stored_offset BIGINT, kafka_offset BIGINT, field STRING, "
    "stored_value STRING, new_value STRING"
)


def merge_outcomes(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Return the latest delivery of each event in ``raw``, with the ``outcome`` that merging it would have.

    The outcome is 'new' if the event is not stored, 'replaces' if it would overwrite the delivery at
    ``stored_offset``, or 'superseded' if the stored delivery takes precedence. No tables are modified.
    """
    validate_event_tables(warehouse, FULL_PLAN)
    incoming = checkpointed(
        get_latest_events(
            raw, EventSelection(EVENT_KINDS, ("event_id", *LINEAGE_COLUMNS))
        )
    )

    def classify_events(kind: EventKind) -> DataFrame:
        kind_events = filter_by_kinds(incoming, [kind])
        if not warehouse.has(SILVER_EVENTS[kind]):
            return kind_events.selectExpr(
                "*", "'new' AS outcome", "bigint(NULL) AS stored_offset"
            )
        outcome_exprs = aliased_exprs(
            outcome=_MERGE_OUTCOME_EXPR, stored_offset="rival.kafka_offset"
        )
        return compare_with_stored(warehouse, SILVER_EVENTS[kind], kind_events).select(
            *kind_events.columns, *outcome_exprs
        )

    return union_all(run_concurrently(warehouse.spark, classify_events, EVENT_KINDS))


def corrected_fields(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Return each stored event ``field`` that merging ``raw`` would change, with the old and new values as strings.

    Timestamps are formatted as epoch milliseconds and card drops as JSON. New events, exact duplicates and
    superseded deliveries produce no rows. No tables are modified.
    """
    validate_event_tables(warehouse, FULL_PLAN)

    def diff_events(kind: EventKind) -> DataFrame:
        table = SILVER_EVENTS[kind]
        if not warehouse.has(table):
            return create_empty_df(warehouse.spark, _CORRECTIONS_SCHEMA)
        incoming = checkpointed(get_latest_events(raw, table.events))
        old, new = (
            df.selectExpr("*", f"{RECENCY_KEY} AS recency").alias(alias)
            for alias, df in (
                ("old", lookup_events_by_id(warehouse, table, incoming)),
                ("new", incoming),
            )
        )
        updates = old.join(
            new, null_safe_join_condition(table.keys, "old", "new")
        ).filter("new.recency > old.recency")
        field_diffs = f"inline(array_compact(array({', '.join(map(_field_diff_expr, kind.fields))})))"
        offset_columns = ("old.kafka_offset AS stored_offset", "new.kafka_offset")
        return updates.selectExpr(
            "event_kind", "new.event_id", *offset_columns, field_diffs
        )

    return union_all(run_concurrently(warehouse.spark, diff_events, EVENT_KINDS))


def _field_diff_expr(field: Field) -> str:
    old = f"old.{field.column}"
    new = f"new.{field.column}"
    formatted_values = f"{_format_field_value(field, old)} AS stored_value, {_format_field_value(field, new)} AS new_value"
    return f"IF({old} <=> {new}, NULL, struct('{field.column}' AS field, {formatted_values}))"


def _format_field_value(field: Field, value: str) -> str:
    match field.type:
        case FieldType.TIME:
            return f"string({to_epoch_ms(value)})"
        case FieldType.MONEY:
            return f"string(CAST({value} AS DECIMAL(15, 2)))"
        case FieldType.LIST:
            return f"to_json({value}, map('ignoreNullFields', 'false'))"
    return f"string({value})"


def find_players_restated_since(
    warehouse: Warehouse, first_refresh: int = 1
) -> DataFrame:
    """Find cohort and segment changes between the state before ``first_refresh`` and the published profiles.

    A player's earlier state is reconstructed by subtracting later changes from their stored daily aggregates. Merges
    not yet applied to the profiles are excluded. See ``find_cohort_segment_changes`` for the output.
    """
    validate_event_tables(warehouse, FULL_PLAN)
    if PLAYER_DAYS.name not in warehouse.progress.in_step:
        raise ValueError(f"{warehouse.root} does not keep player profiles up to date.")
    applied_sign = (
        f"IF(refresh_number <= {warehouse.progress.restated}, change_sign, 0)"
    )
    changes = read_silver_changes(warehouse, ACTIVITY, first_refresh).filter(
        "player_id IS NOT NULL"
    )
    delta_aggs = aliased_exprs(
        event_timestamp="min(event_timestamp)",
        merged="sum(change_sign)",
        gained=f"sum({applied_sign})",
        gained_purchases=f"sum({applied_sign} * int({IS_PURCHASE}))",
        gained_cents=f"sum({applied_sign} * {PRICE_CENTS})",
    )
    daily_deltas = checkpointed(
        changes.groupBy("player_id", *aliased_exprs(activity_date=EVENT_DATE)).agg(
            *delta_aggs
        )
    )

    # Count stored events only for days with a net gain: such a day existed before only if its count exceeds the net additions.
    events = read_stored_events(
        partial(look_up, warehouse, like=daily_deltas.filter("gained > 0")),
        FULL_PLAN,
        ACTIVITY,
    )
    combined = events.select(
        "player_id", *aliased_exprs(activity_date=EVENT_DATE, stored="1")
    )
    for df in (daily_deltas, look_up(warehouse, PLAYER_DAYS, daily_deltas)):
        combined = combined.unionByName(df, allowMissingColumns=True)

    exists_now = "count(purchases) > 0"
    existed_before = f"IF(sum(gained) > 0, count(stored) > sum(merged), sum(gained) < 0 OR {exists_now})"
    cents = total("spend_cents")
    purchases = total("purchases")
    old_totals = f"{cents} - {total('gained_cents')} AS cents, {purchases} - {total('gained_purchases')} AS purchases"
    state_aggs = aliased_exprs(
        old=f"IF({existed_before}, struct(true AS is_old, {old_totals}), NULL)",
        new=f"IF({exists_now}, struct(false AS is_old, {cents} AS cents, {purchases} AS purchases), NULL)",
    )
    daily_states = combined.groupBy(
        "player_id", *aliased_exprs(day="activity_date")
    ).agg(*state_aggs)
    return find_cohort_segment_changes(
        daily_states.selectExpr(
            "player_id", "day", "inline(array_compact(array(old, new)))"
        )
    )
