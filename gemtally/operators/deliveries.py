"""Parse and deduplicate raw Kafka deliveries into typed events.

A raw deliveries DataFrame has ``event_kind``, ``record_content`` and either ``record_metadata`` or the lineage columns
that ``with_lineage`` parses from it. An event may be delivered more than once, and a later delivery may correct an
earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from gemtally.functions.json_fields import (
    to_column_value,
    parse_typed_fields,
    repair_fields,
)
from gemtally.functions.sql import with_pushdown_barrier, is_in, over, total
from gemtally.functions.times import start_of_day
from gemtally.model import (
    FIELDS_BY_COLUMN,
    EVENT_KINDS,
    LINEAGE_FIELDS,
    LINEAGE_COLUMNS,
    EventKind,
    EventSelection,
    Field,
)

NEWEST_FIRST = (
    "kafka_ingested_at DESC NULLS LAST",
    "kafka_partition DESC",
    "kafka_offset DESC",
)
# Structs compare field by field with nulls lowest, so the newer delivery has the greater key.
RECENCY_KEY = "struct(kafka_ingested_at, kafka_partition, kafka_offset)"


def parse_json_columns(
    df: DataFrame, json_schemas: Mapping[str, Sequence[Field]], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` plus a typed column for each field of each JSON column in ``json_schemas``.

    Each step is a separate projection so that Spark uses codegen. A single combined expression would be interpreted.
    """
    struct_exprs = {}
    for name, fields in json_schemas.items():
        if fields:
            df = df.selectExpr(
                "*", f"{parse_typed_fields(name, fields)} AS fitted_{name}"
            )
            df = df.selectExpr(
                "*",
                f"{repair_fields(name, fields, f'fitted_{name}')} AS repaired_{name}",
            )
            struct_exprs[f"parsed_{name}"] = f"repaired_{name}"
    field_exprs = [
        f"{to_column_value(field, f'parsed_{name}.`{field.name}`')} AS {field.column}"
        for name, fields in json_schemas.items()
        for field in fields
    ]
    return df.selectExpr("*", with_pushdown_barrier(**struct_exprs)).selectExpr(
        *keep_cols, *field_exprs
    )


def filter_by_kinds(df: DataFrame, kinds: Iterable[EventKind]) -> DataFrame:
    """Filter to the given event kinds. On a union of tables tagged by kind, Spark prunes the other tables."""
    return df.filter(is_in("event_kind", (kind.name for kind in kinds)))


def with_lineage(raw_df: DataFrame) -> DataFrame:
    """Replace the raw metadata with typed lineage columns so that downstream steps do not parse it again."""
    return _parse_delivery_fields(
        raw_df, LINEAGE_FIELDS, ["event_kind", "record_content"]
    )


def _parse_delivery_fields(
    raw_df: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and ``fields`` from raw deliveries, parsing only the fields that are not yet typed columns."""
    already_parsed = [
        field
        for field in fields
        if field in LINEAGE_FIELDS and "record_metadata" not in raw_df.columns
    ]
    json_schemas = {
        "record_content": [field for field in fields if field not in LINEAGE_FIELDS],
        "record_metadata": [
            field
            for field in fields
            if field in LINEAGE_FIELDS and field not in already_parsed
        ],
    }
    keep_cols = list(
        dict.fromkeys([*keep_cols, *(field.column for field in already_parsed)])
    )
    return (
        parse_json_columns(raw_df, json_schemas, keep_cols)
        if any(json_schemas.values())
        else raw_df.selectExpr(*keep_cols)
    )


def parse_deliveries(raw_df: DataFrame, selection: EventSelection) -> DataFrame:
    """Parse the selected columns for all deliveries of the selected kinds, including duplicate and superseded ones."""
    fields = [
        replace(
            field,
            items=tuple(
                item for item in field.items if item.name in selection.drop_fields
            ),
        )
        for field in (FIELDS_BY_COLUMN[column] for column in selection.columns)
    ]

    def nullify_for_other_kinds(column: str) -> str:
        kinds_with_column = [
            kind.name
            for kind in selection.kinds
            if column in kind.columns + LINEAGE_COLUMNS
        ]
        if len(kinds_with_column) == len(selection.kinds):
            return column
        return (
            f"IF({is_in('event_kind', kinds_with_column)}, {column}, NULL) AS {column}"
        )

    parsed_df = _parse_delivery_fields(
        filter_by_kinds(raw_df, selection.kinds), fields, ["event_kind"]
    )
    return parsed_df.selectExpr(
        "event_kind", *map(nullify_for_other_kinds, selection.columns)
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the latest parsed delivery of each event. All null ids within a kind are treated as one event.

    Spark also applies the window group limit before the shuffle, so a heavily duplicated id shuffles one row per task.
    """
    recency_rank = (
        f"row_number() {over(['event_id', 'event_kind'], NEWEST_FIRST)} AS recency"
    )
    return (
        deliveries.selectExpr("*", recency_rank).filter("recency = 1").drop("recency")
    )


def get_latest_events(raw_df: DataFrame, selection: EventSelection) -> DataFrame:
    """Return the selected columns from the latest delivery of each event."""
    if set(selection.columns) <= {"event_id"}:
        events = parse_deliveries(raw_df, selection.including("event_id")).distinct()
    else:
        events = deduplicate_deliveries(
            parse_deliveries(raw_df, selection.including("event_id", *LINEAGE_COLUMNS))
        )
    return events.selectExpr("event_kind", *selection.columns)


def sent_before_sql(cutoff_date: date) -> str:
    """Build a SQL predicate for parsed deliveries sent before a UTC date. A null send time counts as before."""
    return f"((kafka_ingested_at < {start_of_day(cutoff_date)}) IS NOT FALSE)"


def split_by_send_time(
    raw_df: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split raw deliveries into those sent before a UTC date and the rest."""
    timestamped_df = _parse_delivery_fields(
        raw_df, [FIELDS_BY_COLUMN["kafka_ingested_at"]], raw_df.columns
    )
    earlier = timestamped_df.filter(sent_before_sql(cutoff_date))
    later = timestamped_df.filter(f"NOT {sent_before_sql(cutoff_date)}")
    return earlier.selectExpr(*raw_df.columns), later.selectExpr(*raw_df.columns)


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null player id and timestamp."""
    return events.filter("player_id IS NOT NULL AND event_timestamp IS NOT NULL")


def count_rows_per_kind(df: DataFrame, weight: str = "1") -> DataFrame:
    """Return ``event_kind`` and ``row_count`` for all four kinds, including empty ones, weighting rows by ``weight``."""
    map_entries = ", ".join(
        f"'{kind.name}', " + total(f"IF(event_kind = '{kind.name}', {weight}, 0)")
        for kind in EVENT_KINDS
    )
    return df.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (event_kind, row_count)"
    )
