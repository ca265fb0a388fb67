"""Represent sets of Kafka positions as offset ranges, which stay exact with gaps or out-of-order offsets.

A position is a ``topic``, a ``kafka_partition`` and a ``kafka_offset``. Ranges never cross an offset block boundary,
so a hot partition is spread over many groups and positions can be matched to ranges with an equi-join on the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    aliased_exprs,
    over,
)
from gemtally.model import EVENT_KINDS, TOPIC_PREFIX, EventSelection
from gemtally.operators.deliveries import parse_deliveries

PARTITION_COLUMNS = ("topic", "kafka_partition")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "kafka_offset")
RANGES_SCHEMA = (
    "topic STRING, kafka_partition INT, first_offset BIGINT, last_offset BIGINT"
)
TOPIC_FROM_KIND_SQL = f"'{TOPIC_PREFIX}' || event_kind AS topic"

_BLOCK_BITS = 12


def offset_block_sql(offset: str) -> str:
    """Return the SQL expression for the block that contains an offset."""
    return f"shiftright({offset}, {_BLOCK_BITS})"


def get_raw_positions(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the Kafka position of each raw delivery, plus any requested parsed columns."""
    parsed_df = parse_deliveries(
        raw_df,
        EventSelection(EVENT_KINDS, ("kafka_partition", "kafka_offset", *columns)),
    )
    return parsed_df.selectExpr(TOPIC_FROM_KIND_SQL, *POSITION_COLUMNS[1:], *columns)


def compute_offset_ranges(positions_df: DataFrame, *group_columns: str) -> DataFrame:
    """Collapse consecutive offsets into ``first_offset``/``last_offset`` ranges per partition and ``group_columns``.

    Offsets are first aggregated into 64-bit bitmaps, because collecting them as sets would make Spark sort them all.
    """
    bitmaps_df = positions_df.groupBy(
        *PARTITION_COLUMNS, *group_columns, *aliased_exprs(base="kafka_offset & -64L")
    ).agg(*aliased_exprs(bits="bit_or(shiftleft(1L, int(kafka_offset & 63)))"))
    offsets_sql = "filter(sequence(base, base + 63), offset -> getbit(bits, int(offset - base)) = 1)"
    blocks_df = bitmaps_df.groupBy(
        *PARTITION_COLUMNS,
        *group_columns,
        *aliased_exprs(block=offset_block_sql("base")),
    ).agg(*aliased_exprs(offsets=f"sort_array(flatten(collect_list({offsets_sql})))"))
    bound_exprs = aliased_exprs(
        first_offset="filter(offsets, (offset, i) -> i = 0 OR offsets[i - 1] < offset - 1)",
        last_offset="filter(offsets, (offset, i) -> i = size(offsets) - 1 OR offset + 1 < offsets[i + 1])",
    )
    bounds_df = blocks_df.select(*PARTITION_COLUMNS, *group_columns, *bound_exprs)
    return bounds_df.selectExpr(
        *PARTITION_COLUMNS,
        "inline(arrays_zip(first_offset, last_offset))",
        *group_columns,
    )


def merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ranges within each block."""
    block_keys = [*PARTITION_COLUMNS, "block"]
    order = ["first_offset", "last_offset"]
    is_range_start = f"(first_offset - 1 <= max(last_offset) {over(block_keys, order, ROWS_BEFORE_CURRENT)}) IS NOT TRUE"
    return (
        ranges_df.selectExpr("*", f"{offset_block_sql('first_offset')} AS block")
        .selectExpr("*", f"{is_range_start} AS opens")
        .selectExpr(
            "*",
            f"count_if(opens) {over(block_keys, order, ROWS_THROUGH_CURRENT)} AS run",
        )
        .groupBy(*block_keys, "run")
        .agg(
            *aliased_exprs(
                first_offset="min(first_offset)", last_offset="max(last_offset)"
            )
        )
        .drop("block", "run")
    )


def filter_outside_ranges(messages_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the messages whose position is not in any range."""
    return messages_df.alias("message").join(
        ranges_df.alias("run"), _range_join_condition(), "left_anti"
    )


def filter_inside_ranges(messages_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the messages whose position is in at least one range."""
    return messages_df.alias("message").join(
        ranges_df.alias("run"), _range_join_condition(), "left_semi"
    )


def left_join_ranges(
    messages_df: DataFrame, ranges_df: DataFrame, *range_columns: str
) -> DataFrame:
    """Left join each message to every range that contains it, adding ``range_columns`` (null if unmatched)."""
    joined_df = messages_df.alias("message").join(
        ranges_df.alias("run"), _range_join_condition(), "left"
    )
    return joined_df.select("message.*", *(f"run.{column}" for column in range_columns))


def _range_join_condition() -> Column:
    conditions = [f"message.{key} = run.{key}" for key in PARTITION_COLUMNS]
    conditions.append(
        f"{offset_block_sql('message.kafka_offset')} = {offset_block_sql('run.first_offset')}"
    )
    return F.expr(
        " AND ".join(
            [
                *conditions,
                "message.kafka_offset BETWEEN run.first_offset AND run.last_offset",
            ]
        )
    )
