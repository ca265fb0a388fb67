"""Skew-resistant running aggregates, lag values and row numbers for ordered groups of any size.

A standard window sorts a whole group in one task, which fails on a hot key such as a player who sends a third of all
events. These operators split each group into slices of consecutive rows and scan the slices in parallel. Only one or
two boundary rows per slice are shuffled together with the rest of their group. No operator needs a join.

By default, slices are consecutive rows of a distributed sort, which handles any distribution, even a burst of events
with the same timestamp. Slices get longer within each sort task, so both their number and their size grow only with the
square root of the task's row count: two million rows produce 45 slices of at most 90,000 rows. To skip that sort, pass
a ``slice_by`` expression that splits the ordering into contiguous slices of bounded size. In both cases the ordering
must have no ties between distinct rows, so that a retried task produces the same slices.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import (
    ALL_ROWS,
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    over,
)

_FIRST_SLICE_ROWS = 1_024
# ``monotonically_increasing_id`` starts each task at a multiple of this.
_IDS_PER_TASK = 2**33

_SORT_KEY_PATTERN = re.compile(
    r"(?P<value>.+?)(?P<descending> DESC)?(?: NULLS (?P<nulls>FIRST|LAST))?"
)

# SQL that combines the aggregate of the preceding slices (null if none) with the current slice's running aggregate.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({before}, 0) + {local}",
    "max": "greatest({before}, {local})",
}


def sort_by_sql_keys(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows by SQL sort keys such as ``"card_id DESC NULLS LAST"``."""
    sort_columns = []
    for key in map(_SORT_KEY_PATTERN.fullmatch, order):
        method = ("desc" if key["descending"] else "asc") + (
            f"_nulls_{key['nulls'].lower()}" if key["nulls"] else ""
        )
        sort_columns.append(getattr(F.expr(key["value"]), method)())
    return rows.orderBy(*sort_columns)


def rank_top_n(
    rows: DataFrame, order: Sequence[str], limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, with a 1-based ``rank_column`` prepended."""
    return (
        sort_by_sql_keys(rows, order)
        .limit(limit)
        .selectExpr(f"row_number() {over(order=order)} AS {rank_column}", "*")
    )


def with_slice_id(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str | None = None,
) -> DataFrame:
    """Add a ``slice`` column: ``slice_by`` if given, otherwise an ID that increases with the sort order."""
    if slice_by is not None:
        return rows.selectExpr("*", f"{slice_by} AS slice")
    task_row_index = f"_id % {_IDS_PER_TASK}"
    return (
        sort_by_sql_keys(rows, [*keys, *order])
        .selectExpr("*", "monotonically_increasing_id() AS _id")
        .selectExpr(
            "*",
            f"_id - {task_row_index} + floor(sqrt({task_row_index} DIV {_FIRST_SLICE_ROWS})) AS slice",
        )
        .drop("_id")
    )


def with_running_totals(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str | None = None,
    **amounts: str,
) -> DataFrame:
    """For each non-null ``name="amount"``, add its running sum as ``name`` and group total as ``name_overall``."""
    return _prefix_scan(
        with_slice_id(rows, keys, order, slice_by), keys, order, "sum", amounts
    )


def with_running_maxima(
    rows: DataFrame, *, keys: Sequence[str], order: Sequence[str], **values: str
) -> DataFrame:
    """For each ``name="value"``, add its running maximum as ``name`` and group maximum as ``name_overall``."""
    return _prefix_scan(with_slice_id(rows, keys, order), keys, order, "max", values)


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_column: str
) -> DataFrame:
    """Prepend ``output_column``, a 1-based row number in the given order."""
    total_order = [*order, *rows.columns]
    return with_running_totals(
        rows, keys=(), order=total_order, **{output_column: "1"}
    ).selectExpr(output_column, *rows.columns)


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: str,
    values: Mapping[str, str],
) -> DataFrame:
    """Aggregate within each slice, then use a window over the slices' first rows to combine the preceding slices."""
    slice_keys = [*keys, "slice"]
    head_keys = [*keys, "IF(_head, NULL, slice)", "_head"]
    local_exprs = [f"row_number() {over(slice_keys, order)} = 1 AS _head"]
    cross_slice_exprs, result_exprs = [], []
    for name, value in values.items():
        local_exprs += [
            f"{aggregate}({value}) {over(slice_keys, order, ROWS_THROUGH_CURRENT)} AS _local_{name}",
            f"{aggregate}({value}) {over(slice_keys, order, ALL_ROWS)} AS _slice_{name}",
        ]
        cross_slice_exprs += [
            f"{aggregate}(_slice_{name}) {over(head_keys, order, ROWS_BEFORE_CURRENT)} AS _before_{name}",
            f"{aggregate}(_slice_{name}) {over(head_keys, order, ALL_ROWS)} AS _group_{name}",
        ]
        preceding, overall = (
            f"max(IF(_head, _{part}_{name}, NULL)) {over(slice_keys)}"
            for part in ("before", "group")
        )
        result_exprs += [
            f"{_COMBINE_TEMPLATES[aggregate].format(before=preceding, local=f'_local_{name}')} AS {name}",
            f"{overall} AS {name}_overall",
        ]
    return (
        rows.selectExpr("*", *local_exprs)
        .selectExpr("*", *cross_slice_exprs)
        .selectExpr(*rows.columns, *result_exprs)
        .drop("slice")
    )


def with_previous(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str | None = None,
    **values: str,
) -> DataFrame:
    """For each ``name="value"``, add the value from the group's previous row as ``name`` (null for the first row).

    A second window over the slices' boundary rows gives each slice's first row the last value of the previous slice.
    """
    slice_window = over([*keys, "slice"], order)
    boundary_window = over(
        [*keys, "IF(_first OR _last, NULL, slice)", "_first OR _last"], order
    )
    return (
        with_slice_id(rows, keys, order, slice_by)
        .selectExpr(
            "*",
            f"lag(false, 1, true) {slice_window} AS _first",
            f"lead(false, 1, true) {slice_window} AS _last",
            *(
                f"lag({value}) {slice_window} AS _local_{name}"
                for name, value in values.items()
            ),
        )
        .selectExpr(
            *rows.columns,
            *(
                f"IF(_first, lag({value}) {boundary_window}, _local_{name}) AS {name}"
                for name, value in values.items()
            ),
        )
    )
