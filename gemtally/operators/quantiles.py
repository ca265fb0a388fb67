"""Exact medians and percentiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all of a group's distinct values in one task's memory. Instead, the
caller builds a histogram of row counts per value, ``with_ranks`` ranks it in parallel, and the aggregate expressions
below select the quantiles in the same ``agg`` as the caller's other measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gemtally.operators.sequences import with_running_totals

# Log-scale bucketing: values in a slice are within about 1/256 of each other, regardless of magnitude.
_SLICES_PER_LOG_UNIT = 256


def with_ranks(
    histogram_df: DataFrame, *, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``last_rank``, the group's row count at or below each value, and the group total ``last_rank_overall``.

    ``histogram_df`` has one row per group and value, with its frequency in ``weight``. Null values are not counted.
    """
    return with_running_totals(
        histogram_df,
        keys=keys,
        order=[value],
        slice_by=f"signum({value}) * floor(log1p(abs({value})) * {_SLICES_PER_LOG_UNIT})",
        last_rank=f"IF({value} IS NULL, 0, {weight})",
    )


def exact_percentile(value: str, percent: int) -> str:
    """Return a SQL aggregate for the smallest value with at least ``percent`` percent of the group at or below it."""
    return f"min(IF(100 * last_rank >= {percent} * last_rank_overall, {value}, NULL))"


def twice_median(value: str) -> str:
    """Return a SQL aggregate for the sum of the two middle values, which unlike the median stays an exact integer."""
    return f"({exact_percentile(value, 50)} + min(IF(2 * last_rank > last_rank_overall, {value}, NULL)))"
