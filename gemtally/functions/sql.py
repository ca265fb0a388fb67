"""Small helpers for writing DataFrame code with SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
RANGE_BEFORE_CURRENT = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_pushdown_barrier(**expressions: str) -> str:
    """Wrap expensive expressions for ``selectExpr`` so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions into it. These columns are
    produced by a single-row generator, which blocks predicate pushdown on them.
    """
    return f"inline(array(struct({', '.join(f'{value} AS {name}' for name, value in expressions.items())})))"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` is one of ``choices``. Always false if ``choices`` is empty."""
    literals = ", ".join(quoted(choice) for choice in choices)
    return f"({value} IN ({literals}))" if literals else "false"


def is_out_of_range(value: str, low: int | str, high: int | str) -> str:
    """Check whether ``value`` is null or outside the inclusive bounds."""
    return f"(({value} >= {low} AND {value} <= {high}) IS NOT TRUE)"


def total(amount: str) -> str:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return f"coalesce(sum({amount}), 0)"


def over(
    partition: Sequence[str] = (), order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition)}" if partition else "",
        f"ORDER BY {', '.join(order)}" if order else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Spark knows its size and needs no Python worker to read it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
