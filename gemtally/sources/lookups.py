"""Look up rows by key in a stored table without a full table scan.

The requested locators become ordinary ``IN`` filters. Files that cannot contain them are pruned, and Parquet skips row
groups and pages using its statistics, Bloom filters and page indexes. Key sets large enough to touch most pages anyway
fall back to a scan and semi join, which then reads at most a fixed number of bytes per key.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from gemtally.functions.sql import create_empty_df, union_all
from gemtally.operators.joins import fits_broadcast, semi_join_hashes
from gemtally.sources import files, locators
from gemtally.sources.file_spans import LocatorRange
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import StoredTable, Warehouse

# Maximum number of lookup keys (two or three numbers each) collected to the driver. Larger sets use a scan and join.
MAX_LOOKUPS = 2**18
# The driver keeps many copies of a plan's literals, so long lists are split by range into sequential scans.
LOCATORS_PER_SCAN = 2**12
# Approximate cost of one key lookup, in bytes scanned: a Bloom filter plus one page of every column.
BYTES_PER_LOOKUP = 2**16

# Spark pushes down IN lists up to this length value by value. Longer lists are checked against statistics by min/max only.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_IN_LISTS_PER_FILTER = 16


def look_up(warehouse: Warehouse, table: StoredTable, like: DataFrame) -> DataFrame:
    """Return stored rows whose locator matches a row of ``like``, which must have the locator's source columns."""
    return lookup_by_locator(
        warehouse, table, like.selectExpr(f"{table.located_by} AS locator")
    )


def lookup_by_locator(
    warehouse: Warehouse, table: StoredTable, keys_df: DataFrame
) -> DataFrame:
    """Return a superset of the stored rows that match ``keys_df`` on ``locator`` and any ``then_by`` columns.

    No row is returned twice. ``keys_df`` should be materialized or cheap, since it is read more than once if large.
    """
    partition_expr = (
        f"string({warehouse.part_of(table) if table.partitioned else 'NULL'}) AS part"
    )
    lookup_df = keys_df.selectExpr("*", partition_expr)
    single_scan_limit = min(LOCATORS_PER_SCAN, MAX_LOOKUPS)
    arrow_keys = lookup_df.limit(single_scan_limit + 1).toArrow()
    if len(arrow_keys) <= single_scan_limit:
        return (
            _scan_with_in_filters(warehouse, table, arrow_keys.to_pydict())
            if len(arrow_keys)
            else create_empty_df(warehouse.spark, table.schema)
        )

    lookup_df = checkpointed(lookup_df.distinct())
    partition_counts = dict(lookup_df.groupBy("part").count().collect())
    if sum(partition_counts.values()) > min(
        MAX_LOOKUPS,
        _estimate_scan_bytes(warehouse, table, partition_counts) // BYTES_PER_LOOKUP,
    ):
        stored_df = _read(warehouse, table, partition_counts).selectExpr(
            "*", f"{table.located_by} AS locator"
        )
        hashes_df = lookup_df.selectExpr(
            f"xxhash64({', '.join(keys_df.columns)}) AS key_hash"
        )
        return semi_join_hashes(
            stored_df, keys_df.columns, hashes_df, broadcast=fits_broadcast(hashes_df)
        ).drop("locator")

    arrow_keys, result_dfs = lookup_df.toArrow().sort_by("locator"), []
    locator_counts = [
        len(list(group)) for _, group in groupby(arrow_keys["locator"].to_pylist())
    ]
    for counts in _pieces(locator_counts, LOCATORS_PER_SCAN):
        chunk, arrow_keys = (
            arrow_keys[: sum(counts)].to_pydict(),
            arrow_keys[sum(counts) :],
        )
        result_dfs.append(checkpointed(_scan_with_in_filters(warehouse, table, chunk)))
    return union_all(result_dfs)


def on_dates(warehouse: Warehouse, table: StoredTable, dates: DataFrame) -> DataFrame:
    """Return the rows of a date-located table whose ``locators.by_date`` matches a ``locator`` in ``dates``."""
    date_rows = (
        dates.selectExpr("locator", f"string({warehouse.part_of(table)})")
        .distinct()
        .orderBy("locator")
        .collect()
    )
    step, spans = 2**locators.HASH_BITS, []
    for _, run in groupby(
        enumerate(date_rows),
        lambda indexed_row: indexed_row[1].locator - indexed_row[0] * step,
    ):
        starts = [row.locator for _, row in run]
        spans.append((starts[0], starts[-1] + step - 1))
    condition = " OR ".join(
        f"(locator >= {low}L AND locator <= {high}L)" for low, high in spans
    )
    return _read(
        warehouse, table, [part for _, part in date_rows], condition or "false", spans
    )


def _scan_with_in_filters(
    warehouse: Warehouse, table: StoredTable, keys: Mapping[str, list]
) -> DataFrame:
    """Scan once with an ``IN`` filter per column, omitting any with too many values (possible for a hot locator)."""
    pushdown_threshold = int(warehouse.spark.conf.get(_IN_FILTER_THRESHOLD_SETTING))
    in_lists = {
        column: sorted(set(values))
        for column, values in keys.items()
        if column != "part"
    }
    predicates = [
        _build_in_predicate(column, values, pushdown_threshold)
        for column, values in in_lists.items()
        if len(values) <= LOCATORS_PER_SCAN
    ]
    point_ranges = [(locator, locator) for locator in in_lists["locator"]]
    return _read(warehouse, table, keys["part"], " AND ".join(predicates), point_ranges)


def _estimate_scan_bytes(
    warehouse: Warehouse, table: StoredTable, parts: Collection[str]
) -> int:
    """Estimate the bytes read by a scan of the given partitions."""
    version = warehouse.progress.versions[table.name]
    folders = version.parts.values()
    if table.partitioned:
        folders = [
            f"{name}/{table.part_name}={part}"
            for part, name in version.parts.items()
            if part in parts
        ]
    return sum(
        files.size(warehouse.spark, f"{warehouse.path(table)}/{name}")
        for name in (*folders, *version.patches)
    )


def _read(
    warehouse: Warehouse,
    table: StoredTable,
    parts: Collection[str],
    where: str | None = None,
    spans: Sequence[LocatorRange] | None = None,
) -> DataFrame:
    return warehouse.read(
        table, set(parts) if table.partitioned else None, where=where, spans=spans
    )


def _build_in_predicate(
    column: str, values: Sequence[int], pushdown_threshold: int
) -> str:
    chunks = _pieces(
        values, max(pushdown_threshold, math.ceil(len(values) / _IN_LISTS_PER_FILTER))
    )
    return (
        "("
        + " OR ".join(
            f"{column} IN ({', '.join(f'{value}L' for value in chunk)})"
            for chunk in chunks
        )
        + ")"
    )


def _pieces(values: Sequence[int], size: int) -> list[Sequence[int]]:
    return [values[start : start + size] for start in range(0, len(values), size)]
