"""Stage changes to stored tables and publish them atomically."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from gemtally.sources import files
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import (
    MAX_TOMBSTONE_BYTES,
    Coverage,
    StoredTable,
    TableVersion,
    Warehouse,
)

# Compact a table once it has this many patches: every four hours at one patch every five minutes.
MAX_PATCHES = 48
# Compaction skips a layer that is more than this many times the size of all newer layers combined.
_SETTLED_RATIO = 4
# Minimum average period size that justifies a separate Spark job per period.
LARGE_PERIOD_BYTES = 4 * 2**20

# Callback invoked with the revision and the table after each table is staged.
Inspector = Callable[["Revision", StoredTable], None]


class Revision:
    """A set of staged table changes. Both the old and the new rows of every table are readable until it is published."""

    def __init__(self, warehouse: Warehouse, inspect: Inspector | None = None) -> None:
        self.warehouse = warehouse
        self._inspect = inspect
        self._staged: dict[str, TableVersion] = {}
        # The changed periods of each table, or None if any part of it may have changed.
        self.changes: dict[StoredTable, Sequence[str] | None] = {}
        # The full rows that a patch deletes from and inserts into a table, when both are available.
        self._exchanged: dict[StoredTable, tuple[DataFrame, DataFrame]] = {}

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        """Stage a full overwrite of a table with the given rows."""
        self._stage(table, self.warehouse.write(table, rows), None)

    def replace_periods(
        self,
        table: StoredTable,
        periods: Sequence[str],
        get_period_rows: Callable[[str], DataFrame],
    ) -> None:
        """Stage a full overwrite of a date-partitioned table, given a function that returns each period's rows."""
        self._stage(
            table, self.warehouse.write_parts(table, periods, get_period_rows), None
        )

    def large_periods(self, table: StoredTable) -> list[str]:
        """Return all periods of a just-overwritten table if they are stored separately and large on average, else none."""
        version = self._staged.get(table.name, TableVersion())
        if version.patches or len(version.parts) < 2:
            return []
        total_bytes = sum(
            files.size(self.warehouse.spark, f"{self.warehouse.path(table)}/{name}")
            for name in version.folders
        )
        return (
            sorted(version.parts)
            if total_bytes >= LARGE_PERIOD_BYTES * len(version.parts)
            else []
        )

    def sorting_tasks(self, table: StoredTable) -> int:
        """Estimate how many tasks wrote a just-overwritten, locator-sorted table. Each extra partition adds one file."""
        return (
            len(self.revised(table).inputFiles())
            - len(self._staged[table.name].parts)
            + 1
        )

    def patch(
        self,
        table: StoredTable,
        added: DataFrame,
        withdrawn: DataFrame,
        periods: Sequence[str] | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Stage a row-level change without rewriting the rest of the table; see ``Warehouse.write_patch``.

        Pass the deleted rows with all their columns as ``replaced`` so that ``versions`` can skip reading the table.
        """
        published_version = self.warehouse.progress.versions[table.name]
        version = self.warehouse.write_patch(
            table, published_version, added, withdrawn, periods or ()
        )
        if len(version.patches) >= MAX_PATCHES or (
            table.dated_by and version.withdrawn_bytes > MAX_TOMBSTONE_BYTES
        ):
            latest_patch = version.patches[-1]
            version = self._folded(table, version)
            self.warehouse.discard(latest_patch)
        if replaced is not None:
            self._exchanged[table] = replaced, added
        self._stage(table, version, periods)

    def upsert(self, table: StoredTable, rows: DataFrame) -> None:
        """Stage an upsert into a date-partitioned table. The table's keys must include the date."""
        if not self.warehouse.has(table):
            self.replace(table, rows)
            return
        rows = checkpointed(rows)
        if periods := collect_distinct_periods(
            rows, self.warehouse.period_of(table.dated_by)
        ):
            self.patch(table, rows, rows.select(*table.keys), periods)

    def revised(
        self, table: StoredTable, periods: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table, or some of its periods, with the staged changes applied."""
        return self.warehouse.read(table, periods, self._staged.get(table.name))

    def versions(self, table: StoredTable) -> tuple[DataFrame, DataFrame]:
        """Return a staged table's old and new rows that may differ: those of its patch, or else of its changed periods."""
        if table in self._exchanged:
            return self._exchanged[table]
        return self.warehouse.read(table, self.changes[table]), self.revised(
            table, self.changes[table]
        )

    def publish(
        self, coverage: Mapping[str, Coverage] | None = None, **progress_updates: Any
    ) -> None:
        """Atomically publish all staged tables, along with their ``coverage`` and any other ``progress_updates``."""
        with self.warehouse.lock:
            progress = self.warehouse.progress
            progress_updates["versions"] = progress.versions | self._staged
            progress_updates["coverage"] = {**progress.coverage, **(coverage or {})}
            self.warehouse.publish(replace(progress, **progress_updates))

    def _stage(
        self, table: StoredTable, version: TableVersion, periods: Sequence[str] | None
    ) -> None:
        self._staged[table.name], self.changes[table] = version, periods
        if self._inspect:
            self._inspect(self, table)

    def _folded(self, table: StoredTable, version: TableVersion) -> TableVersion:
        """Compact a version's patches without changing its rows. A date-partitioned table rewrites its patched periods.

        Key-based patches affect every file. They are merged with each other, and into the base table only once they
        reach a significant fraction of its size, so each row is rewritten only a logarithmic number of times.
        """
        warehouse = self.warehouse
        if table.dated_by:
            rewritten = warehouse.write(
                table, warehouse.read(table, version.patched_periods, version)
            )
            unchanged_parts = {
                part: name
                for part, name in version.parts.items()
                if part not in version.patched_periods
            }
            return TableVersion(unchanged_parts | rewritten.parts)

        path = warehouse.path(table)
        layers = [set(version.parts.values()), *([name] for name in version.patches)]
        sizes = [
            sum(files.size(warehouse.spark, f"{path}/{name}") for name in layer)
            for layer in layers
        ]
        num_skipped = 0
        while num_skipped < len(sizes) - 2 and sizes[
            num_skipped
        ] > _SETTLED_RATIO * sum(sizes[num_skipped + 1 :]):
            num_skipped += 1
        if not num_skipped:
            rows = warehouse.read(table, version=version)
            return warehouse.write(
                table, rows if table.located_by else rows.hint("rebalance")
            )
        older_patches = version.patches[: num_skipped - 1]
        newer_patches = version.patches[num_skipped - 1 :]
        added = warehouse.read(
            table, version=replace(version, parts={}, patches=newer_patches)
        )
        tombstones = warehouse.scan(
            table, [f"{name}/withdrawn=true" for name in newer_patches]
        ).drop("locator", "patch")
        compacted = warehouse.write_patch(
            table,
            TableVersion(version.parts, older_patches),
            added,
            tombstones.distinct(),
            (),
        )
        return replace(compacted, withdrawn_bytes=version.withdrawn_bytes)


def collect_distinct_periods(rows: DataFrame, *periods: str) -> list[str]:
    """Collect the distinct non-null values of the period expressions. The calendar bounds the size of the result."""
    periods_df = (
        rows.selectExpr(f"explode(array({', '.join(periods)})) AS period")
        .filter("period IS NOT NULL")
        .distinct()
    )
    return sorted(row.period.isoformat() for row in periods_df.collect())
