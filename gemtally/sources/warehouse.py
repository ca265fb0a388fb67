"""Derived tables stored as Parquet under ``ROOT/LAYER/NAME``, with a single writer and any number of readers.

Files are immutable. Every write goes to a new folder, and a numbered commit lists the folders of each table, so changes
are published atomically and readers keep the snapshot they opened. If two jobs start from the same commit, only one can
publish; the other fails. Tables that grow with event volume store small changes as merge-on-read patches, which hold
the inserted rows and tombstones for the deleted keys.
"""

from __future__ import annotations

import logging
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from itertools import groupby
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtally.concurrency import run_concurrently
from gemtally.functions.compact import compacted, decode_columns
from gemtally.functions.sql import create_empty_df, is_in
from gemtally.functions.times import date_of, monday_of
from gemtally.operators.joins import null_safe_join_condition
from gemtally.sources import files, locators
from gemtally.sources.file_spans import LocatorRange, prune_files, write_file_ranges
from gemtally.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# Session config for the partition period of a new warehouse. Shorter periods mean smaller rewrites but more files.
PERIOD_SETTING = "spark.gemtally.partitionPeriod"
_PERIOD_STARTS = {"day": date_of, "week": monday_of}
# Session config for the number of shards in the hash-partitioned tables of a new warehouse.
SHARDS_SETTING = "spark.gemtally.keyShards"

# Session config for how long superseded versions stay readable.
RETENTION_SETTING = "spark.gemtally.keepReplacedSeconds"
_DEFAULT_RETENTION_SECONDS = 3600

# Readers broadcast a table's tombstones as long as their total file size is within this limit.
MAX_TOMBSTONE_BYTES = 16 * 2**20

_UNPARTITIONED = "whole"
_MAX_CONCURRENT_PARTS = 16
# Most stored bytes are hex-encoded ids, which Snappy does not compress.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


@dataclass(frozen=True, kw_only=True)
class StoredTable:
    """The schema and storage layout of a table."""

    name: str
    schema: str
    # The timestamp or date that determines a row's period, and whether to partition by period (or shard, if undated).
    dated_by: str | None = None
    partitioned: bool = False
    # Whether input rows are already clustered by period, so that writing them needs no shuffle.
    comes_grouped: bool = False
    # The key columns that a patch's tombstones match on.
    keys: tuple[str, ...] = ()
    # A ``locators`` expression, stored as the ``locator`` column. Files are sorted by it, then by ``then_by``.
    located_by: str | None = None
    then_by: tuple[str, ...] = ()
    # Number of equal-width locator ranges to write, one per task, for locators that are ``by_key`` of unique keys.
    # If unset, Spark computes the rows twice, the first time to sample range partition boundaries.
    stretches: int | None = None

    @property
    def layer(self) -> str:
        """The table's layer: 'silver', 'gold', 'changes', or 'state' for the working tables of incremental jobs."""
        return self.name.partition("_")[0]

    @property
    def part_name(self) -> str:
        """The name of the partition column."""
        return "period" if self.dated_by else "shard"


@dataclass(frozen=True)
class TableVersion:
    """The folders of one table version: the base folder of each partition (or the whole table) and ordered patches."""

    parts: dict[str, str] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    patched_periods: list[str] = field(default_factory=list)
    withdrawn_bytes: int = 0

    @property
    def folders(self) -> set[str]:
        """The names of all base and patch folders."""
        return {*self.parts.values(), *self.patches}


@dataclass(frozen=True)
class Coverage:
    """A table's last refresh time and, for each table that read raw rows for it, the latest such read."""

    refreshed_ms: int
    readings: dict[str, int]


@dataclass(frozen=True)
class WarehouseState:
    """Warehouse metadata persisted between runs."""

    period: str
    shards: int
    # Where events are stored: 'silver', or the name of a narrower table.
    events_in: str | None = None
    versions: dict[str, TableVersion] = field(default_factory=dict)
    coverage: dict[str, Coverage] = field(default_factory=dict)
    # Sequence numbers of the last refresh that changed stored events and the last applied to the ``in_step`` tables.
    refreshes: int = 0
    restated: int = 0
    in_step: list[str] = field(default_factory=list)
    # The result of the last refresh: each table's change folder, or the tables that were fully rebuilt.
    changed: dict[str, str] = field(default_factory=dict)
    rebuilt: list[str] = field(default_factory=list)

    @property
    def pending(self) -> range:
        """The refreshes not yet applied to the derived tables."""
        return range(self.restated + 1, self.refreshes + 1)

    @classmethod
    def from_note(cls, state_dict: dict) -> WarehouseState:
        """Deserialize a state from its ``asdict`` representation."""
        versions = {
            name: TableVersion(**entry)
            for name, entry in state_dict["versions"].items()
        }
        coverage = {
            name: Coverage(**entry) for name, entry in state_dict["coverage"].items()
        }
        return cls(**state_dict | {"versions": versions, "coverage": coverage})


class Warehouse:
    """The tables under one root folder. Without a root, it starts empty in the shared checkpoint folder.

    If tables will only be read in full, pass ``arranged=False`` to skip partitioning and sorting by locator, which
    costs a shuffle per table.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, arranged: bool = True
    ) -> None:
        self.spark = spark
        self._arranged = arranged
        self.root = resolve_output_folder(spark, root)
        self._log = files.CommitLog(spark, f"{self.root}/commits")
        self._commit, state_dict = self._log.number, self._log.content
        self._note_of = lru_cache(maxsize=32)(self._log.version)
        initial_state = WarehouseState(
            spark.conf.get(PERIOD_SETTING, "week"),
            int(spark.conf.get(SHARDS_SETTING, "4")),
        )
        self.progress = (
            WarehouseState.from_note(state_dict) if state_dict else initial_state
        )
        if self.progress.period not in _PERIOD_STARTS:
            raise ValueError(f"{PERIOD_SETTING} must be {' or '.join(_PERIOD_STARTS)}.")
        # Threads may write different tables concurrently, but must hold this from reading ``progress`` to publishing.
        self.lock = RLock()
        self._own_folders = files.OwnedFolders(spark)
        self._replaced_at: dict[str, float] = {}

    def period_of(self, time_expr: str) -> str:
        """Return a SQL expression for the partition of a timestamp or date: the first date of its period.

        Null dates and dates outside this century map to the partition 0001-01-01.
        """
        period_start = _PERIOD_STARTS[self.progress.period](time_expr)
        return f"IF({locators.is_in_current_century(time_expr)}, {period_start}, DATE '0001-01-01')"

    def part_of(self, table: StoredTable) -> str:
        """Return a SQL expression for a stored row's period or shard, derived from the locator if the table has one."""
        if not table.dated_by:
            return locators.shard_index("locator", self.progress.shards)
        return self.period_of(
            locators.extract_date("locator") if table.located_by else table.dated_by
        )

    def grouped_by_period(self, rows: DataFrame, time_expr: str) -> DataFrame:
        """Rebalance rows by period, so that a small period stays in one task and a large one is split across many."""
        return (
            rows.selectExpr("*", f"{self.period_of(time_expr)} AS period")
            .hint("rebalance", "period")
            .drop("period")
        )

    def has(self, *tables: StoredTable) -> bool:
        """Return whether all the given tables are published."""
        return all(table.name in self.progress.versions for table in tables)

    def read(
        self,
        table: StoredTable,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
        where: str | None = None,
        spans: Sequence[LocatorRange] | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to ``partitions``: shards, or periods named by their ISO start dates.

        ``where`` is a predicate on the sort columns of a table with a locator. If it can only match within certain
        locator ranges, pass those as ``spans`` to prune the files outside them.
        """
        version = version or self.progress.versions[table.name]

        def scan_filtered(
            folders: Collection[str], is_pruned: bool = False
        ) -> DataFrame:
            df = self.scan(table, folders).filter(where or "true")
            return (
                df
                if is_pruned or partitions is None
                else df.filter(is_in(f"string({self.part_of(table)})", partitions))
            )

        if table.partitioned and _UNPARTITIONED not in version.parts:
            selected_partitions = version.parts.keys() & (
                version.parts if partitions is None else partitions
            )
            folders = [
                f"{version.parts[part]}/{table.part_name}={part}"
                for part in sorted(selected_partitions)
            ]
            df = scan_filtered(
                (
                    folders
                    if spans is None
                    else prune_files(self.spark, self.path(table), folders, spans)
                ),
                True,
            )
        else:
            df = scan_filtered(version.parts.values())
        if version.patches:
            df = df.unionByName(
                scan_filtered([f"{name}/withdrawn=false" for name in version.patches])
            )
        if version.withdrawn_bytes:
            tombstones_df = scan_filtered(
                [f"{name}/withdrawn=true" for name in version.patches]
            )
            tombstones_df = tombstones_df.select(*table.keys, "patch").alias(
                "withdrawn"
            )
            if version.withdrawn_bytes <= MAX_TOMBSTONE_BYTES:
                tombstones_df = F.broadcast(tombstones_df)
            is_deleted = null_safe_join_condition(
                table.keys, "stored", "withdrawn"
            ) & F.expr("withdrawn.patch > coalesce(stored.patch, 0)")
            df = df.alias("stored").join(tombstones_df, is_deleted, "left_anti")
        return df.drop("locator", "patch")

    def scan(self, table: StoredTable, folders: Collection[str]) -> DataFrame:
        """Read the files in the given table folders as is, including ``locator`` and ``patch`` (null where absent)."""
        schema = f"{table.schema}, locator BIGINT, patch INT"
        paths = [f"{self.path(table)}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def write(self, table: StoredTable, rows: DataFrame) -> TableVersion:
        """Write rows to a new folder. They replace the table's contents once the returned version is published."""
        name, folder = self._new_folder(table)
        if not (table.partitioned and self._arranged):
            _write_table(table, rows, folder, self._arranged)
            return TableVersion({_UNPARTITIONED: name})
        clustered_df = (
            rows
            if table.comes_grouped or table.located_by
            else self.grouped_by_period(rows, table.dated_by)
        )
        _write_table(
            table, clustered_df, folder, **{table.part_name: self.part_of(table)}
        )
        children = [
            child.partition(f"{table.part_name}=")
            for child in files.list_child_names(self.spark, folder)
        ]
        partition_folders = {
            part: name for _, is_partition, part in children if is_partition
        }
        if not partition_folders:
            self.discard(name)
        elif table.located_by:
            write_file_ranges(self.spark, folder, len(partition_folders))
        return TableVersion(partition_folders)

    def write_parts(
        self,
        table: StoredTable,
        partitions: Sequence[str],
        get_partition_df: Callable[[str], DataFrame],
    ) -> TableVersion:
        """Write a table without a locator from one DataFrame per partition, which avoids sorting rows by partition."""
        name, folder = self._new_folder(table)

        def write_partitions(worker_index: int) -> None:
            for part in partitions[worker_index::_MAX_CONCURRENT_PARTS]:
                _write_table(
                    table, get_partition_df(part), f"{folder}/{table.part_name}={part}"
                )

        run_concurrently(
            self.spark,
            write_partitions,
            range(min(len(partitions), _MAX_CONCURRENT_PARTS)),
        )
        return TableVersion(dict.fromkeys(partitions, name))

    def write_patch(
        self,
        table: StoredTable,
        base_version: TableVersion,
        inserts_df: DataFrame,
        deletes_df: DataFrame,
        periods: Collection[str],
    ) -> TableVersion:
        """Write a patch that deletes the keys in ``deletes_df`` and adds ``inserts_df``, and return the new version.

        ``deletes_df`` must also have the date, locator source and sort columns of the deleted rows. In a dated table,
        all affected rows must fall within ``periods``.
        """
        if table.partitioned and _UNPARTITIONED in base_version.parts:
            raise ValueError(
                f"{table.name} was stored only to be read whole; rebuild it before changing it."
            )
        name, folder = self._new_folder(table)
        changes_df = inserts_df.selectExpr("*", "false AS withdrawn").unionByName(
            deletes_df.selectExpr("*", "true AS withdrawn"), allowMissingColumns=True
        )
        patch_df = changes_df.selectExpr(
            "*", f"{len(base_version.patches) + 1} AS patch"
        )
        output_df = (
            patch_df
            if table.comes_grouped or table.located_by
            else patch_df.hint("rebalance")
        )
        _write_table(table, output_df, folder, withdrawn="withdrawn")
        for partition_value in ("false", "true"):
            files.make_folder(self.spark, f"{folder}/withdrawn={partition_value}")
        return replace(
            base_version,
            patches=[*base_version.patches, name],
            patched_periods=sorted({*base_version.patched_periods, *periods}),
            withdrawn_bytes=base_version.withdrawn_bytes
            + files.size(self.spark, f"{folder}/withdrawn=true"),
        )

    def publish(self, state: WarehouseState) -> None:
        """Atomically commit ``state`` for new readers. If interrupted, the previous state remains in effect.

        Once another job has published to the same root, this instance is stale and raises ``CommitConflictError``.

        Folders written by this instance are deleted once they have been unreferenced for the retention period. Folders
        from earlier runs are never deleted; ``unused_folders`` lists them.
        """
        with self.lock:
            if self._log.number != self._commit or not self._log.commit(asdict(state)):
                raise files.CommitConflictError(
                    f"Another job has refreshed {self.root} meanwhile; run this one again."
                )
            self._commit, now = self._log.number, time.monotonic()
            self._replaced_at |= dict.fromkeys(
                _get_referenced_folders(self.progress.versions)
                - _get_referenced_folders(state.versions),
                now,
            )
            self.progress = state
            retention_seconds = float(
                self.spark.conf.get(RETENTION_SETTING, str(_DEFAULT_RETENTION_SECONDS))
            )
            for name in [
                name
                for name, replaced_at in self._replaced_at.items()
                if now - replaced_at >= retention_seconds
            ]:
                self._own_folders.remove(name)
                del self._replaced_at[name]

    def after_refreshes(self, refresh_numbers: range) -> Iterator[WarehouseState]:
        """Yield the state published by each of the given refreshes, using binary search to find their commits."""

        def get_refresh_number(commit: int) -> int:
            return self._note_of(commit)["refreshes"]

        commits = range(1, self._commit + 1)
        start, stop = (
            bisect_left(commits, number, key=get_refresh_number)
            for number in (refresh_numbers.start, refresh_numbers.stop)
        )
        for _, refresh_commits in groupby(commits[start:stop], get_refresh_number):
            yield WarehouseState.from_note(self._note_of(next(refresh_commits)))

    def discard(self, name: str) -> None:
        """Delete a folder that this instance wrote and will not publish."""
        self._own_folders.remove(name)

    def unused_folders(self, table: StoredTable) -> list[str]:
        """List table folders not referenced by the published version: superseded, orphaned or still being written."""
        path = self.path(table)
        names = (
            files.list_child_names(self.spark, path)
            if files.exists(self.spark, path)
            else []
        )
        return [
            f"{path}/{name}"
            for name in sorted(
                set(names) - _get_referenced_folders(self.progress.versions)
            )
        ]

    def path(self, table: StoredTable) -> str:
        """Return the base path of a table."""
        return f"{self.root}/{table.layer}/{table.name}"

    def _new_folder(self, table: StoredTable) -> tuple[str, str]:
        name = self._own_folders.make(self.path(table))
        log.info("Writing %s/%s", self.path(table), name)
        return name, f"{self.path(table)}/{name}"


def with_locator(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Add ``locator`` and apply ``compacted`` for a cheaper shuffle, unless already done. The result can be written."""
    return (
        rows
        if "locator" in rows.columns
        else compacted(rows.selectExpr("*", f"{table.located_by} AS locator"))
    )


def _write_table(
    table: StoredTable,
    rows: DataFrame,
    folder: str,
    arranged: bool = True,
    **partition_exprs: str,
) -> None:
    """Write rows as Parquet.

    A table with a locator is sorted globally, so its files cover disjoint ranges and a hot key spans several files.
    """
    options = dict(_COMPRESSION)
    if table.located_by:
        rows = with_locator(table, rows)
    rows = rows.withColumns(
        {name: F.expr(expression) for name, expression in partition_exprs.items()}
    )
    if table.located_by and arranged:
        sort_columns = [*partition_exprs, "locator", *table.then_by]
        if table.stretches:
            partition_id = F.expr(locators.shard_index("locator", table.stretches))
            rows = rows.repartitionById(
                table.stretches, partition_id
            ).sortWithinPartitions(*sort_columns)
        else:
            rows = rows.orderBy(*sort_columns)
        options |= (
            locators.SORTED_WRITE_OPTIONS
            if table.dated_by
            else locators.BLOOM_FILTER_WRITE_OPTIONS
        )
    writer = decode_columns(rows, table.schema).write.options(**options)
    writer.parquet(folder, "append", partitionBy=list(partition_exprs) or None)


def _get_referenced_folders(versions: Mapping[str, TableVersion]) -> set[str]:
    return {name for version in versions.values() for name in version.folders}
