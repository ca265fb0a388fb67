"""The landing zone of a warehouse, ``ROOT/bronze``: four append-only raw tables plus dead letters.

Each batch is written to a new Parquet folder, ``RUN/batch=N/table_name=NAME``, where ``RUN`` is unique to the writing
job. A batch becomes visible once a commit references it. The same commit records the offsets handled in each topic
partition and the dead-letter folders, so data and progress stay consistent. Commits use optimistic concurrency control:
a job that loses a race commits again on top of the newer state, or restarts its batch if the other job has processed
the same messages.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from gemtally.concurrency import run_concurrently
from gemtally.functions.sql import aliased_exprs, create_empty_df
from gemtally.model import EVENT_KINDS, LINEAGE_FIELDS, RAW_PREFIX, TOPIC_PREFIX
from gemtally.operators.deliveries import parse_json_columns
from gemtally.operators.offsets import (
    PARTITION_COLUMNS,
    RANGES_SCHEMA,
    compute_offset_ranges,
    filter_outside_ranges,
)
from gemtally.sources import files
from gemtally.sources.files import CommitConflictError
from gemtally.sources.schemas import RAW_SCHEMA, SCHEMAS
from gemtally.sources.topics import KEY_TEXT, TopicPartition

log = logging.getLogger(__name__)

DEAD_LETTERS = "dead_letters"
# The table of offset ranges that have been landed or dead-lettered.
HANDLED = "handled"
RAW_TABLES = tuple(kind.raw_table for kind in EVENT_KINDS)

_DEAD_LETTER_SCHEMA = f"dead_letter STRUCT<{SCHEMAS['topic_records']}, reason STRING, error_detail STRING>"
# The file schema of each table. The ``outcome`` of a raw row is 'ingested' or 'replayed'.
STORED_SCHEMAS = {
    **dict.fromkeys(RAW_TABLES, f"{RAW_SCHEMA}, outcome STRING"),
    DEAD_LETTERS: _DEAD_LETTER_SCHEMA,
    HANDLED: RANGES_SCHEMA,
}

MAX_ATTEMPTS = 10

_DEAD_LETTER_EXPR = "struct(record_key, record_value, topic, kafka_partition, kafka_offset, record_time, reason, error_detail)"
_METADATA_EXPR = (
    "to_json(struct(unix_millis(record_time) AS CreateTime, kafka_offset AS offset, kafka_partition AS partition, "
    "topic))"
)

Result = TypeVar("Result")


class PartitionProgress(NamedTuple):
    """The highest offsets and message counts of one topic partition. Handled means either landed or dead-lettered."""

    topic: str
    kafka_partition: int
    handled_offset: int
    landed_offset: int | None
    landed_messages: int
    dead_letters: int

    @property
    def key(self) -> TopicPartition:
        """The (topic, partition) pair."""
        return self.topic, self.kafka_partition

    def plus(self, other: PartitionProgress) -> PartitionProgress:
        """Return this progress merged with that of another batch."""
        landed_offsets = [
            offset
            for offset in (self.landed_offset, other.landed_offset)
            if offset is not None
        ]
        return self._replace(
            handled_offset=max(self.handled_offset, other.handled_offset),
            landed_offset=max(landed_offsets, default=None),
            landed_messages=self.landed_messages + other.landed_messages,
            dead_letters=self.dead_letters + other.dead_letters,
        )


@dataclass(frozen=True)
class ZoneState:
    """A snapshot of the landing zone's metadata, as stored in each commit."""

    # All batches in commit order, as [run ID, first batch, end batch (exclusive)] ranges.
    stretches: list[list] = field(default_factory=list)
    partitions: list[list] = field(default_factory=list)
    # Non-empty dead-letter folders. Every message in them is still unresolved.
    letter_folders: list[str] = field(default_factory=list)
    # For each compacted table, the compacted ``folders`` and the number of leading ``batches`` that they cover.
    compacted: dict[str, dict] = field(default_factory=dict)

    @property
    def batch_count(self) -> int:
        """The number of committed batches."""
        return sum(stop - start for _, start, stop in self.stretches)

    @property
    def progress(self) -> dict[TopicPartition, PartitionProgress]:
        """The progress of each topic partition with at least one handled message."""
        return {
            partition.key: partition
            for partition in map(PartitionProgress._make, self.partitions)
        }

    def handled_counts(
        self, keys: Collection[TopicPartition]
    ) -> dict[TopicPartition, int]:
        """Return the handled message count of each given partition. Replays and compaction do not change these counts."""
        return {
            key: partition.landed_messages + partition.dead_letters
            for key, partition in self.progress.items()
            if key in keys
        }

    def with_batches(
        self, run: str, batches: range, progress_deltas: Iterable[PartitionProgress]
    ) -> ZoneState:
        """Return a new state with a run's batches appended and partition progress updated."""
        batch_ranges = list(self.stretches)
        progress = self.progress
        start = batches.start
        if batch_ranges and batch_ranges[-1][0] == run:
            _, start, _ = batch_ranges.pop()
        for delta in progress_deltas:
            progress[delta.key] = (
                progress[delta.key].plus(delta) if delta.key in progress else delta
            )
        return replace(
            self,
            stretches=[*batch_ranges, [run, start, batches.stop]],
            partitions=list(progress.values()),
        )

    def with_letters(
        self, added_folders: Iterable[str], removed_folders: Collection[str]
    ) -> ZoneState:
        """Return a new state with the given dead-letter folders added and removed."""
        if not set(removed_folders) <= set(self.letter_folders):
            raise CommitConflictError(
                "Another job has replayed or compacted these dead letters."
            )
        return replace(
            self,
            letter_folders=sorted(
                {*self.letter_folders, *added_folders} - set(removed_folders)
            ),
        )


def route_messages(decoded_df: DataFrame, outcome: str = "ingested") -> DataFrame:
    """Route each decoded message to its topic's raw table or to the dead-letter table."""
    raw_table = f"concat('{RAW_PREFIX}', substring(topic, {len(TOPIC_PREFIX) + 1}))"
    return decoded_df.selectExpr(
        f"IF(reason IS NULL, {raw_table}, '{DEAD_LETTERS}') AS table_name",
        "record_content",
        f"{_METADATA_EXPR} AS record_metadata",
        f"{KEY_TEXT} AS record_key",
        f"'{outcome}' AS outcome",
        f"IF(reason IS NULL, NULL, {_DEAD_LETTER_EXPR}) AS dead_letter",
    )


class LandingZone:
    """A snapshot of the landing tables as of this instance's creation, last commit or last ``catch_up``.

    Any number of jobs may append, replay, compact and read concurrently, each using its own instance.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.folder = f"{root}/bronze"
        self._log = files.CommitLog(spark, f"{self.folder}/commits")
        self._run, self._next_batch = uuid.uuid4().hex, 0

    @property
    def state(self) -> ZoneState:
        """The state at the latest commit seen by this instance."""
        return ZoneState(**self._log.content)

    @property
    def exists(self) -> bool:
        """Whether the tables have been created."""
        return self._log.number > 0

    def create(self) -> LandingZone:
        """Create the tables if they do not exist."""
        if not self.exists:
            self._log.commit(asdict(ZoneState()))
        return self

    def catch_up(self) -> LandingZone:
        """Refresh the snapshot to include commits from other jobs."""
        self._log.catch_up()
        return self

    def commit(self, change: Callable[[ZoneState], ZoneState]) -> None:
        """Apply ``change`` to the latest state and commit the result, reapplying it whenever another job commits first."""
        while not self._log.commit(asdict(change(self.state))):
            log.info(
                "Another job has committed to %s; committing after it", self.folder
            )

    def retrying(self, operation: Callable[[], Result]) -> Result:
        """Run ``operation`` against the latest state, retrying it from the start on a commit conflict."""
        for _ in range(MAX_ATTEMPTS - 1):
            self.catch_up()
            try:
                return operation()
            except CommitConflictError as error:
                log.warning("%s Starting over.", error)
        return operation()

    def unhandled(self, records_df: DataFrame) -> DataFrame:
        """Return the topic records that have not yet been landed or dead-lettered.

        Usually all records are past the committed offsets, so no stored data is read. Otherwise their offsets are
        checked against the handled ranges, starting from the first commit that reached any of those offsets.
        """
        if not self.state.partitions:
            return records_df
        min_offsets = {
            (topic, partition): offset
            for topic, partition, offset in records_df.groupBy(*PARTITION_COLUMNS)
            .min("kafka_offset")
            .collect()
        }
        if not _has_handled_any_offset(self.state, min_offsets):
            return records_df

        def load_state(version: int) -> ZoneState:
            return ZoneState(**self._log.version(version))

        first_version = bisect_left(
            range(self._log.number),
            True,
            lo=1,
            key=lambda version: _has_handled_any_offset(
                load_state(version), min_offsets
            ),
        )
        ranges_df = self.scan(
            self._folders_from(HANDLED, load_state(first_version - 1).batch_count),
            RANGES_SCHEMA,
        )
        return filter_outside_ranges(
            records_df, ranges_df.filter(f"last_offset >= {min(min_offsets.values())}")
        )

    def append(self, rows: DataFrame, replayed: Collection[str] = ()) -> None:
        """Append ``route_messages`` output as one batch. For a replay, it must cover all dead letters in the ``replayed`` folders."""
        self.append_batches(rows.selectExpr("*", "0 AS batch"), 1, replayed)

    def append_batches(
        self, rows: DataFrame, num_batches: int, replayed: Collection[str] = ()
    ) -> None:
        """Append ``num_batches`` batches in one pass, unless ``rows`` is empty. The ``batch`` column numbers them from 0.

        Raises ``CommitConflictError`` and commits nothing if another job has concurrently ingested from any of the same
        topic partitions, or has replayed or compacted the same dead letters.
        """
        base_state = self.create().state
        run = self._run
        batches = range(self._next_batch, self._next_batch + num_batches)
        # Rotate the run ID so that, if this write is never committed, a later write cannot pick up its orphaned files.
        self._run, self._next_batch = uuid.uuid4().hex, 0
        batched_df = rows.withColumn("batch", rows["batch"] + batches.start)
        batched_df.write.parquet(
            f"{self.folder}/{run}", "append", partitionBy=["batch", "table_name"]
        )
        progress_deltas, dead_letter_folders = self._take_stock(run, batches)
        if not progress_deltas:
            return
        if replayed:
            progress_deltas = [
                delta._replace(dead_letters=-delta.landed_messages)
                for delta in progress_deltas
            ]
        ingested_partitions = (
            set() if replayed else {delta.key for delta in progress_deltas}
        )

        def update_state(state: ZoneState) -> ZoneState:
            if state.handled_counts(ingested_partitions) != base_state.handled_counts(
                ingested_partitions
            ):
                raise CommitConflictError(
                    "Another job has ingested from the same topic partitions."
                )
            return state.with_batches(run, batches, progress_deltas).with_letters(
                dead_letter_folders, replayed
            )

        self.commit(update_state)
        self._run, self._next_batch = run, batches.stop
        log.info("%s now has %d batches", self.folder, self.state.batch_count)

    def batch_folders(
        self, table_name: str, start: int = 0, stop: int | None = None
    ) -> list[str]:
        """Return the folders of a raw table or the handled table for a range of batches, relative to ``self.folder``."""
        folders, preceding_count = [], 0
        for run, first_batch, end_batch in self.state.stretches:
            batch_slice = slice(
                max(start - preceding_count, 0),
                None if stop is None else max(stop - preceding_count, 0),
            )
            folders += [
                _batch_folder(run, batch, table_name)
                for batch in range(first_batch, end_batch)[batch_slice]
            ]
            preceding_count += end_batch - first_batch
        return folders

    def current_folders(self, table_name: str) -> tuple[list[str], list[str]]:
        """Return a table's compacted folders and later batch folders, which together contain each row exactly once."""
        compacted = self.state.compacted.get(table_name, {"batches": 0, "folders": []})
        return compacted["folders"], self.batch_folders(
            table_name, compacted["batches"]
        )

    def read_raw(self, table_name: str, schema: str = RAW_SCHEMA) -> DataFrame:
        """Read a raw table from the landing zone."""
        return self.scan(self._folders_from(table_name, 0), schema)

    def read_batches(self, table_name: str, start: int, stop: int) -> DataFrame:
        """Read the rows that a range of batches appended to a raw table, using compacted files where possible."""
        compacted = self.state.compacted.get(table_name)
        if start == 0 and compacted and compacted["batches"] <= stop:
            return self.scan(
                [
                    *compacted["folders"],
                    *self.batch_folders(table_name, compacted["batches"], stop),
                ]
            )
        return self.scan(self.batch_folders(table_name, start, stop))

    def dead_letters(self) -> DataFrame:
        """Read the dead letters as their original topic records, with ``reason`` and ``error_detail``."""
        return self.scan(self.state.letter_folders, _DEAD_LETTER_SCHEMA).select(
            "dead_letter.*"
        )

    def scan(self, folders: Iterable[str], schema: str = RAW_SCHEMA) -> DataFrame:
        """Read the given folders, which are relative to ``self.folder``."""
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _folders_from(self, table_name: str, start: int) -> list[str]:
        """Return a table's folders from batch ``start`` onward. Compacted folders may also contain earlier batches."""
        compacted_folders, uncompacted_folders = self.current_folders(table_name)
        skip_count = start - (self.state.batch_count - len(uncompacted_folders))
        return (
            uncompacted_folders[skip_count:]
            if skip_count >= 0
            else [*compacted_folders, *uncompacted_folders]
        )

    def _take_stock(
        self, run: str, batches: range
    ) -> tuple[list[PartitionProgress], list[str]]:
        """Store the offset ranges of newly written batches, and return their partition progress and dead-letter folders."""
        for batch in batches:
            for table_name in (*RAW_TABLES, HANDLED):
                files.make_folder(
                    self.spark, f"{self.folder}/{_batch_folder(run, batch, table_name)}"
                )
        base_path = f"{self.folder}/{run}"
        reader = self.spark.read.schema(
            f"record_metadata STRING, {_DEAD_LETTER_SCHEMA}, batch INT, table_name STRING"
        )
        offsets_df = _extract_offsets(
            reader.option("basePath", base_path).parquet(
                *(f"{base_path}/batch={n}" for n in batches)
            )
        )
        ranges_df = compute_offset_ranges(offsets_df, "batch").selectExpr(
            "*", f"'{HANDLED}' AS table_name"
        )
        progress_df = offsets_df.groupBy(*PARTITION_COLUMNS).agg(
            *aliased_exprs(
                handled_offset="max(kafka_offset)",
                landed_offset="max(IF(is_dead, NULL, kafka_offset))",
                landed_messages="count_if(NOT is_dead)",
                dead_letters="count_if(is_dead)",
                with_letters="collect_set(IF(is_dead, batch, NULL))",
            )
        )
        actions = [
            progress_df.collect,
            lambda: ranges_df.write.parquet(
                base_path, "append", partitionBy=["batch", "table_name"]
            ),
        ]
        progress_rows, _ = run_concurrently(
            self.spark, lambda action: action(), actions
        )
        dead_letter_folders = {
            _batch_folder(run, batch, DEAD_LETTERS)
            for row in progress_rows
            for batch in row.with_letters
        }
        return [PartitionProgress(*row[:-1]) for row in progress_rows], sorted(
            dead_letter_folders
        )


def _batch_folder(run: str, batch: int, table_name: str) -> str:
    return f"{run}/batch={batch}/table_name={table_name}"


def _extract_offsets(written_df: DataFrame) -> DataFrame:
    topic_expr = (
        f"concat('{TOPIC_PREFIX}', substring(table_name, {len(RAW_PREFIX) + 1}))"
    )
    projected_df = written_df.selectExpr(
        "batch", "table_name", "record_metadata", "dead_letter.topic AS dead_topic"
    )
    return parse_json_columns(
        projected_df,
        {"record_metadata": LINEAGE_FIELDS},
        ["batch", "table_name", "dead_topic"],
    ).selectExpr(
        "batch",
        f"coalesce(dead_topic, {topic_expr}) AS topic",
        "kafka_partition",
        "kafka_offset",
        f"table_name = '{DEAD_LETTERS}' AS is_dead",
    )


def _has_handled_any_offset(
    state: ZoneState, offsets: Mapping[TopicPartition, int]
) -> bool:
    return any(
        key in offsets and partition.handled_offset >= offsets[key]
        for key, partition in state.progress.items()
    )
