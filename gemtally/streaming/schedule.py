"""Trigger schedules and lifecycle helpers for streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gemtally.session import is_local

_POLL_SECONDS = 0.1

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents a starting query from mistaking another query's temporary overrides for the session's own settings.
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class Schedule:
    """Trigger settings. A job processes the available data and stops, or runs at every interval if ``continuous``."""

    interval_seconds: float
    continuous: bool = False
    # Micro-batch limits, in files (or ingested batches) and in Kafka messages. Excess input goes to the next batch.
    files_per_batch: int | None = None
    messages_per_batch: int | None = None

    def every(self, seconds: float) -> Schedule:
        """Return a copy of this schedule with a different trigger interval."""
        return replace(self, interval_seconds=seconds)

    @property
    def file_options(self) -> dict[str, str]:
        """File source options. The default ``maxFileAge`` would skip files moved in a week after being written."""
        limit_options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return {"maxFileAge": "36500d", **limit_options}

    @property
    def kafka_options(self) -> dict[str, str]:
        """Kafka source options."""
        return (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )


INGEST_SCHEDULE = Schedule(interval_seconds=10)
SILVER_SCHEDULE = Schedule(interval_seconds=5 * 60)
GOLD_SCHEDULE = Schedule(interval_seconds=10 * 60)

BatchWriter = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    schedule: Schedule,
    root: str,
    job_name: str,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` per micro-batch, checkpointed in ``ROOT/checkpoints/JOB``.

    A micro-batch may be reprocessed after a crash, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    if schedule.continuous:
        writer = writer.trigger(
            processingTime=f"{round(schedule.interval_seconds * 1000)} milliseconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=f"{root}/checkpoints/{job_name}")


def start_stateful(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    schedule: Schedule,
    root: str,
    job_name: str,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Like ``start``, but for unbounded state: uses the RocksDB state store unless the session configures another.

    The state partition count is fixed on the first run, and each partition adds a commit to every micro-batch.
    ``num_partitions`` defaults to the session's shuffle partition count, capped at the number of cores in local mode.
    """
    spark = stream_df.sparkSession
    with _SETTINGS_LOCK:
        if num_partitions is None:
            num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
            if is_local(spark):
                num_partitions = min(
                    num_partitions, spark.sparkContext.defaultParallelism
                )
        state_store_defaults = {
            name: value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with _override_settings(
            spark, state_store_defaults | {_SHUFFLE_PARTITIONS: str(num_partitions)}
        ):
            return start(stream_df, write_batch, schedule, root, job_name)


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies the settings on start, so it keeps the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def running(starting: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries started by iterating ``starting``. Stop them all on exit, or if one fails to start."""
    queries: list[StreamingQuery] = []
    try:
        queries.extend(starting)
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_first_batch(query: StreamingQuery) -> None:
    """Block until the query has processed its first micro-batch, found no data or terminated."""
    while query.isActive and query.lastProgress is None:
        time.sleep(_POLL_SECONDS)


def await_queries(
    queries: Sequence[StreamingQuery], schedule: Schedule, timeout_seconds: float
) -> bool:
    """Wait up to ``timeout_seconds`` for a multi-query job and return whether it finished. Raise if a query failed.

    A continuous job finishes when any of its queries terminates; other jobs finish when all of them have.
    """
    is_finished = any if schedule.continuous else all
    deadline = time.monotonic() + timeout_seconds
    while True:
        terminated = [
            not query.isActive and query.awaitTermination(_POLL_SECONDS)
            for query in queries
        ]
        if is_finished(terminated) or time.monotonic() >= deadline:
            return is_finished(terminated)
        time.sleep(_POLL_SECONDS)
