"""Stream new raw table rows from data folder files and landing zone batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gemtally.model import EventKind
from gemtally.sources import files
from gemtally.sources.inputs import Inputs, labelled
from gemtally.sources.landing import LandingZone
from gemtally.streaming.schedule import BatchWriter, Schedule, await_first_batch, start


def start_raw_streams(
    inputs: Inputs,
    kinds: Sequence[EventKind],
    process_batch: Callable[[DataFrame], None],
    schedule: Schedule,
    root: str,
    job: str,
) -> Iterator[StreamingQuery]:
    """Start queries that pass all existing and new raw rows of ``kinds`` to ``process_batch``, one batch at a time.

    Progress is stored in ``ROOT/checkpoints``. A crash may redeliver a batch, so ``process_batch`` must be idempotent.

    The data folder is processed first. It holds the history, and building a table from its first batch is much
    cheaper than merging the same rows in later.
    """
    batch_lock = Lock()

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with batch_lock:
            process_batch(batch_df)

    def write_landed_batch(batch_df: DataFrame, batch_id: int) -> None:
        if history_df is not None:
            await_first_batch(history_query)
        write_batch(batch_df, batch_id)

    history_df = inputs.history_stream(kinds, schedule.file_options)
    if history_df is not None:
        history_query = start(history_df, write_batch, schedule, root, job)
        yield history_query
    for zone_root in inputs.landing_roots:
        zone_id = uuid.uuid5(
            uuid.NAMESPACE_URL, files.qualify_path(inputs.spark, zone_root)
        ).hex
        yield start_zone_stream(
            inputs.spark,
            zone_root,
            kinds,
            write_landed_batch,
            schedule,
            root,
            f"{job}-{zone_id}",
        )


def start_zone_stream(
    spark: SparkSession,
    zone_root: str,
    kinds: Sequence[EventKind],
    write: BatchWriter,
    schedule: Schedule,
    root: str,
    job: str,
) -> StreamingQuery:
    """Stream the batches of a landing zone to ``write`` in commit order, regardless of their offsets.

    A file stream would list and track every batch ever landed; this stream only stores a count of the batches read.
    A batch redelivered after a crash has the same id and exactly the same rows, so a sink can deduplicate by batch id.
    """
    cursor = files.DoubleBufferedState(spark, f"{root}/checkpoints/{job}-position")
    zone = LandingZone(spark, zone_root)

    def read_new_batches(_trigger_df: DataFrame, _trigger_id: int) -> None:
        landed_count = zone.catch_up().state.batch_count
        while (processed_count := cursor.content.get("batches", 0)) < landed_count:
            stop = cursor.content.get("reading") or min(
                landed_count,
                processed_count + (schedule.files_per_batch or landed_count),
            )
            cursor.save({"batches": processed_count, "reading": stop})
            write(
                labelled(
                    {
                        kind: zone.read_batches(kind.raw_table, processed_count, stop)
                        for kind in kinds
                    }
                ),
                processed_count,
            )
            cursor.save({"batches": stop})

    # The rate source emits one row per trigger and only serves to drive polling.
    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(trigger_df, read_new_batches, schedule, root, job)
