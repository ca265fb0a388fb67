"""Count the rows output by Parquet scans, using the Spark session's SQL execution metrics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SCAN = re.compile(
    r"Scan parquet.*?number of output rows: ([\d,]+).*?/((?:silver|gold|state|changes|raw)_\w+)"
)
_MAX_METADATA_LENGTH_SETTING = "spark.sql.maxMetadataStringLength"


@contextmanager
def counting_rows_read(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows read per table within the block. It is populated only after the block exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    rows_read = Counter()
    baseline_id = get_last_execution_id()
    spark.conf.set(_MAX_METADATA_LENGTH_SETTING, 1_000)
    try:
        yield rows_read
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_SETTING)
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        for count, table in _SCAN.findall(
            status_store.planGraph(execution_id).makeDotFile(
                status_store.executionMetrics(execution_id)
            )
        ):
            rows_read[table] += int(count.replace(",", ""))
