"""Build a Spark session tuned for these jobs. The settings do not affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Rows reach each write task grouped by week, so a few concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Lookups filter on thousands of keys, and Parquet can only skip pages for keys that are pushed down individually.
    "spark.sql.parquet.pushdown.inFilterThreshold": "256",
    # A refresh repeatedly runs a few hundred distinct stages; the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("gemtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
