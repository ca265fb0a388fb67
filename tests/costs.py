"""Measure the shuffle size, broadcast size and plan length of queries using Spark's status stores."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_BROADCAST = re.compile(r"<b>BroadcastExchange</b>.*?number of output rows: ([\d,]+)")


@dataclass
class QueryCosts:
    shuffled_bytes: int = 0
    most_rows_broadcast: int = 0
    longest_plan: int = 0


@contextmanager
def counting_costs(spark: SparkSession) -> Iterator[QueryCosts]:
    """Measure the queries run inside the block. The yielded ``QueryCosts`` is populated when the block exits."""
    sql_store = spark._jsparkSession.sharedState().statusStore()
    spark_context = spark.sparkContext._jsc.sc()

    def snapshot_metrics() -> tuple[int, int]:
        spark_context.listenerBus().waitUntilEmpty()
        shuffle_bytes = (
            spark_context.statusStore().executorSummary("driver").totalShuffleWrite()
        )
        return (
            sql_store.executionsList().last().executionId()
            if sql_store.executionsCount()
            else -1
        ), shuffle_bytes

    costs, (last_id_before, shuffle_bytes_before) = QueryCosts(), snapshot_metrics()
    yield costs
    last_id_after, shuffle_bytes_after = snapshot_metrics()
    costs.shuffled_bytes = shuffle_bytes_after - shuffle_bytes_before
    for execution_id in range(last_id_before + 1, last_id_after + 1):
        costs.longest_plan = max(
            costs.longest_plan,
            len(sql_store.execution(execution_id).get().physicalPlanDescription()),
        )
        for row_count in _BROADCAST.findall(
            sql_store.planGraph(execution_id).makeDotFile(
                sql_store.executionMetrics(execution_id)
            )
        ):
            costs.most_rows_broadcast = max(
                costs.most_rows_broadcast, int(row_count.replace(",", ""))
            )
