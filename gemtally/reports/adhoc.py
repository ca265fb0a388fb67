"""Run ad hoc Spark SQL queries against the raw, silver and gold tables."""

from __future__ import annotations

from collections.abc import Mapping
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from gemtally.concurrency import run_concurrently
from gemtally.plans.catalog import FULL_PLAN, PLAYER_DAYS
from gemtally.plans.tables import TABLE_NAMES, Tables

_VIEWS_LOCK = Lock()

# Example query across all three layers: daily revenue, one segment's share of it, and the raw purchase delivery count.
SEGMENT_REVENUE_BY_DAY = """
WITH buyer_days AS (
  SELECT player_id, CAST(event_timestamp AS DATE) AS activity_date, sum(CAST(usd_price AS DECIMAL(15, 2))) AS amount
  FROM silver_gem_purchases
  GROUP BY 1, 2
),
segment_sales AS (
  SELECT activity_date, sum(amount) AS amount
  FROM buyer_days
  WHERE player_id IN (SELECT player_id FROM silver_player_profiles WHERE player_segment = :segment)
  GROUP BY 1
),
arrivals AS (
  SELECT
    date_from_unix_date(try_cast(floor(try_cast(sent_ms AS BIGINT) / 86400000) AS INT)) AS activity_date,
    count(*) AS deliveries
  FROM (SELECT get_json_object(record_metadata, '$.CreateTime') AS sent_ms FROM raw_gem_purchases)
  GROUP BY 1
)
SELECT
  activity_date,
  total_revenue,
  CAST(coalesce(amount, 0) AS DOUBLE) AS segment_revenue,
  coalesce(deliveries, 0) AS raw_deliveries
FROM gold_daily_revenue
LEFT JOIN segment_sales USING (activity_date)
LEFT JOIN arrivals USING (activity_date)
WHERE activity_date IS NOT NULL
"""


def register_views(tables: Tables) -> None:
    """Register the four raw, six silver and five gold tables as temporary views in the session."""
    run_concurrently(
        tables.spark,
        lambda name: tables.table(name).createOrReplaceTempView(name),
        TABLE_NAMES,
    )


def run_sql(
    tables: Tables, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL statement against the tables. ``:name`` markers are bound to ``parameters``, never interpolated."""
    # Profiles, revenue, retention and lifetime value all depend on player days, so compute that table only once.
    dependent_tables = [
        table
        for table in FULL_PLAN.derived
        if PLAYER_DAYS in table.lineage and table.name in statement.lower()
    ]
    if len(dependent_tables) > 1:
        tables.pin(PLAYER_DAYS)
    # Views are resolved when the statement is analysed; no other thread may replace them until then.
    with _VIEWS_LOCK:
        register_views(tables)
        return tables.spark.sql(statement, args=dict(parameters or {}))
