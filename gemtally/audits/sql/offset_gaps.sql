SELECT
  event_kind,
  kafka_partition,
  lag(kafka_offset) OVER (PARTITION BY event_kind, kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
  kafka_offset - 1 AS last_missing,
  last_missing - first_missing + 1 AS missing_count
FROM raw_messages
QUALIFY missing_count > 0
