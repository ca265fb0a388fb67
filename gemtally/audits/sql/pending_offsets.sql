SELECT
  table_name,
  'game.events.' || event_kind AS topic,
  kafka_partition,
  min(kafka_offset) AS first_offset,
  max(kafka_offset) AS last_offset
FROM (
  SELECT
    *,
    kafka_offset - dense_rank() OVER (PARTITION BY table_name, event_kind, kafka_partition ORDER BY kafka_offset) AS run
  FROM unlogged_messages
)
GROUP BY table_name, event_kind, kafka_partition, run, kafka_offset >> 12
