-- What is pending in tables that were stored as of the default cut-off.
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
  FROM table_sources JOIN (SELECT * FROM raw_messages EXCEPT SELECT * FROM earlier_raw_messages) USING (event_kind)
)
GROUP BY table_name, event_kind, kafka_partition, run, kafka_offset >> 12
