-- Each message once per table that, by the refresh log, has not covered it.
SELECT DISTINCT table_name, event_kind, kafka_partition, kafka_offset, sent_at
FROM table_sources AS sources JOIN raw_messages AS message USING (event_kind)
WHERE NOT EXISTS (
  SELECT 1
  FROM refresh_log AS attempt
  WHERE succeeded
    AND attempt.table_name = sources.table_name
    AND attempt.topic = 'game.events.' || sources.event_kind
    AND attempt.kafka_partition = message.kafka_partition
    AND attempt.last_offset >= message.kafka_offset
)
