WITH landed AS (
  SELECT 'game.events.' || event_kind AS topic, kafka_partition, max(kafka_offset) AS landed_offset
  FROM raw_messages
  GROUP BY ALL
)
SELECT
  topic,
  kafka_partition,
  max(kafka_offset) AS source_offset,
  landed_offset,
  greatest(max(kafka_offset) - coalesce(landed_offset, -1), 0) AS offset_lag,
  count(kafka_offset) FILTER (coalesce(kafka_offset > landed_offset, true)) AS pending_messages,
  min(sent_at) FILTER (coalesce(kafka_offset > landed_offset, true)) AS oldest_pending_at
FROM subscribed_records FULL JOIN landed USING (topic, kafka_partition)
GROUP BY topic, kafka_partition, landed_offset
