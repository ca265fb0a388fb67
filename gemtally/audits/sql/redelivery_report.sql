WITH payloads AS (
  SELECT event_kind, event_id, count(*) AS versions
  FROM (SELECT DISTINCT * EXCLUDE (kafka_offset, kafka_partition, kafka_ingested_at) FROM every_delivery)
  GROUP BY ALL
)
SELECT
  event_kind,
  event_id,
  count(*) AS row_count,
  count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
  versions,
  min(kafka_ingested_at) AS first_sent_at,
  max(kafka_ingested_at) AS last_sent_at
FROM every_delivery JOIN payloads USING (event_kind, event_id)
GROUP BY ALL
HAVING row_count > 1
