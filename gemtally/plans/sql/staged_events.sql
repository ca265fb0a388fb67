-- The latest delivery of each event after refresh 1 and after refresh 2, and as number 0 before both.
WITH stages (refresh_number, sent_before) AS (
  VALUES (0, TIMESTAMP '2025-03-14'), (1, TIMESTAMP '2025-03-16'), (2, NULL)
)
SELECT DISTINCT ON (refresh_number, event_kind, event_id) refresh_number, every_delivery.*
FROM every_delivery JOIN stages ON coalesce(kafka_ingested_at < sent_before, true)
ORDER BY
  refresh_number, event_kind, event_id, kafka_ingested_at DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC
