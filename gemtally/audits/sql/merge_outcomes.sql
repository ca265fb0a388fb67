-- The events delivered from the default cut-off on, against a warehouse that holds all earlier deliveries.
WITH arrivals AS (
  SELECT DISTINCT ON (event_kind, event_id) event_kind, event_id, kafka_offset, kafka_partition, kafka_ingested_at
  FROM every_delivery
  ANTI JOIN earlier_every_delivery USING (event_kind, kafka_partition, kafka_offset)
  ORDER BY event_kind, event_id, kafka_ingested_at DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC
)
SELECT
  arrivals.*,
  CASE
    WHEN had.event_kind IS NULL THEN 'new'
    WHEN (has.kafka_partition, has.kafka_offset) = (had.kafka_partition, had.kafka_offset) THEN 'superseded'
    ELSE 'replaces'
  END AS outcome,
  had.kafka_offset AS stored_offset
FROM arrivals
JOIN every_event AS has ON has.event_kind = arrivals.event_kind AND has.event_id IS NOT DISTINCT FROM arrivals.event_id
LEFT JOIN earlier_every_event AS had
  ON had.event_kind = arrivals.event_kind AND had.event_id IS NOT DISTINCT FROM arrivals.event_id
