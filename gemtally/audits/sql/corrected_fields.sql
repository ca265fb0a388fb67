-- The fields of stored events that the deliveries from the default cut-off on would change.
WITH versions AS (
  SELECT true AS is_stored, * FROM earlier_every_event
  UNION ALL BY NAME
  SELECT false AS is_stored, * FROM every_event
),
readable AS (
  SELECT * EXCLUDE (cents, kafka_partition, kafka_ingested_at) REPLACE (
    epoch_ms(event_timestamp) AS event_timestamp,
    usd_price::DECIMAL(15, 2) AS usd_price,
    to_json(cards_received_raw) AS cards_received_raw
  )
  FROM versions
),
texts AS (
  SELECT is_stored, kafka_offset, COLUMNS(* EXCLUDE (is_stored, kafka_offset))::VARCHAR FROM readable
),
fields AS (
  SELECT * FROM texts
  UNPIVOT INCLUDE NULLS (shown FOR field IN (COLUMNS(* EXCLUDE (is_stored, kafka_offset, event_kind, event_id))))
)
SELECT
  had.event_kind,
  had.event_id,
  had.kafka_offset AS stored_offset,
  has.kafka_offset,
  had.field,
  had.shown AS stored_value,
  has.shown AS new_value
FROM fields AS had
JOIN fields AS has
  ON has.event_kind = had.event_kind AND has.event_id IS NOT DISTINCT FROM had.event_id AND has.field = had.field
WHERE had.is_stored AND NOT has.is_stored AND had.shown IS DISTINCT FROM has.shown
