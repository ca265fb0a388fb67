-- A queue position of the wrong type is read as null, which that optional field allows.
SELECT
  platform,
  app_version,
  count(*) AS deliveries,
  count(DISTINCT player_id) AS players,
  100 * count(is_invalid) / count(*) AS invalid_pct,
  100 * count(*) FILTER (kafka_ingested_at > event_timestamp + INTERVAL 1 HOUR) / count(*) AS late_pct
FROM every_delivery
LEFT JOIN (
  SELECT DISTINCT event_kind, kafka_partition, kafka_offset, true AS is_invalid
  FROM audit_event_fields
  WHERE field_name != 'queue_position'
) USING (event_kind, kafka_partition, kafka_offset)
GROUP BY ALL
