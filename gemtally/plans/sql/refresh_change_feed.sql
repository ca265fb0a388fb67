SELECT
  refresh_number, event_kind, event_id, change_sign, event_timestamp, player_id,
  kafka_offset, kafka_partition, kafka_ingested_at
FROM whole_changes
