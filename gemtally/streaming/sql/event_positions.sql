SELECT event_kind, event_id, event_timestamp, player_id, kafka_offset, kafka_partition, kafka_ingested_at
FROM every_event
