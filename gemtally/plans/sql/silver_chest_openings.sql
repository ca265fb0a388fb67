SELECT DISTINCT ON (event_id) *
FROM typed_chest_openings
ORDER BY event_id, kafka_ingested_at DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC
