-- Every delivery, with typed columns.
SELECT
  record_content ->> 'event_id' AS event_id,
  epoch_ms(TRY_CAST(record_content ->> 'event_timestamp' AS BIGINT)) AS event_timestamp,
  record_content ->> 'player_id' AS player_id,
  record_content ->> 'session_id' AS session_id,
  record_content ->> 'platform' AS platform,
  record_content ->> 'app_version' AS app_version,
  record_content ->> 'chest_type' AS chest_type,
  record_content ->> 'chest_source' AS chest_source,
  CASE WHEN json_type(record_content, '$.cards_received') = 'ARRAY' THEN [
    {
      'card_id': card ->> 'card_id',
      'card_rarity': card ->> 'card_rarity',
      'quantity': TRY_CAST(card ->> 'quantity' AS INT)
    }
    FOR card IN json_extract(record_content, '$.cards_received[*]')
  ] END AS cards_received_raw,
  TRY_CAST(record_content ->> 'gold_received' AS INT) AS gold_received,
  TRY_CAST(record_content ->> 'gems_received' AS INT) AS gems_received,
  TRY_CAST(record_content ->> 'contained_legendary' AS BOOLEAN) AS contained_legendary,
  TRY_CAST(record_content ->> 'queue_position' AS INT) AS queue_position,
  TRY_CAST(record_metadata ->> 'offset' AS BIGINT) AS kafka_offset,
  TRY_CAST(record_metadata ->> 'partition' AS INT) AS kafka_partition,
  epoch_ms(TRY_CAST(record_metadata ->> 'CreateTime' AS BIGINT)) AS kafka_ingested_at
FROM raw_chest_openings
