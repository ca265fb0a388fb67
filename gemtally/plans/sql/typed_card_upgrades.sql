-- Every delivery, with typed columns.
SELECT
  record_content ->> 'event_id' AS event_id,
  epoch_ms(TRY_CAST(record_content ->> 'event_timestamp' AS BIGINT)) AS event_timestamp,
  record_content ->> 'player_id' AS player_id,
  record_content ->> 'session_id' AS session_id,
  record_content ->> 'platform' AS platform,
  record_content ->> 'app_version' AS app_version,
  record_content ->> 'card_id' AS card_id,
  record_content ->> 'card_rarity' AS card_rarity,
  TRY_CAST(record_content ->> 'previous_level' AS INT) AS previous_level,
  TRY_CAST(record_content ->> 'new_level' AS INT) AS new_level,
  TRY_CAST(record_content ->> 'gold_cost' AS INT) AS gold_cost,
  TRY_CAST(record_content ->> 'cards_consumed' AS INT) AS cards_consumed,
  record_content ->> 'upgrade_source' AS upgrade_source,
  TRY_CAST(record_metadata ->> 'offset' AS BIGINT) AS kafka_offset,
  TRY_CAST(record_metadata ->> 'partition' AS INT) AS kafka_partition,
  epoch_ms(TRY_CAST(record_metadata ->> 'CreateTime' AS BIGINT)) AS kafka_ingested_at
FROM raw_card_upgrades
