-- Every delivery, with typed columns.
SELECT
  record_content ->> 'event_id' AS event_id,
  epoch_ms(TRY_CAST(record_content ->> 'event_timestamp' AS BIGINT)) AS event_timestamp,
  record_content ->> 'player_id' AS player_id,
  record_content ->> 'session_id' AS session_id,
  record_content ->> 'platform' AS platform,
  record_content ->> 'app_version' AS app_version,
  record_content ->> 'trade_id' AS trade_id,
  record_content ->> 'trade_type' AS trade_type,
  record_content ->> 'offered_card_id' AS offered_card_id,
  record_content ->> 'offered_card_rarity' AS offered_card_rarity,
  TRY_CAST(record_content ->> 'offered_card_quantity' AS INT) AS offered_card_quantity,
  record_content ->> 'requested_card_id' AS requested_card_id,
  record_content ->> 'requested_card_rarity' AS requested_card_rarity,
  TRY_CAST(record_content ->> 'requested_card_quantity' AS INT) AS requested_card_quantity,
  record_content ->> 'trade_status' AS trade_status,
  record_content ->> 'counterparty_player_id' AS counterparty_player_id,
  TRY_CAST(record_content ->> 'trade_token_used' AS BOOLEAN) AS trade_token_used,
  TRY_CAST(record_metadata ->> 'offset' AS BIGINT) AS kafka_offset,
  TRY_CAST(record_metadata ->> 'partition' AS INT) AS kafka_partition,
  epoch_ms(TRY_CAST(record_metadata ->> 'CreateTime' AS BIGINT)) AS kafka_ingested_at
FROM raw_player_trades
