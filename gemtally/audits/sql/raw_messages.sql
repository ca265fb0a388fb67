-- Each message once.
SELECT DISTINCT
  event_kind,
  (record_metadata ->> 'partition')::INT AS kafka_partition,
  (record_metadata ->> 'offset')::BIGINT AS kafka_offset,
  epoch_ms(TRY_CAST(record_metadata ->> 'CreateTime' AS BIGINT)) AS sent_at,
  record_content,
  json_type(record_content) IS NOT DISTINCT FROM 'OBJECT' AS is_object
FROM (
  SELECT 'gem_purchases' AS event_kind, * FROM raw_gem_purchases
  UNION ALL
  SELECT 'card_upgrades' AS event_kind, * FROM raw_card_upgrades
  UNION ALL
  SELECT 'chest_openings' AS event_kind, * FROM raw_chest_openings
  UNION ALL
  SELECT 'player_trades' AS event_kind, * FROM raw_player_trades
)
