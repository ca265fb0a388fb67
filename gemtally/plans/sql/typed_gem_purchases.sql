-- Every delivery, with typed columns.
SELECT
  record_content ->> 'event_id' AS event_id,
  epoch_ms(TRY_CAST(record_content ->> 'event_timestamp' AS BIGINT)) AS event_timestamp,
  record_content ->> 'player_id' AS player_id,
  record_content ->> 'session_id' AS session_id,
  record_content ->> 'platform' AS platform,
  record_content ->> 'app_version' AS app_version,
  record_content ->> 'gem_package_id' AS gem_package_id,
  TRY_CAST(record_content ->> 'gem_amount' AS INT) AS gem_amount,
  TRY_CAST(record_content ->> 'usd_price' AS DECIMAL(15, 2))::DOUBLE AS usd_price,
  record_content ->> 'payment_method' AS payment_method,
  TRY_CAST(record_content ->> 'is_first_purchase' AS BOOLEAN) AS is_first_purchase,
  record_content ->> 'promotion_id' AS promotion_id,
  TRY_CAST(record_metadata ->> 'offset' AS BIGINT) AS kafka_offset,
  TRY_CAST(record_metadata ->> 'partition' AS INT) AS kafka_partition,
  epoch_ms(TRY_CAST(record_metadata ->> 'CreateTime' AS BIGINT)) AS kafka_ingested_at
FROM raw_gem_purchases
