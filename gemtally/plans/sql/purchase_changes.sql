SELECT
  refresh_number, event_id, event_timestamp, player_id, session_id, platform, app_version,
  gem_package_id, gem_amount, usd_price, payment_method, is_first_purchase, promotion_id,
  kafka_offset, kafka_partition, kafka_ingested_at, change_sign
FROM whole_changes
WHERE event_kind = 'gem_purchases'
