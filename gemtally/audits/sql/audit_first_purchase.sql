SELECT
  event_id,
  player_id,
  row_number() OVER (
    PARTITION BY player_id ORDER BY kafka_ingested_at, kafka_partition, kafka_offset
  ) AS purchase_number,
  CASE
    WHEN purchase_number = 1 AND is_first_purchase IS NOT TRUE THEN 'first_not_flagged'
    WHEN purchase_number > 1 AND is_first_purchase THEN 'repeat_flagged'
  END AS rule_name
FROM silver_gem_purchases
WHERE player_id IS NOT NULL
QUALIFY rule_name IS NOT NULL
