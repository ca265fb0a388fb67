WITH sales AS (
  SELECT *, round(usd_price * 100)::BIGINT AS cents, sum(cents) OVER (PARTITION BY player_id) AS lifetime
  FROM silver_gem_purchases
  WHERE player_id IS NOT NULL
)
SELECT
  event_timestamp::DATE AS purchase_date,
  CASE WHEN lifetime > 50000 THEN 'WHALE' WHEN lifetime > 5000 THEN 'DOLPHIN'
    WHEN lifetime > 100 THEN 'MINNOW' ELSE 'FREE_TO_PLAY' END AS player_segment,
  count(*) AS transaction_count,
  count(DISTINCT player_id) AS unique_buyers,
  sum(cents) / 100 AS total_revenue,
  sum(cents) / (100 * count(cents)) AS avg_transaction_value,
  sum(gem_amount)::BIGINT AS total_gems_sold,
  count(*) FILTER (is_first_purchase) AS first_time_buyers,
  count(promotion_id) AS promo_purchases
FROM sales
GROUP BY ALL
