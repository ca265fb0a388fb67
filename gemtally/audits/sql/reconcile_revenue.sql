WITH delivered AS (
  SELECT event_timestamp::DATE AS day, coalesce(sum(usd_price::DECIMAL(15, 2)), 0) AS amount
  FROM typed_gem_purchases
  GROUP BY ALL
),
kept AS (
  SELECT
    event_timestamp::DATE AS day,
    sum(usd_price::DECIMAL(15, 2)) AS amount,
    sum(usd_price::DECIMAL(15, 2)) FILTER (player_id IS NULL) AS ownerless
  FROM silver_gem_purchases
  GROUP BY ALL
),
by_segment AS (
  SELECT purchase_date AS day, sum(total_revenue::DECIMAL(18, 2)) AS amount FROM gold_spending_distribution GROUP BY ALL
)
SELECT
  delivered.day AS revenue_date,
  delivered.amount::DOUBLE AS delivered_usd,
  (delivered.amount - coalesce(kept.amount, 0))::DOUBLE AS superseded_usd,
  coalesce(kept.amount, 0)::DOUBLE AS silver_usd,
  coalesce(ownerless, 0)::DOUBLE AS unattributed_usd,
  coalesce(total_revenue, 0) AS daily_report_usd,
  coalesce(by_segment.amount, 0)::DOUBLE AS segment_report_usd
FROM delivered
LEFT JOIN kept ON kept.day IS NOT DISTINCT FROM delivered.day
LEFT JOIN gold_daily_revenue ON activity_date IS NOT DISTINCT FROM delivered.day
LEFT JOIN by_segment ON by_segment.day IS NOT DISTINCT FROM delivered.day
