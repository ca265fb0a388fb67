SELECT
  'gold_daily_revenue' AS report_name, row_number() OVER (ORDER BY activity_date) AS row_position,
  activity_date AS report_date, NULL::VARCHAR AS row_label
FROM gold_daily_revenue
UNION ALL
SELECT 'gold_retention_cohorts', row_number() OVER (ORDER BY cohort_date), cohort_date, NULL
FROM gold_retention_cohorts
UNION ALL
SELECT
  'gold_spending_distribution', row_number() OVER (ORDER BY purchase_date, player_segment),
  purchase_date, player_segment
FROM gold_spending_distribution
UNION ALL
SELECT 'gold_ltv_by_segment', row_number() OVER (ORDER BY avg_ltv DESC, player_segment), NULL, player_segment
FROM gold_ltv_by_segment
UNION ALL
SELECT 'gold_card_economy', row_number() OVER (ORDER BY activity_date DESC, card_id), activity_date, card_id
FROM gold_card_economy
