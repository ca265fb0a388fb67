-- Whole rows are compared as JSON text, in which nulls are equal.
WITH versions (table_name, whole_row, is_old) AS (
  SELECT 'silver_gem_purchases', to_json(t), true FROM earlier_silver_gem_purchases AS t
  UNION ALL
  SELECT 'silver_gem_purchases', to_json(t), false FROM silver_gem_purchases AS t
  UNION ALL
  SELECT 'silver_card_upgrades', to_json(t), true FROM earlier_silver_card_upgrades AS t
  UNION ALL
  SELECT 'silver_card_upgrades', to_json(t), false FROM silver_card_upgrades AS t
  UNION ALL
  SELECT 'silver_chest_openings', to_json(t), true FROM earlier_silver_chest_openings AS t
  UNION ALL
  SELECT 'silver_chest_openings', to_json(t), false FROM silver_chest_openings AS t
  UNION ALL
  SELECT 'silver_player_trades', to_json(t), true FROM earlier_silver_player_trades AS t
  UNION ALL
  SELECT 'silver_player_trades', to_json(t), false FROM silver_player_trades AS t
  UNION ALL
  SELECT 'silver_chest_cards_flattened', to_json(t), true FROM earlier_silver_chest_cards_flattened AS t
  UNION ALL
  SELECT 'silver_chest_cards_flattened', to_json(t), false FROM silver_chest_cards_flattened AS t
  UNION ALL
  SELECT 'silver_player_profiles', to_json(t), true FROM earlier_silver_player_profiles AS t
  UNION ALL
  SELECT 'silver_player_profiles', to_json(t), false FROM silver_player_profiles AS t
  UNION ALL
  SELECT 'gold_daily_revenue', to_json(t), true FROM earlier_gold_daily_revenue AS t
  UNION ALL
  SELECT 'gold_daily_revenue', to_json(t), false FROM gold_daily_revenue AS t
  UNION ALL
  SELECT 'gold_retention_cohorts', to_json(t), true FROM earlier_gold_retention_cohorts AS t
  UNION ALL
  SELECT 'gold_retention_cohorts', to_json(t), false FROM gold_retention_cohorts AS t
  UNION ALL
  SELECT 'gold_ltv_by_segment', to_json(t), true FROM earlier_gold_ltv_by_segment AS t
  UNION ALL
  SELECT 'gold_ltv_by_segment', to_json(t), false FROM gold_ltv_by_segment AS t
  UNION ALL
  SELECT 'gold_card_economy', to_json(t), true FROM earlier_gold_card_economy AS t
  UNION ALL
  SELECT 'gold_card_economy', to_json(t), false FROM gold_card_economy AS t
  UNION ALL
  SELECT 'gold_spending_distribution', to_json(t), true FROM earlier_gold_spending_distribution AS t
  UNION ALL
  SELECT 'gold_spending_distribution', to_json(t), false FROM gold_spending_distribution AS t
),
copies AS (
  SELECT table_name, count(*) FILTER (is_old) AS had, count(*) FILTER (NOT is_old) AS has
  FROM versions
  GROUP BY table_name, whole_row
  UNION ALL
  SELECT table_name, 0, 0 FROM control_totals
)
SELECT
  table_name,
  sum(had)::BIGINT AS rows_before,
  sum(has)::BIGINT AS rows_after,
  sum(greatest(has - had, 0))::BIGINT AS rows_added,
  sum(greatest(had - has, 0))::BIGINT AS rows_removed
FROM copies
GROUP BY ALL
