SELECT table_name, layer, row_count, coalesce(amount, 0)::BIGINT AS control_total
FROM (
  SELECT 'silver_gem_purchases', 'Silver', count(*), sum(gem_amount) FROM silver_gem_purchases
  UNION ALL
  SELECT 'silver_card_upgrades', 'Silver', count(*), sum(gold_cost) FROM silver_card_upgrades
  UNION ALL
  SELECT 'silver_chest_openings', 'Silver', count(*), sum(gold_received) FROM silver_chest_openings
  UNION ALL
  SELECT 'silver_player_trades', 'Silver', count(*), sum(offered_card_quantity) FROM silver_player_trades
  UNION ALL
  SELECT 'silver_chest_cards_flattened', 'Silver', count(*), sum(quantity) FROM silver_chest_cards_flattened
  UNION ALL
  SELECT 'silver_player_profiles', 'Silver', count(*), sum(active_days) FROM silver_player_profiles
  UNION ALL
  SELECT 'gold_daily_revenue', 'Gold', count(*), sum(dau) FROM gold_daily_revenue
  UNION ALL
  SELECT 'gold_retention_cohorts', 'Gold', count(*), sum(cohort_size) FROM gold_retention_cohorts
  UNION ALL
  SELECT 'gold_ltv_by_segment', 'Gold', count(*), sum(player_count) FROM gold_ltv_by_segment
  UNION ALL
  SELECT 'gold_card_economy', 'Gold', count(*), sum(chest_supply) FROM gold_card_economy
  UNION ALL
  SELECT 'gold_spending_distribution', 'Gold', count(*), sum(transaction_count) FROM gold_spending_distribution
) AS totals (table_name, layer, row_count, amount)
