SELECT
  (row_number() OVER (ORDER BY demand_supply_ratio DESC, activity_date DESC, card_id, card_rarity))::INT
    AS imbalance_rank,
  card_id, card_rarity, activity_date, trade_demand, chest_supply, demand_supply_ratio
FROM gold_card_economy
WHERE demand_supply_ratio IS NOT NULL
QUALIFY imbalance_rank <= 10
