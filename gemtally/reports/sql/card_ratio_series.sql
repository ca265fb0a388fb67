SELECT
  (row_number() OVER (ORDER BY activity_date, card_rarity))::INT AS series_position,
  card_id, activity_date, card_rarity, demand_supply_ratio
FROM gold_card_economy
WHERE activity_date IS NOT NULL AND card_id = (SELECT min(card_id) FROM gold_card_economy)
