WITH chests AS (
  SELECT *, coalesce(cards_received_raw, []) AS cards
  FROM silver_chest_openings
  LEFT JOIN chest_rules USING (chest_type)
)
SELECT event_id, 'unknown_chest_type' AS rule_name FROM chests WHERE drop_count IS NULL
UNION ALL
SELECT event_id, 'drop_count' FROM chests WHERE len(cards) != drop_count
UNION ALL
SELECT event_id, 'gold_range' FROM chests
WHERE drop_count IS NOT NULL AND (gold_received BETWEEN gold_min AND gold_max) IS NOT TRUE
UNION ALL
SELECT DISTINCT event_id, 'quantity' FROM silver_chest_cards_flattened
WHERE (quantity BETWEEN 1 AND if(card_rarity = 'COMMON', 8, 3)) IS NOT TRUE
UNION ALL
SELECT event_id, 'legendary_flag' FROM chests
WHERE (contained_legendary = (len([card FOR card IN cards IF card.card_rarity = 'LEGENDARY']) > 0)) IS NOT TRUE
