WITH named (mentioned_in, event_id, card_id, card_rarity) AS (
  SELECT 'upgrade', event_id, card_id, card_rarity FROM silver_card_upgrades
  UNION ALL
  SELECT 'drop', event_id, card_id, card_rarity FROM silver_chest_cards_flattened
  UNION ALL
  SELECT 'offered', event_id, offered_card_id, offered_card_rarity FROM silver_player_trades
  UNION ALL
  SELECT 'requested', event_id, requested_card_id, requested_card_rarity FROM silver_player_trades
)
SELECT
  named.*,
  if(listed.card_id IS NULL, 'unknown_card', 'wrong_rarity') AS rule_name,
  listed.card_rarity AS catalog_rarity,
  count(*) AS mentions
FROM named
LEFT JOIN card_catalog AS listed ON listed.card_id = named.card_id
WHERE (named.card_rarity = listed.card_rarity) IS NOT TRUE
GROUP BY ALL
