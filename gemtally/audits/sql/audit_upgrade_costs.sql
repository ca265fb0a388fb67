WITH priced AS (
  SELECT sent.*, listed.gold_cost AS listed_gold, listed.cards_consumed AS listed_cards
  FROM silver_card_upgrades AS sent
  LEFT JOIN upgrade_costs AS listed USING (card_rarity, previous_level)
)
SELECT
  event_id, 'level_step' AS rule_name, previous_level::BIGINT + 1 AS expected_value, new_level::BIGINT AS actual_value
FROM priced WHERE (new_level = previous_level::BIGINT + 1) IS NOT TRUE
UNION ALL
SELECT event_id, 'no_cost_rule', NULL, NULL
FROM priced WHERE listed_gold IS NULL
UNION ALL
SELECT event_id, 'gold_cost', listed_gold, gold_cost
FROM priced WHERE listed_gold IS NOT NULL AND (gold_cost = listed_gold) IS NOT TRUE
UNION ALL
SELECT event_id, 'cards_consumed', listed_cards, cards_consumed
FROM priced WHERE listed_cards IS NOT NULL AND (cards_consumed = listed_cards) IS NOT TRUE
