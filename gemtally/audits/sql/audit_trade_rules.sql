SELECT event_id, 'missing_counterparty' AS rule_name FROM silver_player_trades
WHERE trade_status = 'COMPLETED' AND counterparty_player_id IS NULL
UNION ALL
SELECT event_id, 'unexpected_counterparty' FROM silver_player_trades
WHERE (trade_status = 'COMPLETED') IS NOT TRUE AND counterparty_player_id IS NOT NULL
UNION ALL
SELECT event_id, 'offered_quantity' FROM silver_player_trades
WHERE if(
  offered_card_rarity = 'COMMON', offered_card_quantity BETWEEN 5 AND 50, offered_card_quantity BETWEEN 1 AND 10
) IS NOT TRUE
UNION ALL
SELECT event_id, 'requested_quantity' FROM silver_player_trades
WHERE if(
  requested_card_rarity = 'COMMON', requested_card_quantity BETWEEN 5 AND 50, requested_card_quantity BETWEEN 1 AND 10
) IS NOT TRUE
