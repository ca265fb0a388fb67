-- Completed trades of some copies of one card for some copies of another.
SELECT *
FROM silver_player_trades
WHERE trade_status = 'COMPLETED'
  AND offered_card_id != requested_card_id
  AND offered_card_quantity > 0
  AND requested_card_quantity > 0
