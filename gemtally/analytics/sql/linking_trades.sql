-- Completed trades between two different players.
SELECT * FROM silver_player_trades WHERE trade_status = 'COMPLETED' AND player_id != counterparty_player_id
