SELECT
  requested_card_id AS card_id,
  event_timestamp::DATE AS activity_date,
  count(*) AS trade_demand,
  count(*) FILTER (trade_status = 'COMPLETED') AS trades_completed
FROM silver_player_trades
GROUP BY ALL
