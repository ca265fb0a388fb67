-- The four silver event tables as one, with prices also in cents.
SELECT *, round(usd_price * 100)::BIGINT AS cents
FROM (
  SELECT 'gem_purchases' AS event_kind, * FROM silver_gem_purchases
  UNION ALL BY NAME
  SELECT 'card_upgrades' AS event_kind, * FROM silver_card_upgrades
  UNION ALL BY NAME
  SELECT 'chest_openings' AS event_kind, * FROM silver_chest_openings
  UNION ALL BY NAME
  SELECT 'player_trades' AS event_kind, * FROM silver_player_trades
)
