-- The typed deliveries of all four kinds.
SELECT 'gem_purchases' AS event_kind, * FROM typed_gem_purchases
UNION ALL BY NAME
SELECT 'card_upgrades' AS event_kind, * FROM typed_card_upgrades
UNION ALL BY NAME
SELECT 'chest_openings' AS event_kind, * FROM typed_chest_openings
UNION ALL BY NAME
SELECT 'player_trades' AS event_kind, * FROM typed_player_trades
