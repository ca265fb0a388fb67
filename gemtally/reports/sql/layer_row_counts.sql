SELECT 'Bronze' AS layer, 'raw_gem_purchases' AS table_name, count(*) AS row_count FROM raw_gem_purchases
UNION ALL
SELECT 'Silver', 'silver_gem_purchases', count(*) FROM silver_gem_purchases
UNION ALL
SELECT 'Bronze' AS layer, 'raw_card_upgrades' AS table_name, count(*) AS row_count FROM raw_card_upgrades
UNION ALL
SELECT 'Silver', 'silver_card_upgrades', count(*) FROM silver_card_upgrades
UNION ALL
SELECT 'Bronze' AS layer, 'raw_chest_openings' AS table_name, count(*) AS row_count FROM raw_chest_openings
UNION ALL
SELECT 'Silver', 'silver_chest_openings', count(*) FROM silver_chest_openings
UNION ALL
SELECT 'Bronze' AS layer, 'raw_player_trades' AS table_name, count(*) AS row_count FROM raw_player_trades
UNION ALL
SELECT 'Silver', 'silver_player_trades', count(*) FROM silver_player_trades
UNION ALL
SELECT 'Gold', 'gold_daily_revenue', count(*) FROM gold_daily_revenue
