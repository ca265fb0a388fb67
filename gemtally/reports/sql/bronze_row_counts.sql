SELECT 'GEM' AS table_label, count(*) AS row_count FROM raw_gem_purchases
UNION ALL
SELECT 'UPG' AS table_label, count(*) AS row_count FROM raw_card_upgrades
UNION ALL
SELECT 'CHS' AS table_label, count(*) AS row_count FROM raw_chest_openings
UNION ALL
SELECT 'TRD' AS table_label, count(*) AS row_count FROM raw_player_trades
