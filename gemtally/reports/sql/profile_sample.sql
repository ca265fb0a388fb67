SELECT player_id, total_spend_usd, active_days, player_segment
FROM silver_player_profiles
WHERE player_id IS NOT NULL
ORDER BY md5(player_id), player_id
LIMIT 1000
