SELECT
  purchase_date,
  coalesce(max(total_revenue) FILTER (player_segment = 'WHALE'), 0) AS whale,
  coalesce(max(total_revenue) FILTER (player_segment = 'DOLPHIN'), 0) AS dolphin,
  coalesce(max(total_revenue) FILTER (player_segment = 'MINNOW'), 0) AS minnow,
  coalesce(max(total_revenue) FILTER (player_segment = 'FREE_TO_PLAY'), 0) AS free_to_play
FROM gold_spending_distribution
WHERE purchase_date IS NOT NULL
GROUP BY ALL
