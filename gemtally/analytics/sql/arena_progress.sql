WITH placed AS (
  SELECT
    *,
    (
      SELECT max(arena_unlock)
      FROM silver_card_upgrades AS step JOIN card_catalog USING (card_id)
      WHERE step.player_id = player.player_id
    ) AS arena
  FROM silver_player_profiles AS player
  WHERE player_id IS NOT NULL
)
SELECT
  arena,
  count(*) AS players,
  count(*) FILTER (total_purchases > 0) AS payers,
  sum(total_spend_usd::DECIMAL(18, 2))::DOUBLE AS revenue_usd,
  avg(active_days) AS avg_active_days
FROM placed
GROUP BY arena
