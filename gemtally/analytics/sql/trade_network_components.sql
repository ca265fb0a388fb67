WITH RECURSIVE ends (player_id, other, started) AS (
  SELECT player_id, counterparty_player_id, 1 FROM linking_trades
  UNION ALL
  SELECT counterparty_player_id, player_id, 0 FROM linking_trades
),
reached (origin, player_id) AS (
  SELECT player_id, player_id FROM ends
  UNION
  SELECT origin, other FROM reached JOIN ends USING (player_id) WHERE origin < other
),
members AS (
  SELECT *
  FROM (SELECT player_id, min(origin) AS circle_id FROM reached GROUP BY ALL)
  JOIN (SELECT player_id, sum(started) AS trades FROM ends GROUP BY ALL) USING (player_id)
)
SELECT
  player_id,
  circle_id,
  count(*) OVER (PARTITION BY circle_id) AS circle_size,
  (sum(trades) OVER (PARTITION BY circle_id))::BIGINT AS circle_trades
FROM members
