WITH steps AS (
  SELECT
    *,
    lag(new_level) OVER chain = previous_level AS continues,
    epoch_ms(event_timestamp) - epoch_ms(lag(event_timestamp) OVER chain) AS waited
  FROM attributed_events
  WHERE card_id IS NOT NULL AND previous_level IS NOT NULL AND new_level IS NOT NULL
  WINDOW chain AS (PARTITION BY player_id, card_id ORDER BY event_timestamp, new_level, event_id NULLS FIRST)
)
SELECT
  card_rarity,
  new_level,
  count(*) AS upgrades,
  count(DISTINCT player_id) AS players,
  count(*) FILTER (NOT continues) AS chain_breaks,
  median(waited) FILTER (continues) / 3600000 AS median_hours
FROM steps
GROUP BY ALL
