WITH placed AS (
  SELECT
    player_id,
    event_id,
    time_bucket(INTERVAL 5 MINUTES, event_timestamp) - unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES]) AS window_start
  FROM typed_gem_purchases
  WHERE player_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT player_id, window_start, count(DISTINCT event_id) AS purchase_count
FROM placed
GROUP BY ALL
HAVING purchase_count >= 5
