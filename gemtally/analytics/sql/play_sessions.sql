WITH paused AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY player_id ORDER BY event_timestamp) AS before_at
  FROM attributed_events
),
started AS (
  SELECT
    *,
    max(if(event_timestamp <= before_at + INTERVAL 30 MINUTES, NULL, event_timestamp))
      OVER (PARTITION BY player_id ORDER BY event_timestamp) AS session_start
  FROM paused
)
SELECT
  player_id,
  session_start,
  max(event_timestamp) AS session_end,
  count(*) AS event_count,
  count(*) FILTER (event_kind = 'gem_purchases') AS purchase_count,
  coalesce(sum(cents), 0) / 100 AS revenue_usd
FROM started
GROUP BY ALL
