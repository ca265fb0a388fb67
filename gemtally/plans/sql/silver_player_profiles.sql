WITH marked AS (
  SELECT *, event_kind = 'gem_purchases' AND player_id IS NOT NULL AS bought FROM every_event
)
SELECT
  player_id,
  min(event_timestamp) AS first_seen_at,
  max(event_timestamp) AS last_seen_at,
  count(DISTINCT event_timestamp::DATE) AS active_days,
  coalesce(sum(cents) FILTER (bought), 0) / 100 AS total_spend_usd,
  count(*) FILTER (bought) AS total_purchases,
  min(event_timestamp) FILTER (bought) AS first_purchase_at,
  max(event_timestamp) FILTER (bought) AS last_purchase_at,
  CASE WHEN sum(cents) FILTER (bought) > 50000 THEN 'WHALE' WHEN sum(cents) FILTER (bought) > 5000 THEN 'DOLPHIN'
    WHEN sum(cents) FILTER (bought) > 100 THEN 'MINNOW' ELSE 'FREE_TO_PLAY' END AS player_segment,
  (last_seen_at::DATE - first_seen_at::DATE)::INT AS account_age_days
FROM marked
GROUP BY player_id
