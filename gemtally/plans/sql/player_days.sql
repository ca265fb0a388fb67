SELECT
  player_id,
  event_timestamp::DATE AS activity_date,
  min(event_timestamp) AS first_seen_at,
  max(event_timestamp) AS last_seen_at,
  count(*) FILTER (event_kind = 'gem_purchases') AS purchases,
  coalesce(sum(cents), 0)::BIGINT AS spend_cents,
  min(event_timestamp) FILTER (event_kind = 'gem_purchases') AS first_purchase_at,
  max(event_timestamp) FILTER (event_kind = 'gem_purchases') AS last_purchase_at
FROM every_event
GROUP BY ALL
