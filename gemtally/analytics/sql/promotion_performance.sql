WITH sales AS (
  SELECT
    *,
    event_timestamp = min(event_timestamp) OVER (PARTITION BY player_id) AS is_earliest,
    count(*) OVER (
      PARTITION BY player_id ORDER BY event_timestamp
      RANGE BETWEEN INTERVAL 1 MILLISECOND FOLLOWING AND INTERVAL 168 HOURS FOLLOWING
    ) > 0 AS is_followed
  FROM attributed_events
  WHERE event_kind = 'gem_purchases'
)
SELECT
  promotion_id,
  count(*) AS purchases,
  count(DISTINCT player_id) AS buyers,
  coalesce(sum(cents), 0) / 100 AS revenue_usd,
  count(DISTINCT player_id) FILTER (is_earliest) AS new_payers,
  count(*) FILTER (is_followed) AS followed_purchases,
  100 * followed_purchases / purchases AS follow_rate_pct
FROM sales
GROUP BY promotion_id
