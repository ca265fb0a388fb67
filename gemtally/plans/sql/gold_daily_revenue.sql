-- Ratios are rounded in whole numbers: (2a + b) // 2b is a / b with halves rounded up.
WITH marked AS (
  SELECT *, event_kind = 'gem_purchases' AND event_timestamp IS NOT NULL AS sold FROM every_event
),
dates AS (
  SELECT
    event_timestamp::DATE AS activity_date,
    count(DISTINCT player_id) AS dau,
    coalesce(sum(cents) FILTER (sold), 0) AS takings,
    count(*) FILTER (sold) AS total_transactions,
    count(DISTINCT player_id) FILTER (sold) AS paying_users
  FROM marked
  GROUP BY ALL
)
SELECT
  activity_date,
  dau,
  takings / 100 AS total_revenue,
  total_transactions,
  paying_users,
  if(dau = 0, 0, sign(takings) * ((200 * abs(takings) + dau) // (2 * dau))) / 10000 AS arpdau,
  if(dau = 0, 0, (20000 * paying_users + dau) // (2 * dau)) / 100 AS conversion_rate_pct
FROM dates
