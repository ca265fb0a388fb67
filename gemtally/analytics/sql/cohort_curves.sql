WITH aged AS (
  SELECT *, min(day) OVER (PARTITION BY player_id) AS cohort_date FROM attributed_events
),
sized AS (
  SELECT *, count(DISTINCT player_id) OVER (PARTITION BY cohort_date) AS cohort_size FROM aged
)
SELECT
  cohort_date,
  (day - cohort_date)::INT AS day_number,
  cohort_size,
  count(DISTINCT player_id) AS active_players,
  100 * active_players / cohort_size AS retention_pct,
  coalesce(sum(cents), 0) / 100 AS revenue_usd,
  coalesce(sum(sum(cents)) OVER (PARTITION BY cohort_date ORDER BY day), 0) / 100 / cohort_size AS cumulative_ltv
FROM sized
GROUP BY cohort_date, day, cohort_size
