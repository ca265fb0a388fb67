WITH players AS (
  SELECT min(event_timestamp::DATE) AS cohort_date, list(DISTINCT event_timestamp::DATE) AS dates
  FROM every_event
  WHERE player_id IS NOT NULL
  GROUP BY player_id
)
SELECT
  cohort_date,
  count(*) AS cohort_size,
  count(*) FILTER (list_contains(dates, cohort_date + 1)) AS retained_d1,
  count(*) FILTER (list_contains(dates, cohort_date + 7)) AS retained_d7,
  count(*) FILTER (list_contains(dates, cohort_date + 10)) AS retained_d10,
  count(*) FILTER (list_contains(dates, cohort_date + 30)) AS retained_d30,
  ((20000 * retained_d1 + cohort_size) // (2 * cohort_size)) / 100 AS d1_retention_pct,
  ((20000 * retained_d7 + cohort_size) // (2 * cohort_size)) / 100 AS d7_retention_pct,
  ((20000 * retained_d10 + cohort_size) // (2 * cohort_size)) / 100 AS d10_retention_pct,
  ((20000 * retained_d30 + cohort_size) // (2 * cohort_size)) / 100 AS d30_retention_pct
FROM players
GROUP BY cohort_date
