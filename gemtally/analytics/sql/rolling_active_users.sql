SELECT
  activity_date,
  count(DISTINCT player_id) FILTER (day = activity_date) AS dau,
  count(DISTINCT player_id) FILTER (day > activity_date - 7) AS wau,
  count(DISTINCT player_id) AS mau,
  100 * dau / mau AS stickiness_pct
FROM (SELECT DISTINCT day AS activity_date FROM attributed_events)
JOIN attributed_events ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
