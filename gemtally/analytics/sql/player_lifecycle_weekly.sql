WITH players AS (
  SELECT list(DISTINCT date_trunc('week', day)::DATE) AS weeks FROM attributed_events GROUP BY player_id
),
standing AS (
  SELECT
    week_start,
    list_contains(weeks, week_start) AS is_here,
    list_contains(weeks, week_start - 7) AS was_here,
    list_min(weeks) = week_start AS is_new
  FROM (SELECT DISTINCT unnest(weeks) AS week_start FROM players)
  JOIN players ON list_min(weeks) <= week_start
)
SELECT
  week_start,
  count(*) FILTER (is_here) AS active_players,
  count(*) FILTER (is_new) AS new_players,
  count(*) FILTER (is_here AND was_here) AS retained_players,
  count(*) FILTER (is_here AND NOT was_here AND NOT is_new) AS returned_players,
  count(*) FILTER (was_here AND NOT is_here) AS lapsed_players
FROM standing
GROUP BY ALL
