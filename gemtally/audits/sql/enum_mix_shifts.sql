WITH counts AS (
  SELECT
    event_kind,
    field_name,
    date_trunc('week', event_timestamp)::DATE AS week,
    list_position(symbols, to_json(event) ->> field_name) AS symbol,
    count(*) AS n
  FROM every_event AS event
  JOIN field_rules ON coalesce(of_kind, event_kind) = event_kind
  WHERE event_timestamp IS NOT NULL AND symbols IS NOT NULL AND NOT contains(field_name, '.')
  GROUP BY ALL
),
sides AS (
  SELECT
    event_kind,
    field_name,
    week_start,
    symbol,
    sum(if(week = week_start, n, 0)) AS present,
    sum(if(week < week_start, n, 0)) AS past
  FROM (SELECT DISTINCT event_kind, week AS week_start FROM counts)
  JOIN counts USING (event_kind)
  GROUP BY ALL
),
gaps AS (
  SELECT *, abs(present / sum(present) OVER cell - past / nullif(sum(past) OVER cell, 0)) AS gap
  FROM sides
  WINDOW cell AS (PARTITION BY event_kind, field_name, week_start)
)
SELECT event_kind, field_name, week_start, sum(present)::BIGINT AS events, round(50 * sum(gap), 6) AS shift_pct
FROM gaps
GROUP BY ALL
