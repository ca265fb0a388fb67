WITH daily AS (
  SELECT requested_card_id AS card_id, event_timestamp::DATE AS activity_date, count(*) AS requests
  FROM silver_player_trades
  WHERE requested_card_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY ALL
),
baselines AS (
  SELECT today.card_id, today.activity_date, today.requests, coalesce(past.requests, 0) AS n
  FROM (SELECT *, unnest(range(1, 15))::INT AS ago FROM daily) AS today
  LEFT JOIN daily AS past ON past.card_id = today.card_id AND past.activity_date = today.activity_date - ago
)
SELECT
  card_id,
  activity_date,
  requests,
  avg(n) AS baseline_mean,
  sqrt(count(n) * sum(n * n) - sum(n) * sum(n)) / count(n) AS baseline_stddev,
  if(min(n) = max(n), NULL, (requests - baseline_mean) / baseline_stddev) AS spike_score
FROM baselines
GROUP BY card_id, activity_date, requests
