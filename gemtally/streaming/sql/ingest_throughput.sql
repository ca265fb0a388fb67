WITH windows AS (
  SELECT time_bucket(INTERVAL 10 SECONDS, sent_at) AS window_start, count(*) AS messages
  FROM subscribed_records
  GROUP BY ALL
)
SELECT
  *,
  (sum(messages) OVER (ORDER BY window_start))::BIGINT AS running_total,
  running_total / (epoch(window_start) - epoch(min(window_start) OVER ()) + 10) AS events_per_second
FROM windows
