SELECT
  table_name,
  (
    SELECT make_timestamp(epoch_us(max(refreshed_at)))
    FROM refresh_log
    WHERE succeeded AND table_name = listed.table_name
  ) AS last_refreshed_at,
  count(kafka_offset) AS pending_messages,
  min(sent_at) AS oldest_pending_at,
  CASE
    WHEN pending_messages = 0 OR oldest_pending_at > TIMESTAMP '2025-03-17' THEN 0
    ELSE epoch_ms(TIMESTAMP '2025-03-17') - epoch_ms(oldest_pending_at)
  END AS lag_ms,
  target AS target_lag_minutes,
  CASE
    WHEN table_name NOT IN (SELECT table_name FROM refresh_log WHERE succeeded) THEN 'never_refreshed'
    WHEN lag_ms <= 60000 * target THEN 'fresh'
    ELSE 'stale'
  END AS status
FROM (SELECT DISTINCT table_name, target FROM table_sources) AS listed LEFT JOIN unlogged_messages USING (table_name)
GROUP BY table_name, target
