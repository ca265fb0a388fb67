SELECT
  activity_date,
  total_revenue,
  (
    SELECT coalesce(sum(cents), 0) / 100
    FROM every_event JOIN silver_player_profiles USING (player_id)
    WHERE player_segment = 'WHALE' AND event_timestamp::DATE = activity_date
  ) AS segment_revenue,
  (SELECT count(*) FROM typed_gem_purchases WHERE kafka_ingested_at::DATE = activity_date) AS raw_deliveries
FROM gold_daily_revenue
WHERE activity_date IS NOT NULL
