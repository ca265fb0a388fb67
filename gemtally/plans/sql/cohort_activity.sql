SELECT DISTINCT
  player_id,
  first_seen_at::DATE AS cohort_date,
  event_timestamp::DATE AS activity_date,
  (activity_date - cohort_date)::INT AS day_number
FROM every_event
JOIN silver_player_profiles USING (player_id)
