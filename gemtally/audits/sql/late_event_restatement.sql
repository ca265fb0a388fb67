SELECT
  player_id,
  was.first_seen_at::DATE AS old_cohort_date,
  has.first_seen_at::DATE AS new_cohort_date,
  was.player_segment AS old_segment,
  has.player_segment AS new_segment,
  if(old_segment = new_segment, 0, was.total_purchases) AS restated_purchases
FROM earlier_silver_player_profiles AS was
LEFT JOIN silver_player_profiles AS has USING (player_id)
WHERE player_id IS NOT NULL AND (old_cohort_date, old_segment) IS DISTINCT FROM (new_cohort_date, new_segment)
