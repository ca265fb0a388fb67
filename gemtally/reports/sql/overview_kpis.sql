SELECT
  activity_date, dau, total_revenue, arpdau, conversion_rate_pct,
  (SELECT sum(row_count)::BIGINT FROM bronze_row_counts) AS bronze_events
FROM gold_daily_revenue
WHERE activity_date = (SELECT max(activity_date) FROM gold_daily_revenue)
