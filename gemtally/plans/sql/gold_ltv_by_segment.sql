WITH segments AS (
  SELECT
    player_segment,
    count(*) AS n,
    sum(round(total_spend_usd * 100)::BIGINT) AS takings,
    (2 * median(round(total_spend_usd * 100)))::BIGINT AS middle_two,
    max(total_spend_usd) AS most,
    sum(active_days) AS days,
    sum(total_purchases) AS sales
  FROM silver_player_profiles
  GROUP BY ALL
)
SELECT
  player_segment,
  n AS player_count,
  sign(takings) * ((2 * abs(takings) + n) // (2 * n)) / 100 AS avg_ltv,
  sign(middle_two) * ((abs(middle_two) + 1) // 2) / 100 AS median_ltv,
  most AS max_ltv,
  takings / 100 AS total_revenue,
  ((20 * days + n) // (2 * n)) / 10 AS avg_active_days,
  ((20 * sales + n) // (2 * n)) / 10 AS avg_purchases,
  if(sales = 0, 0, sign(takings) * ((2 * abs(takings) + sales) // (2 * sales))) / 100 AS avg_revenue_per_transaction
FROM segments
