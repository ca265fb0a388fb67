WITH lives AS (
  SELECT first_purchase_at, (coalesce(first_purchase_at, last_seen_at)::DATE - first_seen_at::DATE)::INT AS days
  FROM silver_player_profiles
  WHERE player_id IS NOT NULL AND first_seen_at IS NOT NULL
),
steps AS (
  SELECT day_number, count(*) AS players_at_risk, count(first_purchase_at) FILTER (days = day_number) AS first_purchases
  FROM (SELECT DISTINCT days AS day_number FROM lives)
  JOIN lives ON days >= day_number
  GROUP BY day_number
)
SELECT *, 100 * (1 - product(1 - first_purchases / players_at_risk) OVER (ORDER BY day_number)) AS converted_pct
FROM steps
