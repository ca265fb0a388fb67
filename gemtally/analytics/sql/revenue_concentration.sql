WITH payers AS (
  SELECT sum(cents) AS spent FROM every_event WHERE player_id IS NOT NULL GROUP BY player_id HAVING spent > 0
),
ranked AS (
  SELECT spent, ceil(100 * row_number() OVER (ORDER BY spent DESC) / count(*) OVER ())::INT AS top_percent FROM payers
)
SELECT
  top_percent,
  count(*) AS payers,
  sum(spent) / 100 AS revenue_usd,
  min(spent) / 100 AS min_spend_usd,
  100 * sum(sum(spent)) OVER (ORDER BY top_percent) / sum(sum(spent)) OVER () AS cumulative_share_pct
FROM ranked
GROUP BY top_percent
