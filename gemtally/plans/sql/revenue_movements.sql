-- Each refresh against the one before it, from the whole tables rather than from their changes.
WITH purchases AS (
  SELECT refresh_number, event_id, event_timestamp::DATE AS revenue_date, coalesce(round(usd_price * 100), 0) AS cents
  FROM staged_events
  WHERE event_kind = 'gem_purchases'
),
sides AS (
  SELECT has.refresh_number, has.revenue_date, 1 AS sign, has.cents, had.cents IS NULL AS is_new
  FROM purchases AS has
  LEFT JOIN purchases AS had
    ON had.refresh_number = has.refresh_number - 1 AND had.event_id IS NOT DISTINCT FROM has.event_id
  WHERE has.refresh_number > 0
  UNION ALL
  SELECT refresh_number + 1, revenue_date, -1, -cents, false FROM purchases WHERE refresh_number < 2
)
SELECT
  refresh_number,
  revenue_date,
  sum(sign)::BIGINT AS transactions_change,
  sum(cents) / 100 AS revenue_change_usd,
  count(*) FILTER (is_new) AS new_purchases,
  sum(if(is_new, cents, 0)) / 100 AS new_usd,
  sum(if(is_new, 0, cents)) / 100 AS corrected_usd
FROM sides
GROUP BY ALL
HAVING new_purchases > 0 OR transactions_change != 0 OR corrected_usd != 0
