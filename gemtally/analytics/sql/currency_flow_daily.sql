WITH days AS (
  SELECT
    event_timestamp::DATE AS activity_date,
    coalesce(sum(gold_received), 0)::BIGINT AS gold_earned,
    coalesce(sum(gold_cost), 0)::BIGINT AS gold_spent,
    coalesce(sum(gem_amount), 0)::BIGINT AS gems_bought,
    coalesce(sum(gems_received), 0)::BIGINT AS gems_found
  FROM every_event
  WHERE event_kind != 'player_trades' AND event_timestamp IS NOT NULL
  GROUP BY ALL
)
SELECT
  activity_date,
  gold_earned,
  gold_spent,
  gold_earned - gold_spent AS net_gold,
  (sum(net_gold) OVER (ORDER BY activity_date))::BIGINT AS gold_in_circulation,
  gems_bought,
  gems_found
FROM days
