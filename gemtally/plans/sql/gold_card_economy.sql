-- An entry with a null card or date is kept apart from the entries of the other two sources.
WITH entries AS (
  SELECT *, if(card_id IS NULL OR activity_date IS NULL, origin, '') AS apart
  FROM (
    SELECT 'upgrade' AS origin, card_id, event_timestamp::DATE AS activity_date, card_rarity, gold_cost
    FROM silver_card_upgrades
    UNION ALL BY NAME
    SELECT 'trade' AS origin, requested_card_id AS card_id, event_timestamp::DATE AS activity_date, trade_status
    FROM silver_player_trades
    UNION ALL BY NAME
    SELECT 'drop' AS origin, card_id, event_timestamp::DATE AS activity_date, quantity
    FROM silver_chest_cards_flattened
  )
),
card_days AS (
  SELECT
    card_id,
    activity_date,
    count(*) FILTER (origin = 'trade') AS asked,
    count(*) FILTER (trade_status = 'COMPLETED') AS granted,
    coalesce(sum(quantity), 0)::BIGINT AS found,
    apart
  FROM entries
  GROUP BY ALL
)
SELECT
  whole.card_id,
  whole.activity_date,
  step.card_rarity,
  count(step.origin) AS upgrade_count,
  coalesce(sum(step.gold_cost), 0)::BIGINT AS total_gold_spent,
  coalesce(avg(step.gold_cost), 0) AS avg_gold_cost,
  asked AS trade_demand,
  granted AS trades_completed,
  found AS chest_supply,
  if(found > 0, ((2000 * asked + found) // (2 * found)) / 1000, NULL) AS demand_supply_ratio
FROM card_days AS whole
LEFT JOIN entries AS step
  ON step.origin = 'upgrade'
  AND step.apart = whole.apart
  AND step.card_id IS NOT DISTINCT FROM whole.card_id
  AND step.activity_date IS NOT DISTINCT FROM whole.activity_date
GROUP BY whole.card_id, whole.activity_date, whole.apart, step.card_rarity, asked, granted, found
