SELECT
  card_id,
  event_timestamp::DATE AS activity_date,
  card_rarity,
  count(*) AS upgrade_count,
  sum(gold_cost)::BIGINT AS total_gold_spent,
  avg(gold_cost) AS avg_gold_cost,
  avg(new_level) AS avg_level_reached
FROM silver_card_upgrades
GROUP BY ALL
