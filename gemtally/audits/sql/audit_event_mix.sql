SELECT
  event_kind,
  count(kafka_offset) AS event_count,
  100 * count(kafka_offset) / nullif(sum(count(kafka_offset)) OVER (), 0) AS observed_pct,
  expected_pct
FROM (
  VALUES ('chest_openings', 35), ('card_upgrades', 25), ('gem_purchases', 25), ('player_trades', 15)
) AS mix (event_kind, expected_pct)
LEFT JOIN every_event USING (event_kind)
GROUP BY event_kind, expected_pct
