WITH both_ways (card_a, a, card_b, b) AS (
  SELECT offered_card_id, offered_card_quantity, requested_card_id, requested_card_quantity FROM card_swaps
  UNION ALL
  SELECT requested_card_id, requested_card_quantity, offered_card_id, offered_card_quantity FROM card_swaps
)
SELECT
  card_a,
  card_b,
  count(*) AS trade_count,
  sum(a)::BIGINT AS quantity_a,
  sum(b)::BIGINT AS quantity_b,
  median(b / a) AS median_rate
FROM both_ways
WHERE card_a < card_b
GROUP BY ALL
