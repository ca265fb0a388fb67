WITH seen AS (
  SELECT chest_type, card_rarity, count(*) AS n
  FROM silver_chest_cards_flattened
  WHERE chest_type IS NOT NULL AND card_rarity IS NOT NULL
  GROUP BY ALL
)
SELECT
  chest_type,
  card_rarity,
  coalesce(n, 0) AS observed_drops,
  100 * observed_drops / sum(n) OVER (PARTITION BY chest_type) AS observed_pct,
  weight_pct
FROM seen FULL JOIN drop_rates USING (chest_type, card_rarity)
