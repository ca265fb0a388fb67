WITH odds AS (
  SELECT *, weight_pct / sum(weight_pct) OVER (PARTITION BY chest_type) AS chance FROM drop_rates WHERE weight_pct > 0
),
weeks AS (
  SELECT chest_type, date_trunc('week', event_timestamp)::DATE AS week_start, list(card_rarity) AS seen
  FROM silver_chest_cards_flattened
  WHERE event_timestamp IS NOT NULL
  GROUP BY ALL
),
cells AS (
  SELECT
    chest_type,
    week_start,
    len(seen) AS drops,
    len([rarity FOR rarity IN seen IF rarity = card_rarity]) AS observed,
    chance * nullif(sum(observed) OVER (PARTITION BY chest_type, week_start), 0) AS expected
  FROM weeks JOIN odds USING (chest_type)
),
tests AS (
  SELECT
    chest_type,
    week_start,
    drops,
    (drops - sum(observed))::BIGINT AS impossible_drops,
    sum((observed - expected) ** 2 / expected) AS chi_square,
    (count(*) - 1)::INT AS k
  FROM cells
  GROUP BY chest_type, week_start, drops
)
SELECT
  * REPLACE (round(chi_square, 6) AS chi_square) RENAME (k AS degrees_of_freedom),
  if(k > 0, round((cbrt(chi_square / k) - 1 + 2 / (9 * k)) / sqrt(2 / (9 * k)), 2), NULL) AS z_score
FROM tests
