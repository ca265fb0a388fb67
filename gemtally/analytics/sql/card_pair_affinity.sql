WITH decks AS (
  SELECT *, count(*) OVER (PARTITION BY card_id) AS users
  FROM (SELECT DISTINCT player_id, card_id FROM silver_card_upgrades)
  WHERE player_id IS NOT NULL AND card_id IS NOT NULL
)
SELECT
  a.card_id AS card_a,
  b.card_id AS card_b,
  a.users AS players_a,
  b.users AS players_b,
  count(*) AS players_both,
  count(*) * (SELECT count(DISTINCT player_id) FROM decks) / (a.users * b.users) AS lift
FROM decks AS a
JOIN decks AS b ON a.player_id = b.player_id AND a.card_id < b.card_id
GROUP BY 1, 2, 3, 4
