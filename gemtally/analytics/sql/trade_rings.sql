WITH links AS (
  SELECT player_id AS giver, counterparty_player_id AS taker, count(*) AS n FROM linking_trades GROUP BY ALL
)
SELECT
  ab.giver AS player_a, bc.giver AS player_b, ca.giver AS player_c,
  ab.n AS trades_ab, bc.n AS trades_bc, ca.n AS trades_ca
FROM links AS ab
JOIN links AS bc ON bc.giver = ab.taker
JOIN links AS ca ON ca.giver = bc.taker AND ca.taker = ab.giver
WHERE ab.giver < bc.giver AND ab.giver < ca.giver
