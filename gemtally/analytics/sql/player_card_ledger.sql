WITH entries AS (
  SELECT player_id, card_id, quantity AS found FROM silver_chest_cards_flattened
  UNION ALL BY NAME
  SELECT player_id, card_id, cards_consumed AS used, new_level FROM silver_card_upgrades
  UNION ALL BY NAME
  SELECT player_id, offered_card_id AS card_id, offered_card_quantity AS gave FROM linking_trades
  UNION ALL BY NAME
  SELECT player_id, requested_card_id AS card_id, requested_card_quantity AS got FROM linking_trades
  UNION ALL BY NAME
  SELECT counterparty_player_id AS player_id, offered_card_id AS card_id, offered_card_quantity AS got
  FROM linking_trades
  UNION ALL BY NAME
  SELECT counterparty_player_id AS player_id, requested_card_id AS card_id, requested_card_quantity AS gave
  FROM linking_trades
)
SELECT
  player_id,
  card_id,
  coalesce(sum(found), 0)::BIGINT AS dropped,
  coalesce(sum(got), 0)::BIGINT AS traded_in,
  coalesce(sum(gave), 0)::BIGINT AS traded_out,
  coalesce(sum(used), 0)::BIGINT AS consumed,
  dropped + traded_in - traded_out - consumed AS balance,
  max(new_level) AS top_level
FROM entries
WHERE player_id IS NOT NULL AND card_id IS NOT NULL
GROUP BY player_id, card_id
