SELECT (row_number() OVER (ORDER BY card_id))::INT AS list_position, card_id
FROM (SELECT DISTINCT card_id FROM gold_card_economy WHERE card_id IS NOT NULL)
