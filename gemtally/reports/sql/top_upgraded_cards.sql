SELECT (row_number() OVER (ORDER BY upgrade_count DESC, card_id))::INT AS card_rank, *
FROM (SELECT card_id, sum(upgrade_count)::BIGINT AS upgrade_count FROM gold_card_economy GROUP BY ALL)
WHERE card_id IS NOT NULL
QUALIFY card_rank <= 10
