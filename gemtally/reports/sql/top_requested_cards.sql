SELECT (row_number() OVER (ORDER BY trade_demand DESC, card_id))::INT AS card_rank, *
FROM (SELECT card_id, sum(trade_demand)::BIGINT AS trade_demand FROM gold_card_economy GROUP BY ALL)
WHERE card_id IS NOT NULL
QUALIFY card_rank <= 10
