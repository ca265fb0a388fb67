SELECT card_id, event_timestamp::DATE AS activity_date, sum(quantity)::BIGINT AS chest_supply
FROM silver_chest_cards_flattened
GROUP BY ALL
