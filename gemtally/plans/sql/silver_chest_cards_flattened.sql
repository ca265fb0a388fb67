SELECT event_id, event_timestamp, player_id, chest_type, chest_source, unnest(cards_received_raw, recursive := true)
FROM silver_chest_openings
