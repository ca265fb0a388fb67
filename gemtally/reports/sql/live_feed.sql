SELECT (row_number() OVER (ORDER BY event_timestamp DESC, player_id, event_type, summary))::INT AS feed_rank, *
FROM event_summaries
QUALIFY feed_rank <= 50
