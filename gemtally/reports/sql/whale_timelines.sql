-- The readable events of every player who is a whale by now.
SELECT event_timestamp, player_id, event_type, summary
FROM event_summaries
JOIN silver_player_profiles USING (player_id)
WHERE player_segment = 'WHALE'
