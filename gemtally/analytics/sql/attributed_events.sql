-- The events that have both a player and a time.
SELECT *, event_timestamp::DATE AS day FROM every_event WHERE player_id IS NOT NULL AND event_timestamp IS NOT NULL
