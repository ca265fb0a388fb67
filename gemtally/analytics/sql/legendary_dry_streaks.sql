WITH opened AS (
  SELECT *, coalesce(len([card FOR card IN cards_received_raw IF card.card_rarity = 'LEGENDARY']) > 0, false) AS lucky
  FROM attributed_events
  WHERE event_kind = 'chest_openings'
),
counted AS (
  SELECT *, sum(lucky::INT) OVER (PARTITION BY player_id ORDER BY event_timestamp, event_id NULLS FIRST) AS luck
  FROM opened
),
runs AS (
  SELECT player_id, luck, count(*) AS n, count(*) FILTER (NOT lucky) AS dry FROM counted GROUP BY ALL
)
SELECT
  player_id,
  sum(n)::BIGINT AS chests,
  max(luck)::BIGINT AS lucky_chests,
  max(dry) AS longest_dry_streak,
  arg_max(dry, luck) AS current_dry_streak
FROM runs
GROUP BY ALL
