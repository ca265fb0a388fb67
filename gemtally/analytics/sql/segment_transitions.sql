WITH running AS (
  SELECT
    player_id,
    row_number() OVER history AS purchase_number,
    event_timestamp AS changed_at,
    sum(coalesce(cents, 0)) OVER history AS spent,
    CASE WHEN spent > 50000 THEN 'WHALE' WHEN spent > 5000 THEN 'DOLPHIN'
      WHEN spent > 100 THEN 'MINNOW' ELSE 'FREE_TO_PLAY' END AS to_segment
  FROM attributed_events
  WHERE event_kind = 'gem_purchases'
  WINDOW history AS (PARTITION BY player_id ORDER BY event_timestamp, event_id NULLS FIRST)
),
moves AS (
  SELECT *, lag(to_segment, 1, 'FREE_TO_PLAY') OVER (PARTITION BY player_id ORDER BY purchase_number) AS from_segment
  FROM running
)
SELECT
  player_id,
  purchase_number,
  changed_at,
  lead(changed_at) OVER (PARTITION BY player_id ORDER BY purchase_number) AS valid_until,
  from_segment,
  to_segment,
  spent / 100 AS spend_after_usd
FROM moves
WHERE from_segment != to_segment
