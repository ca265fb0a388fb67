WITH players AS (
  SELECT
    min(event_timestamp) AS began_at,
    min(event_timestamp) FILTER (event_kind = 'chest_openings') AS chest_at,
    list(event_timestamp) FILTER (event_kind = 'card_upgrades') AS upgrades,
    list(event_timestamp) FILTER (event_kind = 'gem_purchases') AS purchases
  FROM attributed_events
  GROUP BY player_id
),
upgraders AS (SELECT *, list_min([t FOR t IN upgrades IF t >= chest_at]) AS upgrade_at FROM players),
buyers AS (SELECT *, list_min([t FOR t IN purchases IF t >= upgrade_at]) AS purchase_at FROM upgraders)
SELECT
  date_trunc('week', began_at)::DATE AS cohort_week,
  count(*) AS players,
  count(chest_at) AS opened_chest,
  count(upgrade_at) AS upgraded,
  count(purchase_at) AS purchased,
  count(*) FILTER (list_max(purchases) > purchase_at) AS repurchased,
  median(epoch_ms(purchase_at) - epoch_ms(began_at)) / 3600000 AS median_hours_to_purchase
FROM buyers
GROUP BY ALL
