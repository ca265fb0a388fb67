WITH timed AS (
  SELECT *, epoch_ms(kafka_ingested_at) - epoch_ms(event_timestamp) AS delay FROM every_event
)
SELECT
  event_kind,
  kafka_ingested_at::DATE AS arrival_date,
  count(*) AS event_count,
  count(*) FILTER (delay < 0) AS early_events,
  count(*) FILTER (event_timestamp::DATE < kafka_ingested_at::DATE) AS backdated_events,
  list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay_ms,
  list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms,
  max(delay) AS max_delay_ms
FROM timed
WHERE delay IS NOT NULL
GROUP BY ALL
