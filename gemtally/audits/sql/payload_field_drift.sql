WITH found AS (
  SELECT
    event_kind,
    sent_at,
    unnest(json_keys(record_content)) AS name,
    unnest(json_type(record_content, '$.*')) AS held_type
  FROM raw_messages
  WHERE is_object
)
SELECT
  event_kind,
  name AS field_name,
  CASE
    WHEN held_type = 'VARCHAR' THEN 'string'
    WHEN held_type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(held_type)
    ELSE 'number'
  END AS json_type,
  count(*) AS messages,
  min(sent_at) AS first_seen_at,
  max(sent_at) AS last_seen_at,
  bool_or(known.field_name IS NOT NULL) AS is_known
FROM found
LEFT JOIN field_rules AS known
  ON known.field_name = name AND coalesce(of_kind, event_kind) = event_kind AND NOT contains(name, '.')
GROUP BY 1, 2, 3
