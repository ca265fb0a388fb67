WITH priced AS (
  SELECT
    event_id,
    sent.gem_amount AS gems,
    listed.gem_amount AS listed_gems,
    round(sent.usd_price * 100)::BIGINT AS cents,
    (listed.usd_price * 100)::BIGINT AS listed_cents
  FROM silver_gem_purchases AS sent
  LEFT JOIN gem_packages AS listed USING (gem_package_id)
)
SELECT event_id, 'unknown_package' AS rule_name, NULL::BIGINT AS expected_value, NULL::BIGINT AS actual_value
FROM priced WHERE listed_gems IS NULL
UNION ALL
SELECT event_id, 'gem_amount', listed_gems, gems
FROM priced WHERE listed_gems IS NOT NULL AND (gems = listed_gems) IS NOT TRUE
UNION ALL
SELECT event_id, 'usd_price', listed_cents, cents
FROM priced WHERE listed_cents IS NOT NULL AND (cents = listed_cents) IS NOT TRUE
