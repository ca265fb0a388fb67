SELECT
  grouping(platform, payment_method, gem_package_id)::INT AS total_level,
  platform,
  payment_method,
  gem_package_id,
  count(*) AS transactions,
  count(DISTINCT player_id) AS buyers,
  coalesce(sum(usd_price::DECIMAL(15, 2)), 0)::DOUBLE AS revenue_usd,
  coalesce(sum(gem_amount), 0)::BIGINT AS gems_sold
FROM silver_gem_purchases
GROUP BY CUBE (platform, payment_method, gem_package_id)
HAVING transactions > 0
