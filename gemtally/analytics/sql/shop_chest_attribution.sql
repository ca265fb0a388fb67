SELECT DISTINCT ON (chest.event_id)
  chest.event_id AS chest_event_id,
  chest.player_id,
  chest.event_timestamp AS opened_at,
  sale.event_id AS purchase_event_id,
  sale.gem_package_id,
  epoch_ms(chest.event_timestamp) - epoch_ms(sale.event_timestamp) AS delay_ms
FROM attributed_events AS chest
LEFT JOIN silver_gem_purchases AS sale
  ON sale.player_id = chest.player_id
  AND sale.event_timestamp BETWEEN chest.event_timestamp - INTERVAL 30 MINUTES AND chest.event_timestamp
WHERE chest.chest_source = 'SHOP_PURCHASE'
ORDER BY chest.event_id, sale.event_timestamp DESC, sale.event_id DESC NULLS LAST
