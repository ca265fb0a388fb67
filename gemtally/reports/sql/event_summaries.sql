SELECT
  event_timestamp,
  player_id,
  CASE event_kind
    WHEN 'gem_purchases' THEN 'Gem purchase'
    WHEN 'card_upgrades' THEN 'Card upgrade'
    WHEN 'chest_openings' THEN 'Chest opening'
    WHEN 'player_trades' THEN 'Trade'
  END AS event_type,
  CASE event_kind
    WHEN 'gem_purchases' THEN format('Bought {} gems for ${:.2f}', gem_amount, usd_price)
    WHEN 'card_upgrades' THEN format('Upgraded {} to level {}', card_id, new_level)
    WHEN 'chest_openings' THEN format('Opened {} chest ({})', chest_type, chest_source)
    WHEN 'player_trades' THEN format('{}: offered {} for {}', trade_status, offered_card_id, requested_card_id)
  END AS summary
FROM every_event
WHERE event_timestamp IS NOT NULL
