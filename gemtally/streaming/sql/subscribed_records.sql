SELECT *, epoch_ms(epoch_ms(record_time)) AS sent_at
FROM topic_records
WHERE topic IN (
  'game.events.gem_purchases',
  'game.events.card_upgrades',
  'game.events.chest_openings',
  'game.events.player_trades'
)
