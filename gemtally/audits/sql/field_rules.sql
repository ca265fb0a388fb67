-- The fields of the events; those without a kind belong to all four.
SELECT * FROM (VALUES
  (NULL, 'event_id', 'text', true, NULL, NULL),
  (NULL, 'event_timestamp', 'time', true, NULL, NULL),
  (NULL, 'player_id', 'text', true, NULL, NULL),
  (NULL, 'session_id', 'text', true, NULL, NULL),
  (NULL, 'platform', 'text', true, ['IOS', 'ANDROID', 'PC'], NULL),
  (NULL, 'app_version', 'text', true, NULL, NULL),
  ('gem_purchases', 'gem_package_id', 'text', true, NULL, NULL),
  ('gem_purchases', 'gem_amount', 'int', true, NULL, NULL),
  ('gem_purchases', 'usd_price', 'money', true, NULL, NULL),
  ('gem_purchases', 'payment_method', 'text', true, ['APPLE_IAP', 'GOOGLE_PLAY', 'CREDIT_CARD', 'PAYPAL'], NULL),
  ('gem_purchases', 'is_first_purchase', 'flag', true, NULL, NULL),
  ('gem_purchases', 'promotion_id', 'text', false, NULL, NULL),
  ('card_upgrades', 'card_id', 'text', true, NULL, NULL),
  ('card_upgrades', 'card_rarity', 'text', true, ['COMMON', 'RARE', 'EPIC', 'LEGENDARY', 'CHAMPION'], NULL),
  ('card_upgrades', 'previous_level', 'int', true, NULL, [1, 14]),
  ('card_upgrades', 'new_level', 'int', true, NULL, [2, 15]),
  ('card_upgrades', 'gold_cost', 'int', true, NULL, NULL),
  ('card_upgrades', 'cards_consumed', 'int', true, NULL, NULL),
  ('card_upgrades', 'upgrade_source', 'text', true, ['MANUAL', 'AUTO_UPGRADE', 'MAGIC_ITEM'], NULL),
  ('chest_openings', 'chest_type', 'text', true,
    ['SILVER', 'GOLD', 'GIANT', 'MAGICAL', 'LEGENDARY', 'MEGA_LIGHTNING', 'ROYAL_WILD'], NULL),
  ('chest_openings', 'chest_source', 'text', true,
    ['BATTLE_REWARD', 'SHOP_PURCHASE', 'CHALLENGE_REWARD', 'PASS_ROYALE', 'CLAN_WAR'], NULL),
  ('chest_openings', 'cards_received', 'list', true, NULL, NULL),
  ('chest_openings', 'gold_received', 'int', true, NULL, NULL),
  ('chest_openings', 'gems_received', 'int', true, NULL, NULL),
  ('chest_openings', 'contained_legendary', 'flag', true, NULL, NULL),
  ('chest_openings', 'queue_position', 'int', false, NULL, NULL),
  ('chest_openings', 'cards_received.card_id', 'text', true, NULL, NULL),
  ('chest_openings', 'cards_received.card_rarity', 'text', true,
    ['COMMON', 'RARE', 'EPIC', 'LEGENDARY', 'CHAMPION'], NULL),
  ('chest_openings', 'cards_received.quantity', 'int', true, NULL, NULL),
  ('player_trades', 'trade_id', 'text', true, NULL, NULL),
  ('player_trades', 'trade_type', 'text', true, ['CLAN_TRADE', 'GLOBAL_TRADE'], NULL),
  ('player_trades', 'offered_card_id', 'text', true, NULL, NULL),
  ('player_trades', 'offered_card_rarity', 'text', true, ['COMMON', 'RARE', 'EPIC', 'LEGENDARY', 'CHAMPION'], NULL),
  ('player_trades', 'offered_card_quantity', 'int', true, NULL, NULL),
  ('player_trades', 'requested_card_id', 'text', true, NULL, NULL),
  ('player_trades', 'requested_card_rarity', 'text', true, ['COMMON', 'RARE', 'EPIC', 'LEGENDARY', 'CHAMPION'], NULL),
  ('player_trades', 'requested_card_quantity', 'int', true, NULL, NULL),
  ('player_trades', 'trade_status', 'text', true, ['POSTED', 'COMPLETED', 'CANCELLED', 'EXPIRED'], NULL),
  ('player_trades', 'counterparty_player_id', 'text', false, NULL, NULL),
  ('player_trades', 'trade_token_used', 'flag', true, NULL, NULL)
) AS rules (of_kind, field_name, field_type, required, symbols, bounds)
