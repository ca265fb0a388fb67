-- Each published table with its target lag, once per kind of event that it reads.
SELECT
  table_name,
  target,
  unnest(coalesce(kinds, ['gem_purchases', 'card_upgrades', 'chest_openings', 'player_trades'])) AS event_kind
FROM (
  VALUES
    ('silver_gem_purchases', 5, ['gem_purchases']),
    ('silver_card_upgrades', 5, ['card_upgrades']),
    ('silver_chest_openings', 5, ['chest_openings']),
    ('silver_player_trades', 5, ['player_trades']),
    ('silver_chest_cards_flattened', 10, ['chest_openings']),
    ('silver_player_profiles', 10, NULL),
    ('gold_daily_revenue', 10, NULL),
    ('gold_retention_cohorts', 10, NULL),
    ('gold_ltv_by_segment', 10, NULL),
    ('gold_card_economy', 10, ['card_upgrades', 'chest_openings', 'player_trades']),
    ('gold_spending_distribution', 10, ['gem_purchases'])
) AS listed(table_name, target, kinds)
