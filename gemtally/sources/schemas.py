"""Explicit schemas of the input tables. Schema inference is never used."""

from gemtally.model import EVENT_KINDS

RAW_SCHEMA = "record_content STRING, record_metadata STRING, record_key STRING"

SCHEMAS = {
    **{kind.raw_table: RAW_SCHEMA for kind in EVENT_KINDS},
    "topic_records": (
        "record_key BINARY, record_value BINARY, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
        "record_time TIMESTAMP_LTZ"
    ),
    "schema_versions": "schema_id BIGINT, subject STRING, schema_version INT, schema_text STRING",
    "refresh_log": (
        "table_name STRING, refreshed_at TIMESTAMP_LTZ, succeeded BOOLEAN, topic STRING, kafka_partition INT, "
        "last_offset BIGINT"
    ),
    "card_catalog": "card_id STRING, card_rarity STRING, arena_unlock INT",
    "upgrade_costs": "card_rarity STRING, previous_level INT, gold_cost INT, cards_consumed INT",
    "chest_rules": "chest_type STRING, gold_min INT, gold_max INT, drop_count INT",
    "drop_rates": "chest_type STRING, card_rarity STRING, weight_pct INT",
    "gem_packages": "gem_package_id STRING, gem_amount INT, usd_price DECIMAL(12, 2)",
}
