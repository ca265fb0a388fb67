"""Schema definitions for the four game event kinds: topics, fields and allowed values.

Payload parsing, the silver schemas, the field audit and pre-publish validation are all generated
from these declarations, so new fields only need to be added here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from enum import Enum

# Default cutoff date for jobs that split history into before and after periods.
DEFAULT_CUT_OFF = date(2025, 3, 3)


class FieldType(Enum):
    """The logical data type of a payload field."""

    TEXT = "text"
    INT = "int"
    LONG = "long"
    TIME = "epoch milliseconds"
    MONEY = "dollars"
    FLAG = "flag"
    LIST = "list of records"


_COLUMN_TYPES = {
    FieldType.TEXT: "STRING",
    FieldType.INT: "INT",
    FieldType.LONG: "BIGINT",
    FieldType.TIME: "TIMESTAMP_NTZ",
    FieldType.MONEY: "DOUBLE",
    FieldType.FLAG: "BOOLEAN",
}


@dataclass(frozen=True)
class Field:
    """A JSON field and its validation constraints."""

    name: str
    type: FieldType = FieldType.TEXT
    required: bool = True
    symbols: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    items: tuple[Field, ...] = ()
    renamed: str | None = None

    @property
    def column(self) -> str:
        """The name of the typed column that holds this field."""
        return self.renamed or self.name

    @property
    def column_type(self) -> str:
        """The Spark SQL type of this field's column."""
        if self.type is FieldType.LIST:
            struct_fields = ", ".join(
                f"{item.column}: {item.column_type}" for item in self.items
            )
            return f"ARRAY<STRUCT<{struct_fields}>>"
        return _COLUMN_TYPES[self.type]


# Allowed values of the enum fields, as sent by game clients.
PLATFORMS = ("IOS", "ANDROID", "PC")
PAYMENT_METHODS = ("APPLE_IAP", "GOOGLE_PLAY", "CREDIT_CARD", "PAYPAL")
RARITIES = ("COMMON", "RARE", "EPIC", "LEGENDARY", "CHAMPION")
UPGRADE_SOURCES = ("MANUAL", "AUTO_UPGRADE", "MAGIC_ITEM")
CHEST_TYPES = (
    "SILVER",
    "GOLD",
    "GIANT",
    "MAGICAL",
    "LEGENDARY",
    "MEGA_LIGHTNING",
    "ROYAL_WILD",
)
CHEST_SOURCES = (
    "BATTLE_REWARD",
    "SHOP_PURCHASE",
    "CHALLENGE_REWARD",
    "PASS_ROYALE",
    "CLAN_WAR",
)
TRADE_TYPES = ("CLAN_TRADE", "GLOBAL_TRADE")
TRADE_STATUSES = ("POSTED", "COMPLETED", "CANCELLED", "EXPIRED")

HEADER_FIELDS = (
    Field("event_id"),
    Field("event_timestamp", FieldType.TIME),
    Field("player_id"),
    Field("session_id"),
    Field("platform", symbols=PLATFORMS),
    Field("app_version"),
)

# Kafka offset, partition and send time of a delivery; read from the raw row's metadata rather than its payload.
LINEAGE_FIELDS = (
    Field("offset", FieldType.LONG, renamed="kafka_offset"),
    Field("partition", FieldType.INT, renamed="kafka_partition"),
    Field("CreateTime", FieldType.TIME, required=False, renamed="kafka_ingested_at"),
)
LINEAGE_COLUMNS = tuple(field.column for field in LINEAGE_FIELDS)

CARD_DROP_FIELDS = (
    Field("card_id"),
    Field("card_rarity", symbols=RARITIES),
    Field("quantity", FieldType.INT),
)

TOPIC_PREFIX = "game.events."
RAW_PREFIX = "raw_"


@dataclass(frozen=True)
class EventKind:
    """The definition of one event stream, from its Kafka topic to its silver table."""

    name: str
    body: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        """All payload fields: the common header followed by the body."""
        return HEADER_FIELDS + self.body

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the typed columns parsed from the payload."""
        return tuple(field.column for field in self.fields)

    @property
    def topic(self) -> str:
        """The Kafka topic for this event kind."""
        return TOPIC_PREFIX + self.name

    @property
    def raw_table(self) -> str:
        """The raw landing table for this event kind."""
        return RAW_PREFIX + self.name


PURCHASES = EventKind(
    "gem_purchases",
    (
        Field("gem_package_id"),
        Field("gem_amount", FieldType.INT),
        Field("usd_price", FieldType.MONEY),
        Field("payment_method", symbols=PAYMENT_METHODS),
        Field("is_first_purchase", FieldType.FLAG),
        Field("promotion_id", required=False),
    ),
)

UPGRADES = EventKind(
    "card_upgrades",
    (
        Field("card_id"),
        Field("card_rarity", symbols=RARITIES),
        Field("previous_level", FieldType.INT, bounds=(1, 14)),
        Field("new_level", FieldType.INT, bounds=(2, 15)),
        Field("gold_cost", FieldType.INT),
        Field("cards_consumed", FieldType.INT),
        Field("upgrade_source", symbols=UPGRADE_SOURCES),
    ),
)

CHESTS = EventKind(
    "chest_openings",
    (
        Field("chest_type", symbols=CHEST_TYPES),
        Field("chest_source", symbols=CHEST_SOURCES),
        Field(
            "cards_received",
            FieldType.LIST,
            items=CARD_DROP_FIELDS,
            renamed="cards_received_raw",
        ),
        Field("gold_received", FieldType.INT),
        Field("gems_received", FieldType.INT),
        Field("contained_legendary", FieldType.FLAG),
        Field("queue_position", FieldType.INT, required=False),
    ),
)

TRADES = EventKind(
    "player_trades",
    (
        Field("trade_id"),
        Field("trade_type", symbols=TRADE_TYPES),
        Field("offered_card_id"),
        Field("offered_card_rarity", symbols=RARITIES),
        Field("offered_card_quantity", FieldType.INT),
        Field("requested_card_id"),
        Field("requested_card_rarity", symbols=RARITIES),
        Field("requested_card_quantity", FieldType.INT),
        Field("trade_status", symbols=TRADE_STATUSES),
        Field("counterparty_player_id", required=False),
        Field("trade_token_used", FieldType.FLAG),
    ),
)

EVENT_KINDS = (PURCHASES, UPGRADES, CHESTS, TRADES)
EVENT_KINDS_BY_NAME = {kind.name: kind for kind in EVENT_KINDS}
FIELDS_BY_COLUMN = {
    field.column: field
    for kind in EVENT_KINDS
    for field in kind.fields + LINEAGE_FIELDS
}


@dataclass(frozen=True)
class EventSelection:
    """The event kinds and columns to read.

    The result is one DataFrame with ``event_kind`` followed by ``columns``; a column is null for kinds that do
    not define it. Declaring the columns up front lets the JSON reader skip the rest of each payload.
    """

    kinds: tuple[EventKind, ...]
    columns: tuple[str, ...]
    # The result includes at least these fields for each card drop in ``cards_received_raw``.
    drop_fields: tuple[str, ...] = tuple(field.name for field in CARD_DROP_FIELDS)

    def including(self, *columns: str) -> EventSelection:
        """Return a copy of this selection with additional columns."""
        return replace(self, columns=tuple(dict.fromkeys(self.columns + columns)))
