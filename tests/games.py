"""Builders for game events and test data folders. All players, cards and malformed values are synthetic."""

from __future__ import annotations

import json
import random
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from gemtally.model import (
    CHESTS,
    EVENT_KINDS,
    PURCHASES,
    TRADES,
    UPGRADES,
    EventKind,
    Field,
    FieldType,
)
from gemtally.plans.catalog import PUBLISHED_TABLES
from gemtally.sources.registry import parse_schema, build_record_schema
from tests import avro_by_hand

MINUTE = 60_000
DAY = 24 * 60 * MINUTE

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_COLUMNS = {
    **{
        kind.raw_table: {
            "record_content": _TEXT,
            "record_metadata": _TEXT,
            "record_key": _TEXT,
        }
        for kind in EVENT_KINDS
    },
    "topic_records": {
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "topic": _TEXT,
        "kafka_partition": _INT,
        "kafka_offset": _LONG,
        "record_time": pa.timestamp("ms", "UTC"),
    },
    "schema_versions": {
        "schema_id": _LONG,
        "subject": _TEXT,
        "schema_version": _INT,
        "schema_text": _TEXT,
    },
    "refresh_log": {
        "table_name": _TEXT,
        "refreshed_at": pa.timestamp("ms", "UTC"),
        "succeeded": pa.bool_(),
        "topic": _TEXT,
        "kafka_partition": _INT,
        "last_offset": _LONG,
    },
    "card_catalog": {"card_id": _TEXT, "card_rarity": _TEXT, "arena_unlock": _INT},
    "upgrade_costs": {
        "card_rarity": _TEXT,
        "previous_level": _INT,
        "gold_cost": _INT,
        "cards_consumed": _INT,
    },
    "chest_rules": {
        "chest_type": _TEXT,
        "gold_min": _INT,
        "gold_max": _INT,
        "drop_count": _INT,
    },
    "drop_rates": {"chest_type": _TEXT, "card_rarity": _TEXT, "weight_pct": _INT},
    "gem_packages": {
        "gem_package_id": _TEXT,
        "gem_amount": _INT,
        "usd_price": pa.decimal128(12, 2),
    },
}

CARDS = {
    "ant": "COMMON",
    "bat": "COMMON",
    "cod": "RARE",
    "doe": "EPIC",
    "elk": "LEGENDARY",
    "fox": "CHAMPION",
}


def at(time: str) -> int:
    """Convert an ISO-formatted UTC timestamp to epoch milliseconds."""
    return round(datetime.fromisoformat(time).replace(tzinfo=UTC).timestamp() * 1000)


def drop(card_id: str, quantity: Any = 1) -> dict:
    return {
        "card_id": card_id,
        "card_rarity": CARDS.get(card_id, "COMMON"),
        "quantity": quantity,
    }


_VALID_BODIES = {
    PURCHASES: ("small", 100, 0.99, "PAYPAL", False, None),
    UPGRADES: ("ant", "COMMON", 1, 2, 10, 2, "MANUAL"),
    CHESTS: ("SILVER", "CLAN_WAR", [drop("ant"), drop("cod")], 50, 0, False, None),
    TRADES: (
        "t",
        "CLAN_TRADE",
        "ant",
        "COMMON",
        5,
        "cod",
        "RARE",
        1,
        "POSTED",
        None,
        False,
    ),
}


@dataclass
class Delivery:
    """A message to be written to a raw table; ``content`` can be any JSON value."""

    kind: EventKind
    content: Any
    sent: int | None = None
    partition: int = 0
    copies: int = 1
    offsets_skipped: int = 0


def make_event(
    kind: EventKind,
    event_id: Any,
    player_id: Any,
    time: Any,
    sent: str | None = None,
    **fields,
) -> Delivery:
    """Build a delivery from valid defaults and the given overrides. Times are ISO strings or epoch milliseconds."""
    header = (
        event_id,
        at(time) if isinstance(time, str) else time,
        player_id,
        "s",
        "PC",
        "1.0.0",
    )
    content = {
        field.name: value
        for field, value in zip(kind.fields, header + _VALID_BODIES[kind], strict=True)
    }
    return Delivery(kind, content | fields, sent and at(sent))


def make_value_schema(kind: EventKind, *extra_fields: Field) -> str:
    """Return the Avro schema for an event kind as JSON."""
    return json.dumps(build_record_schema(kind.name, kind.fields + extra_fields))


def encode_message(delivery: Delivery) -> bytes:
    """Encode a valid event as Avro, framed with the ID of its first schema version."""
    body = avro_by_hand.encode(
        parse_schema(make_value_schema(delivery.kind)), delivery.content
    )
    return avro_by_hand.frame_message(EVENT_KINDS.index(delivery.kind), body)


def make_topic_record(
    kind: EventKind, offset: int, value: bytes | None, sent: str = "2025-04-01"
) -> tuple:
    return None, value, kind.topic, 0, offset, at(sent)


class DataFolder:
    """Input tables stored as Parquet directories. Each append writes a new file for streaming readers to pick up."""

    def __init__(self, path: Path, with_raw_tables: bool = True) -> None:
        self.path = str(path)
        self._files = count()
        self._next_offset: dict[tuple[EventKind, int], int] = {}
        for table in _COLUMNS:
            if with_raw_tables or not table.startswith("raw_"):
                (path / f"{table}.parquet").mkdir(parents=True)
        self.add("card_catalog", [(card, rarity, 1) for card, rarity in CARDS.items()])
        self.add(
            "upgrade_costs",
            [
                (r, level, 10 * level, 2 * level)
                for r in ("COMMON", "RARE")
                for level in (1, 2)
            ],
        )
        self.add("chest_rules", [("SILVER", 50, 100, 2), ("GOLD", 100, 200, 3)])
        self.add(
            "drop_rates",
            [
                ("SILVER", "COMMON", 100),
                ("SILVER", "CHAMPION", 0),
                ("MAGICAL", "EPIC", 100),
            ],
        )
        self.add(
            "gem_packages",
            [("small", 100, Decimal("0.99")), ("large", 6000, Decimal("50.00"))],
        )
        value_schemas = [
            (i, f"{kind.topic}-value", 1, make_value_schema(kind))
            for i, kind in enumerate(EVENT_KINDS)
        ]
        key_schemas = [
            (10 + i, f"{kind.topic}-key", 1, '"string"')
            for i, kind in enumerate(EVENT_KINDS)
        ]
        self.add("schema_versions", value_schemas + key_schemas)

    def add(self, table: str, rows: list[tuple]) -> None:
        columns = _COLUMNS[table]
        arrow_table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        )
        temp_path = Path(self.path, f"draft-{next(self._files)}")
        pq.write_table(arrow_table, temp_path)
        temp_path.rename(
            Path(self.path, f"{table}.parquet", f"part-{next(self._files):04}.parquet")
        )

    def deliver(self, *deliveries: Delivery) -> None:
        """Append deliveries to the raw tables at the next offsets of their partitions."""
        rows_by_kind: dict[EventKind, list[tuple]] = {}
        for delivery in deliveries:
            topic_partition = delivery.kind, delivery.partition
            offset = (
                self._next_offset.get(topic_partition, 0) + delivery.offsets_skipped
            )
            self._next_offset[topic_partition] = offset + 1
            metadata = {
                "topic": delivery.kind.topic,
                "partition": delivery.partition,
                "offset": offset,
            }
            if delivery.sent is not None:
                metadata["CreateTime"] = delivery.sent
            content = None if delivery.content is None else json.dumps(delivery.content)
            rows_by_kind.setdefault(delivery.kind, []).extend(
                [(content, json.dumps(metadata), None)] * delivery.copies
            )
        for kind, rows in rows_by_kind.items():
            self.add(kind.raw_table, rows)


_EDGE_CASE_PLAYERS = ["hot"] * 12 + [
    "ada",
    "Ada",
    " ada",
    "çy",
    "",
    "o'x",
    "😀",
    "ｚ",
    *(f"p{n}" for n in range(16)),
]
_EDGE_CASE_CARDS = [*CARDS, *CARDS, "Ant", "ant ", "émeu"]


def _random_timestamp(rng: random.Random) -> int:
    """Return a timestamp, usually on a coarse grid to force ties and boundary cases. Day 27 has a US DST change."""
    if rng.random() < 0.02:
        return rng.choice([0, -1, 5 * DAY, at("2031-01-01")])
    day = rng.choice([0, 0, 0, 1, 2, 7, 10, 14, 20, 21, 27, 27, 30, 45])
    minute = rng.choice(
        [0, 0, 0, 0, 2, 4, 5, 10, 30, 59, 60, 90, 119, 120, 150, 1410, 1439]
    )
    return at("2025-02-10") + day * DAY + minute * MINUTE + rng.choice([0, 0, 0, 1])


def _random_fields(kind: EventKind, rng: random.Random) -> dict:
    """Return correctly typed field values that often violate the game's business rules."""
    pick = rng.choice
    if kind is PURCHASES:
        return {
            "gem_package_id": pick(["small", "large", "Small"]),
            "gem_amount": pick([100, 6000]),
            "usd_price": pick(
                [
                    0.9900000095367432,
                    0.01,
                    1.0,
                    1.0,
                    49.0,
                    50.0,
                    450.0,
                    0.125,
                    -0.125,
                    0,
                    -50.0,
                    -450.0,
                ]
            ),
            "platform": pick(["PC", "IOS"]),
            "payment_method": pick(["PAYPAL", "APPLE_IAP"]),
            "is_first_purchase": rng.random() < 0.3,
            "promotion_id": pick([None, None, "", "spring"]),
        }
    if kind is UPGRADES:
        level = pick([1, 1, 2, 2, 3, 0, 14, 15])
        return {
            "card_id": pick(_EDGE_CASE_CARDS),
            "card_rarity": pick(["COMMON", "COMMON", "RARE"]),
            "previous_level": pick([level] * 20 + [2**31 - 1]),
            "new_level": level + pick([1, 1, 1, 0, 2]),
            "gold_cost": pick([10 * level, 10 * level, 7, 2**31 - 1]),
            "cards_consumed": pick([2 * level, 1]),
        }
    if kind is CHESTS:
        return {
            "chest_type": pick(["SILVER", "GOLD", "GIANT"]),
            "chest_source": pick(["SHOP_PURCHASE", "CLAN_WAR"]),
            "cards_received": [
                drop(pick(_EDGE_CASE_CARDS), pick([1, 1, 3, 4, 8, 9, 0, -2]))
                for _ in range(pick([0, 2, 3]))
            ],
            "gold_received": pick([49, 50, 100, 101, 2**31 - 1]),
            "gems_received": pick([0, 3]),
            "contained_legendary": rng.random() < 0.3,
            "queue_position": pick([None, 1]),
        }
    return {
        "trade_status": pick(["COMPLETED"] * 5 + ["POSTED", "CANCELLED"]),
        "counterparty_player_id": pick([*_EDGE_CASE_PLAYERS, None, "bystander"]),
        "offered_card_id": pick(_EDGE_CASE_CARDS),
        "requested_card_id": pick(_EDGE_CASE_CARDS),
        "offered_card_quantity": pick([0, 4, 5, 10, 50, 51]),
        "requested_card_quantity": pick([-1, 1, 3, 10, 11]),
    }


def _corrupt_record(
    fields: tuple[Field, ...], record: dict, rng: random.Random
) -> dict:
    """Return a copy of the record with a few fields missing, null, quoted, renamed or of the wrong type."""
    corrupted = {}
    for field in rng.sample(fields, len(fields)):
        value = record[field.name]
        if field.items:
            value = [
                rng.choice(
                    [_corrupt_record(field.items, item, rng)] * 40
                    + [None, 7, "ant", []]
                )
                for item in value
            ]
        if rng.random() > 0.05:
            corrupted[field.name] = value
        elif rng.random() < 0.3:
            corrupted[rng.choice([field.name.upper(), "debug"])] = {field.name: value}
        elif field.type in (FieldType.TEXT, FieldType.FLAG):
            corrupted[field.name] = (
                value.lower() if field.symbols and rng.random() < 0.5 else None
            )
        else:
            corrupted[field.name] = rng.choice(
                [
                    None,
                    "n/a",
                    "",
                    {"amount": value},
                    json.dumps(value),
                    json.dumps(value),
                ]
            )
    return corrupted


def generate_deliveries(seed: int, per_kind: int = 400) -> list[Delivery]:
    """Generate skewed deliveries: one player sends a third of all events, and many events are resent or corrected."""
    rng = random.Random(seed)
    deliveries = []
    for kind in EVENT_KINDS:
        base_event = None
        for _ in range(per_kind):
            if base_event is None or rng.random() > 0.1:
                header = (
                    f"e{rng.randrange(2 * per_kind)}",
                    rng.choice(_EDGE_CASE_PLAYERS),
                    _random_timestamp(rng),
                )
                base_event = make_event(
                    kind, *header, **_random_fields(kind, rng)
                ).content
            extra_fields = rng.choice(
                [{}] * 20
                + [{"usd_price": 77.0, "card_id": "stray", "store_region": None}]
            )
            content = extra_fields | _corrupt_record(kind.fields, base_event, rng)
            deliveries.append(
                Delivery(
                    kind,
                    (
                        content
                        if rng.random() > 0.02
                        else rng.choice([None, {}, "ping", 7, [base_event]])
                    ),
                    sent=None if rng.random() < 0.1 else _random_timestamp(rng),
                    partition=rng.randrange(2),
                    copies=rng.choice([1] * 20 + [2, 3]),
                    offsets_skipped=rng.choice([0] * 40 + [1, 63, 64, 2**23]),
                )
            )
    rng.shuffle(deliveries)
    return deliveries


def generate_topic_records(seed: int, num_records: int = 300) -> list[tuple]:
    """Generate records that reuse ``generate_deliveries`` IDs; a fifth are corrupt and a few are from another topic."""
    rng = random.Random(seed)
    records = []
    for i in range(num_records):
        kind = rng.choice(EVENT_KINDS)
        player = rng.choice(_EDGE_CASE_PLAYERS)
        value = encode_message(
            make_event(
                kind,
                f"e{rng.randrange(800)}",
                player,
                _random_timestamp(rng),
                **_random_fields(kind, rng),
            )
        )
        key = avro_by_hand.frame_message(
            10, avro_by_hand.encode({"type": "string"}, player)
        )
        corrupt_values = [
            None,
            b"",
            value[:4],
            value[:5],
            value[:-1],
            value + b"\0",
            b"\1" + value[1:],
            key,
        ]
        corrupt_values += [
            b"\0\xff" + value[2:],
            value[:6] + b"\xff" + value[7:],
            value[:5] + b"\x01" + value[6:],
        ]
        topic = "game.ops.pings" if rng.random() < 0.03 else kind.topic
        offset = i * rng.choice([1, 2**30])
        value = rng.choice(corrupt_values) if rng.random() < 0.2 else value
        key = rng.choice([key, None, b"\xff"])
        records.append(
            (key, value, topic, rng.randrange(1, 3), offset, _random_timestamp(rng) + 7)
        )
    return records


def generate_refresh_log(seed: int) -> list[tuple]:
    """Generate unordered refresh attempts with failures, duplicates and an unknown table. One table has no attempts."""
    rng = random.Random(seed)
    attempts = [
        (
            name,
            _random_timestamp(rng),
            rng.random() < 0.8,
            kind.topic,
            partition,
            rng.choice([20, 90, 10**6, 10**6]),
        )
        for name in [*list(PUBLISHED_TABLES)[1:], "Gold_Daily_Revenue"] * 2
        for kind in EVENT_KINDS
        for partition in range(3)
    ]
    return attempts + attempts[:20]
