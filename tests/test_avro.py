"""Tests for Avro encoding against a value-by-value reference codec. All test data is synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from gemtally.sources.avro_encode import encode_framed
from gemtally.sources.registry import parse_schema
from tests import avro_by_hand
from tests.comparing import collect_rows


def make_record_schema(name, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": key, "type": avro_type} for key, avro_type in fields.items()
        ],
    }


HAND_TYPE = (
    "STRUCT<label STRING, dealt_at BIGINT, trump STRING, cards ARRAY<STRUCT<suit STRING, pips INT, marks STRING>>, "
    "stake DOUBLE, is_open BOOLEAN, spare STRING>"
)
SUIT = {"type": "enum", "name": "Suit", "symbols": ["CLUBS", "HEARTS"]}
ALL_TYPES_SCHEMA = parse_schema(
    json.dumps(
        make_record_schema(
            "deck.Hand",
            label="string",
            dealt_at={"type": "long", "logicalType": "timestamp-millis"},
            trump=SUIT,
            cards={
                "type": "array",
                "items": make_record_schema(
                    "Card", suit="Suit", pips="int", marks=["string", "null"]
                ),
            },
            stake="float",
            is_open="boolean",
            spare=["null", "deck.Suit"],
        )
    )
)

suits = st.sampled_from(SUIT["symbols"])
cards = st.fixed_dictionaries(
    {
        "suit": suits,
        "pips": st.integers(-(2**31), 2**31 - 1),
        "marks": st.none() | st.text(),
    }
)
hands = st.fixed_dictionaries(
    {
        "label": st.text(max_size=200),
        "dealt_at": st.integers(-(2**63), 2**63 - 1),
        "trump": suits,
        "cards": st.lists(cards, max_size=4),
        "stake": st.floats(width=32, allow_nan=False, allow_infinity=False).map(
            lambda stake: stake or 0.0
        ),
        "is_open": st.booleans(),
        "spare": st.none() | suits,
    }
)
hypothesis_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


def encode_with_spark(spark, schema, values, value_type):
    json_df = spark.createDataFrame(
        pa.table({"text": [json.dumps({"value": value}) for value in values]})
    )
    parsed_df = json_df.selectExpr(
        f"inline(array(from_json(text, 'value {value_type}')))"
    )
    return [
        row[0]
        for row in collect_rows(
            parsed_df.selectExpr(
                encode_framed(300, schema, "value", parsed_df.schema[0].dataType)
            )
        )
    ]


def encode_with_reference(schema, values):
    return [
        (
            None
            if value is None
            else avro_by_hand.frame_message(300, avro_by_hand.encode(schema, value))
        )
        for value in values
    ]


def test_encoding_matches_reference_codec(spark):
    values = [None]
    hypothesis_settings(given(hands)(lambda hand: values.append(hand)))()
    assert encode_with_spark(
        spark, ALL_TYPES_SCHEMA, values, HAND_TYPE
    ) == encode_with_reference(ALL_TYPES_SCHEMA, values)


def test_numbers_encode_exactly_around_every_power_of_two(spark):
    longs = [
        sign * 2**power + delta
        for power in range(63)
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    longs += [2**63 - 1, -(2**63)]
    floats = [
        2.0**power * factor
        for power in range(-149, 127)
        for factor in (1, -1, 1 - 2**-24, 1 + 2**-23, 1.1)
    ]
    for avro_type, values, value_type in (
        ("long", longs, "BIGINT"),
        ("float", floats, "DOUBLE"),
    ):
        schema = {"type": avro_type}
        values = [None, *values]
        assert encode_with_spark(
            spark, schema, values, value_type
        ) == encode_with_reference(schema, values)


def test_values_violating_schema_encode_as_null(spark):
    schema = parse_schema(
        json.dumps(
            make_record_schema(
                "Picks", suits={"type": "array", "items": SUIT}, note=["null", "string"]
            )
        )
    )
    records = [
        {"suits": suits} for suits in (["HEARTS", "clubs"], [None], None, ["HEARTS"])
    ]
    expected = [None, None, None, avro_by_hand.frame_message(300, b"\2\2\0\0")]
    assert (
        encode_with_spark(spark, schema, records, "STRUCT<suits ARRAY<STRING>>")
        == expected
    )
