"""Encode framed Avro binary with SQL expressions, since Spark's ``to_avro`` requires a separate package."""

from __future__ import annotations

from pyspark.sql.types import DataType, NullType

from gemtally.functions.sql import let, quoted
from gemtally.sources.registry import Schema


def encode_framed(
    schema_id: int, schema: Schema, value: str, value_type: DataType
) -> str:
    """Return SQL for a zero magic byte, the schema ID and the Avro payload; NULL if the value does not fit the schema."""
    return f"concat(X'00{schema_id:08X}', {_encode_value(schema, value, value_type)})"


def _encode_value(schema: Schema, value: str, value_type: DataType) -> str:
    match schema["type"]:
        case "union":
            branches = [
                f"concat({_encode_index(index)}, {_encode_value(branch, value, value_type)})"
                for index, branch in enumerate(schema["branches"])
            ]
            return f"coalesce({', '.join(branches)})"
        case "null":
            return f"IF({value} IS NULL, X'', NULL)"
        case _ if isinstance(value_type, NullType):
            return "CAST(NULL AS BINARY)"
        case "record":
            struct_fields = {
                field.name: (f"{value}.`{field.name}`", field.dataType)
                for field in value_type
            }
            null_field = ("NULL", NullType())
            encoded_fields = [
                _encode_value(field, *struct_fields.get(name, null_field))
                for name, field in schema["fields"].items()
            ]
            return f"IF({value} IS NULL, NULL, concat({', '.join(encoded_fields)}))"
        case "array":
            item = _encode_value(schema["items"], "item", value_type.elementType)
            # Items are joined as hex text. An unencodable item makes the text invalid, so unhex returns NULL.
            items = (
                f"unhex(array_join(transform({value}, item -> hex({item})), '', '?'))"
            )
            return f"IF(array_size({value}) = 0, X'00', concat({_encode_varint(f'array_size({value})')}, {items}, X'00'))"
        case "enum":
            map_entries = ", ".join(
                f"{quoted(symbol)}, {_encode_index(index)}"
                for index, symbol in enumerate(schema["symbols"])
            )
            return f"map({map_entries})[{value}]"
        case "string":
            return f"concat({_encode_varint(f'octet_length({value})')}, CAST({value} AS BINARY))"
        case "int" | "long":
            return _encode_varint(value)
        case "float":
            return _encode_float(value)
        case "boolean":
            return f"CASE {value} WHEN true THEN X'01' WHEN false THEN X'00' END"
        case other:
            raise ValueError(f"The Avro type {other} is not supported.")


def _encode_index(index: int) -> str:
    return f"X'{2 * index:02X}'" if index < 64 else _encode_varint(str(index))


def _encode_varint(value: str) -> str:
    """Encode an integer as a zigzag varint, with a fast path for the common single-byte case."""
    long_value = f"CAST({value} AS BIGINT)"
    zigzag = f"shiftleft({long_value}, 1) ^ shiftright({long_value}, 63)"
    shifted_values = f"array_remove(transform(sequence(0, 63, 7), places -> shiftrightunsigned({zigzag}, places)), 0L)"
    hex_bytes = f"transform({shifted_values}, rest -> lpad(hex(IF((rest & 127) = rest, rest, (rest & 127) | 128)), 2, '0'))"
    return (
        f"CASE WHEN shiftright({value}, 6) = 0 THEN unhex(hex(2 * {value})) "
        f"WHEN {value} IS NOT NULL THEN unhex(array_join({hex_bytes}, '')) END"
    )


def _encode_float(value: str) -> str:
    """Encode a finite number as the nearest 32-bit IEEE 754 float, in little-endian byte order."""
    abs_value = f"abs(CAST(CAST({value} AS FLOAT) AS DOUBLE))"
    magnitude = let(
        "exponent",
        f"greatest(floor(log2({abs_value})), -126)",
        f"shiftleft(exponent + 126, 23) + CAST({abs_value} * power(2, 23 - exponent) AS BIGINT)",
    )
    hex_bits = f"lpad(hex(IF({value} < 0, shiftleft(1L, 31), 0) + {magnitude}), 8, '0')"
    return f"unhex(regexp_replace({hex_bits}, '(..)(..)(..)(..)', '$4$3$2$1'))"
