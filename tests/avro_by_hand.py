"""Row-at-a-time Avro binary codec written from the specification, used as a reference for testing the library."""

from __future__ import annotations

import io
import struct
from typing import Any


def encode_varint(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode(schema: dict, value: Any) -> bytes:
    match schema["type"]:
        case "record":
            return b"".join(
                encode(field, value.get(name))
                for name, field in schema["fields"].items()
            )
        case "array":
            items = b"".join(encode(schema["items"], item) for item in value)
            return (encode_varint(len(value)) + items if value else b"") + b"\0"
        case "union":
            branch_index = [
                branch["type"] == "null" for branch in schema["branches"]
            ].index(value is None)
            return encode_varint(branch_index) + encode(
                schema["branches"][branch_index], value
            )
        case "enum":
            return encode_varint(schema["symbols"].index(value))
        case "string":
            return encode_varint(len(value.encode())) + value.encode()
        case "int" | "long":
            return encode_varint(value)
        case "float" | "double":
            return struct.pack(f"<{schema['type'][0]}", value)
        case "boolean":
            return bytes([value])
    return b""


def frame_message(schema_id: int, body: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + body


def decode(schema: dict, body: bytes) -> Any:
    """Decode exactly one value from ``body``. Raise ValueError if it is malformed or has trailing bytes."""
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body) - stream.tell():
            raise ValueError("impossible length")
        return stream.read(size)

    def read_varint(lower_bound: int = -(2**63), upper_bound: int = 2**63) -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80:
                if (
                    lower_bound
                    <= (value := (zigzag >> 1) ^ -(zigzag & 1))
                    < upper_bound
                ):
                    return value
                break
        raise ValueError("impossible number")

    def read_value(node: dict) -> Any:
        match node["type"]:
            case "record":
                return {
                    name: read_value(field) for name, field in node["fields"].items()
                }
            case "array":
                items = []
                while count := read_varint():
                    if count < 0:
                        read_varint(0, len(body) - stream.tell())
                    items += [read_value(node["items"]) for _ in range(abs(count))]
                return items
            case "union":
                return read_value(
                    node["branches"][read_varint(0, len(node["branches"]))]
                )
            case "enum":
                return node["symbols"][read_varint(0, len(node["symbols"]))]
            case "string":
                return read_bytes(read_varint()).decode()
            case "int":
                return read_varint(-(2**31), 2**31)
            case "long":
                return read_varint()
            case "float":
                return struct.unpack("<f", read_bytes(4))[0]
            case "double":
                return struct.unpack("<d", read_bytes(8))[0]
            case "boolean":
                return bool([b"\0", b"\1"].index(read_bytes(1)))
        return None

    value = read_value(schema)
    if stream.read():
        raise ValueError("bytes left over")
    return value


def decode_message(schemas: dict[int, dict], message: bytes | None) -> dict | str:
    """Decode a framed message and return the event, or the failure reason if it cannot be decoded."""
    if message is None or len(message) < 5 or message[0] != 0:
        return "bad_frame"
    schema = schemas.get(int.from_bytes(message[1:5], "big"))
    if schema is None:
        return "unknown_schema"
    try:
        return decode(schema, message[5:]) if schema["type"] == "record" else "bad_body"
    except ValueError:
        return "bad_body"
