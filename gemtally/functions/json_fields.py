"""Parse typed values from JSON strings that may not match the expected schema."""

from __future__ import annotations

from collections.abc import Sequence

from gemtally.functions.money import round_to_cents
from gemtally.functions.sql import let, quoted
from gemtally.functions.times import from_epoch_ms
from gemtally.model import Field, FieldType

_CORRUPT_RECORD_COLUMN = "_misfit"
_READ_OPTIONS = f"map('columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}', 'allowNonNumericNumbers', 'false')"

_WIRE_TYPES = {
    FieldType.TEXT: "STRING",
    FieldType.INT: "INT",
    FieldType.LONG: "BIGINT",
    FieldType.TIME: "BIGINT",
    FieldType.MONEY: "DOUBLE",
    FieldType.FLAG: "BOOLEAN",
}

# A string field accepts any JSON value and stringifies it. This pattern matches stringified non-string values.
_NON_STRING_PATTERN = r'^([\[{"]|(true|false|-?[0-9]+(\.[0-9]+)?([Ee][-+]?[0-9]+)?)$)'


def parse_fields(document: str, fields: Sequence[Field]) -> str:
    """Parse a JSON object into a struct of its raw field values. Missing or unconvertible fields are null.

    Nearly all documents match the schema and are parsed once, by ``from_json``. It flags the rest as corrupt (e.g. a
    quoted number, or an object instead of an array), and only those are reparsed as a variant, field by field.
    """
    return let(
        "fitted",
        parse_typed_fields(document, fields),
        repair_fields(document, fields, "fitted"),
    )


def parse_typed_fields(document: str, fields: Sequence[Field]) -> str:
    """Parse a document with ``from_json`` and flag schema mismatches. This is the first step of ``parse_fields``."""
    schema = _build_struct_type([*fields, Field(_CORRUPT_RECORD_COLUMN)], as_text=False)
    return f"from_json({document}, '{schema}', {_READ_OPTIONS})"


def repair_fields(document: str, fields: Sequence[Field], parsed: str) -> str:
    """Reparse a flagged document. This is the second step of ``parse_fields``; ``parsed`` names the first's result."""
    string_struct = f"try_variant_get(try_parse_json({document}), '$', '{_build_struct_type(fields, as_text=True)}')"
    repaired = let(
        "texts",
        string_struct,
        f"struct({_convert_string_fields(fields, 'texts')}, '' AS {_CORRUPT_RECORD_COLUMN})",
    )
    return f"IF({needed_repair(parsed)}, {repaired}, {parsed})"


def needed_repair(record: str) -> str:
    """Check whether the input to ``parse_fields`` was not an object, or had a mistyped number, boolean or array."""
    return f"({record}.{_CORRUPT_RECORD_COLUMN} IS NOT NULL)"


def may_be_non_string(value: str) -> str:
    """Check whether a string field from ``parse_fields`` may have been sent as another JSON type."""
    return f"({value} RLIKE {quoted(_NON_STRING_PATTERN)})"


def to_column_value(field: Field, value: str) -> str:
    """Convert a ``parse_fields`` value to its column type. Non-object array elements become all-null structs."""
    if field.type is FieldType.TIME:
        return from_epoch_ms(value)
    if field.type is FieldType.MONEY:
        return round_to_cents(value)
    if field.type is FieldType.LIST:
        null_fields = ", ".join(
            f"CAST(NULL AS {item.column_type}) AS {item.name}" for item in field.items
        )
        return f"transform({value}, item -> coalesce(item, struct({null_fields})))"
    return value


def parse_number(field_type: FieldType, value: str) -> str:
    """Parse a string as a number, returning null if it is not valid for ``field_type``."""
    if field_type is FieldType.MONEY:
        return round_to_cents(value)
    integer_value = (
        f"try_cast(try_cast({value} AS DECIMAL(38, 0)) AS {_WIRE_TYPES[field_type]})"
    )
    return f"IF(try_cast({value} AS DOUBLE) % 1 = 0, {integer_value}, NULL)"


def json_type(variant: str) -> str:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null' (also if missing)."""
    type_names = "map('STR', 'string', 'VOI', 'null', 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce({type_names}[substring(coalesce(schema_of_variant({variant}), 'VOID'), 1, 3)], 'number')"


def _build_struct_type(fields: Sequence[Field], as_text: bool) -> str:
    def get_sql_type(field: Field) -> str:
        if field.type is FieldType.LIST:
            return f"ARRAY<{_build_struct_type(field.items, as_text)}>"
        return "STRING" if as_text else _WIRE_TYPES[field.type]

    return f"STRUCT<{', '.join(f'`{field.name}`: {get_sql_type(field)}' for field in fields)}>"


def _convert_string_fields(fields: Sequence[Field], string_struct: str) -> str:
    def convert(field: Field, value: str) -> str:
        if field.type is FieldType.TEXT:
            return value
        if field.type is FieldType.FLAG:
            return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
        if field.type is FieldType.LIST:
            return f"transform({value}, item -> struct({_convert_string_fields(field.items, 'item')}))"
        return parse_number(field.type, value)

    return ", ".join(
        f"{convert(field, f'{string_struct}.`{field.name}`')} AS `{field.name}`"
        for field in fields
    )
