"""Lossless compact encodings for ID and array columns, used to reduce shuffle size.

Shuffle compression only exploits repeated byte sequences. The hex digits of a UUID have none, and an array of structs
is mostly offsets and padding that repeat only in short runs. A UUID is therefore encoded as its 16 raw bytes, and an
array as a single string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

# Java regex matches an enumerated character class in one step, whereas a class with multiple ranges takes several.
_UUID_PATTERN = "^x{8}-x{4}-x{4}-x{4}-x{12}$".replace("x", "[0123456789abcdef]")
# The 1-based start position and length, in bytes, of each group of hex digits.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
# The ASCII unit separator, as a SQL literal.
_SEPARATOR = "'\x1f'"


def compacted(df: DataFrame) -> DataFrame:
    """Encode string IDs and arrays of structs as binary. Two values are equal if and only if their encodings are."""

    def encode_column(name: str, dtype: str) -> str:
        if dtype == "string" and name.endswith("_id"):
            return f"{_encode_id(name)} AS {name}"
        if dtype.startswith("array<struct"):
            return f"binary({_encode_list(name, df.schema[name].dataType)}) AS {name}"
        return name

    return df.selectExpr(
        *(encode_column(*name_and_dtype) for name_and_dtype in df.dtypes)
    )


def decode_columns(df: DataFrame, schema: str) -> DataFrame:
    """Decode the columns encoded by ``compacted`` back to their types in ``schema``."""
    target_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}

    def decode_column(name: str, dtype: str) -> str:
        if dtype == "binary" and isinstance(target_types.get(name), StringType):
            return f"{_decode_id(name)} AS {name}"
        if dtype == "binary" and isinstance(target_types.get(name), ArrayType):
            return f"{_decode_list(f'string({name})', target_types[name])} AS {name}"
        return name

    return df.selectExpr(
        *(decode_column(*name_and_dtype) for name_and_dtype in df.dtypes)
    )


def _encode_id(column: str) -> str:
    """Encode an ID. Only lowercase UUIDs take exactly 16 bytes; other IDs of 16 bytes or more get a 1-byte prefix."""
    return (
        f"CASE WHEN octet_length({column}) < 16 THEN binary({column}) "
        f"WHEN octet_length({column}) = 36 AND {column} RLIKE '{_UUID_PATTERN}' THEN unhex(replace({column}, '-', '')) "
        f"ELSE binary(' ' || {column}) END"
    )


def _decode_id(encoded: str) -> str:
    hex_groups = ", ".join(
        f"hex(substring({encoded}, {start}, {length}))"
        for start, length in _UUID_GROUPS
    )
    return (
        f"CASE WHEN length({encoded}) < 16 THEN string({encoded}) "
        f"WHEN length({encoded}) = 16 THEN lower(concat_ws('-', {hex_groups})) "
        f"ELSE string(substring({encoded}, 2)) END"
    )


def _encode_list(column: str, array_type: ArrayType) -> str:
    """Encode an array as its size followed by its values, field by field, which is much faster to parse than JSON.

    Falls back to JSON for arrays that this format cannot represent: those that are empty, contain a null or the
    separator, or have fields other than strings and integers.
    """
    if not _has_only_string_or_int_fields(array_type):
        return f"to_json({column})"
    field_arrays = [
        f"CAST({column}.`{name}` AS ARRAY<STRING>)"
        for name in array_type.elementType.names
    ]
    has_null_or_separator = " OR ".join(
        f"contains(array_join({values}, '', {_SEPARATOR}), {_SEPARATOR})"
        for values in field_arrays
    )
    delimited = (
        f"concat_ws({_SEPARATOR}, string(size({column})), {', '.join(field_arrays)})"
    )
    return f"IF(size({column}) > 0 AND NOT ({has_null_or_separator}), {delimited}, to_json({column}))"


def _decode_list(encoded: str, array_type: ArrayType) -> str:
    parsed_json = f"from_json({encoded}, '{array_type.simpleString()}')"
    if not _has_only_string_or_int_fields(array_type):
        return parsed_json
    length = f"int(substring_index({encoded}, {_SEPARATOR}, 1))"

    def extract_field_values(position: int) -> str:
        prefix = f"substring_index({encoded}, {_SEPARATOR}, 1 + {position} * {length})"
        return (
            f"split(substring_index({prefix}, {_SEPARATOR}, -{length}), {_SEPARATOR})"
        )

    field_arrays = ", ".join(
        extract_field_values(index + 1) for index in range(len(array_type.elementType))
    )
    return f"IF(startswith({encoded}, '['), {parsed_json}, CAST(arrays_zip({field_arrays}) AS {array_type.simpleString()}))"


def _has_only_string_or_int_fields(array_type: ArrayType) -> bool:
    return all(
        isinstance(field.dataType, StringType | IntegralType)
        for field in array_type.elementType
    )
