"""Schema registry holding the Avro writer schemas of all messages."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gemtally.model import EVENT_KINDS, Field, FieldType
from gemtally.sources.schemas import SCHEMAS

# A normalized Avro schema: every node is a dict with a "type", and named type references are resolved.
Schema = dict[str, Any]

_AVRO_TYPES = {
    FieldType.TEXT: "string",
    FieldType.INT: "int",
    FieldType.LONG: "long",
    FieldType.TIME: {"type": "long", "logicalType": "timestamp-millis"},
    FieldType.MONEY: "float",
    FieldType.FLAG: "boolean",
}


@dataclass(frozen=True)
class SchemaVersion:
    """One row of the registry."""

    schema_id: int
    subject: str
    version: int
    schema: Schema


@dataclass(frozen=True)
class SchemaRegistry:
    """A snapshot of a subset of the registry, taken at load time."""

    versions: tuple[SchemaVersion, ...]

    @classmethod
    def load(cls, df: DataFrame) -> SchemaRegistry:
        """Collect the rows a job needs, with ``schema_id``, ``subject``, ``schema_version`` and ``schema_text``."""
        return cls(
            tuple(
                SchemaVersion(
                    row.schema_id,
                    row.subject,
                    row.schema_version,
                    parse_schema(row.schema_text),
                )
                for row in df.collect()
            )
        )

    def find(self, subject: str, version: int) -> SchemaVersion:
        """Return the given version of a subject, or raise ``LookupError``."""
        for candidate in self.versions:
            if (candidate.subject, candidate.version) == (subject, version):
                return candidate
        raise LookupError(f"The schema registry has no version {version} of {subject}.")


def build_initial_registry(spark: SparkSession) -> DataFrame:
    """Build the registry table for a new game: version 1 of each topic's value and key schema, with ids from 1."""
    schema_texts = {
        f"{kind.topic}-value": json.dumps(build_record_schema(kind.name, kind.fields))
        for kind in EVENT_KINDS
    }
    schema_texts |= {f"{kind.topic}-key": '"string"' for kind in EVENT_KINDS}
    rows = [
        (schema_id, subject, 1, text)
        for schema_id, (subject, text) in enumerate(schema_texts.items(), start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["schema_versions"])


def build_record_schema(name: str, fields: Sequence[Field]) -> dict:
    """Convert event model fields to a record schema in Avro's JSON notation."""

    def to_avro_type(field: Field) -> Any:
        if field.symbols:
            return {"type": "enum", "name": field.name, "symbols": field.symbols}
        if field.items:
            return {
                "type": "array",
                "items": build_record_schema(field.name, field.items),
            }
        return _AVRO_TYPES[field.type]

    def to_avro_field(field: Field) -> dict:
        if field.required:
            return {"name": field.name, "type": to_avro_type(field)}
        return {
            "name": field.name,
            "type": ["null", to_avro_type(field)],
            "default": None,
        }

    return {
        "type": "record",
        "name": name,
        "fields": [to_avro_field(field) for field in fields],
    }


def parse_schema(schema_text: str) -> Schema:
    """Parse Avro's JSON notation into a normalized ``Schema``."""
    named_types: dict[str, Schema] = {}

    def qualify_name(name: str, namespace: str) -> str:
        return name if "." in name or not namespace else f"{namespace}.{name}"

    def resolve(node: Any, namespace: str) -> Schema:
        if isinstance(node, str):
            return (
                named_types.get(qualify_name(node, namespace))
                or named_types.get(node)
                or {"type": node}
            )
        if isinstance(node, list):
            return {
                "type": "union",
                "branches": [resolve(branch, namespace) for branch in node],
            }
        if node["type"] == "array":
            return {"type": "array", "items": resolve(node["items"], namespace)}
        if node["type"] not in ("record", "enum"):
            return resolve(node["type"], namespace)
        name = qualify_name(node["name"], node.get("namespace", namespace))
        schema = named_types[name] = {"type": node["type"]}
        if node["type"] == "enum":
            schema["symbols"] = node["symbols"]
        else:
            record_namespace = name.rpartition(".")[0]
            schema["fields"] = {
                field["name"]: resolve(field["type"], record_namespace)
                for field in node["fields"]
            }
        return schema

    return resolve(json.loads(schema_text), "")
