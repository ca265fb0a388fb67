"""DuckDB reference queries for the output of the Spark jobs.

Each package's ``sql`` folder defines its expected results as simple queries that are not optimized for scale. Tests
run them on the input tables and compare the results with the Spark jobs. A query can reference another by its file
name, and ``earlier_NAME`` evaluates NAME on the deliveries sent before the default cut-off.
"""

from __future__ import annotations

import re
from pathlib import Path

from gemtally.model import DEFAULT_CUT_OFF, EVENT_KINDS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_RAW_TABLES = {kind.raw_table for kind in EVENT_KINDS}
_EARLIER_PREFIX = "earlier_"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN)\s+(\w+)")

STATEMENT_NAMES = frozenset(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build the named query, with all of its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and (sql := _get_sql_text(cte_name)):
            for _, dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    if name not in ctes:
        raise KeyError(f"There is no SQL for {name}.")
    clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _get_sql_text(name: str) -> str | None:
    if name in _SQL_FILES:
        return _SQL_FILES[name].read_text()
    base_name = name.removeprefix(_EARLIER_PREFIX)
    if base_name in _SQL_FILES:
        return _TABLE_REFERENCE_PATTERN.sub(
            _prefix_earlier_table, _SQL_FILES[base_name].read_text()
        )
    if base_name != name and base_name in _RAW_TABLES:
        sent_at = "epoch_ms(TRY_CAST(record_metadata ->> 'CreateTime' AS BIGINT))"
        return f"SELECT * FROM {base_name} WHERE coalesce({sent_at} < DATE '{DEFAULT_CUT_OFF}', true)\n"
    return None


def _prefix_earlier_table(match: re.Match) -> str:
    keyword, table = match.groups()
    return (
        f"{keyword} {_EARLIER_PREFIX}{table}"
        if table in _SQL_FILES or table in _RAW_TABLES
        else match.group()
    )
