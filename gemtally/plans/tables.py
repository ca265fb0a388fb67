"""Read access to the tables of every layer, whether or not they are materialized."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from gemtally.functions.sql import union_all
from gemtally.model import (
    CHESTS,
    FIELDS_BY_COLUMN,
    EVENT_KINDS,
    EventKind,
    EventSelection,
)
from gemtally.operators.deliveries import (
    get_latest_events,
    filter_by_kinds,
    parse_deliveries,
)
from gemtally.plans.catalog import (
    CARD_DROPS,
    PUBLISHED_TABLES,
    SILVER_EVENTS,
    DerivedTable,
    EventTable,
    published_table,
)
from gemtally.sources.inputs import Inputs
from gemtally.sources.scratch import checkpointed
from gemtally.sources.warehouse import Warehouse

_RAW_TABLES = {kind.raw_table: kind for kind in EVENT_KINDS}
TABLE_NAMES = (*_RAW_TABLES, *PUBLISHED_TABLES)


def select_events(
    selection: EventSelection, sources: Iterable[tuple[EventSelection, DataFrame]]
) -> DataFrame:
    """Project deduplicated events onto ``selection`` and union them. Each source is paired with the selection it holds."""

    def project(available: EventSelection, df: DataFrame) -> DataFrame:
        columns = [
            (
                column
                if column in available.columns
                else f"CAST(NULL AS {FIELDS_BY_COLUMN[column].column_type}) AS {column}"
            )
            for column in selection.columns
        ]
        if len(available.kinds) == 1:
            return df.selectExpr(f"'{available.kinds[0].name}' AS event_kind", *columns)
        return filter_by_kinds(df, selection.kinds).selectExpr("event_kind", *columns)

    return union_all(project(available, df) for available, df in sources)


def filter_tables_by_kind(
    tables: Iterable[EventTable], selection: EventSelection
) -> list[EventTable]:
    """Return the event tables that contain any of the selected event kinds."""
    return [table for table in tables if set(table.events.kinds) & set(selection.kinds)]


def to_stored_schema(table: EventTable, events: DataFrame) -> DataFrame:
    """Convert the events selected by ``table.events`` to the table's stored schema."""
    return events.drop("event_kind") if len(table.events.kinds) == 1 else events


class Tables:
    """Reader for the raw, silver, gold and lookup tables of one folder.

    The folder is a data folder or a warehouse. Tables materialized in the warehouse are read from there. Any other is
    derived from its inputs, ultimately the raw tables, as part of the caller's query. Stored tables are read from the
    snapshot taken when this object was created, regardless of what is published later.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self._warehouse = Warehouse(spark, folder)
        self._pinned: dict[DerivedTable, DataFrame] = {}
        self._given_events: tuple[EventSelection, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw, silver or gold table by its layer-prefixed name."""
        if name in _RAW_TABLES:
            return self.inputs.raw([_RAW_TABLES[name]]).drop("event_kind")
        return self.read(published_table(name))

    def deliveries(self, kinds: Sequence[EventKind], *columns: str) -> DataFrame:
        """Return typed columns of every delivery, including duplicate and superseded ones."""
        return parse_deliveries(
            self.inputs.raw(kinds), EventSelection(tuple(kinds), columns)
        )

    def events(self, kinds: Sequence[EventKind], *columns: str) -> DataFrame:
        """Return typed columns of the latest delivery of each event."""
        return self.read(EventSelection(tuple(kinds), columns))

    def drops(self, *columns: str) -> DataFrame:
        """Select columns of the flattened card drops. At least one must be a field of the drop itself."""
        if self._warehouse.has(CARD_DROPS):
            return self.read(CARD_DROPS).selectExpr(*columns)
        chest_columns = tuple(column for column in columns if column in CHESTS.columns)
        drop_columns = tuple(
            column for column in columns if column not in chest_columns
        )
        chests = self._events(
            EventSelection(
                (CHESTS,), (*chest_columns, "cards_received_raw"), drop_columns
            )
        )
        return CARD_DROPS.build(chests).selectExpr(*columns)

    def read(self, source: EventSelection | EventTable | DerivedTable) -> DataFrame:
        """Read a table or a selection of events."""
        if isinstance(source, EventSelection):
            return self._events(source)
        if self._warehouse.has(source):
            return self._warehouse.read(source)
        if isinstance(source, EventTable):
            return to_stored_schema(source, self._events(source.events))
        if source in self._pinned:
            return self._pinned[source]
        return source.build(*map(self.read, source.inputs))

    def pin(self, table: DerivedTable) -> DataFrame:
        """Eagerly checkpoint a table that will be read several times, unless it is already stored."""
        if not self._warehouse.has(table):
            self._pinned[table] = checkpointed(self.read(table))
        return self.read(table)

    def over_events(self, selection: EventSelection, events: DataFrame) -> Tables:
        """Return a copy that derives non-materialized tables from the given events only."""
        scoped_tables = copy(self)
        scoped_tables._given_events = (selection, events)
        return scoped_tables

    def _events(self, selection: EventSelection) -> DataFrame:
        if self._given_events:
            return select_events(selection, [self._given_events])
        silver_tables = [SILVER_EVENTS[kind] for kind in selection.kinds]
        if self._warehouse.has(*silver_tables):
            return select_events(
                selection, ((table.events, self.read(table)) for table in silver_tables)
            )
        return get_latest_events(self.inputs.raw(selection.kinds), selection)
