"""Read input tables from ``NAME.parquet`` files or folders in a data folder, and from landing zones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gemtally.functions.sql import union_all
from gemtally.model import EVENT_KINDS, EventKind
from gemtally.sources import files
from gemtally.sources.landing import LandingZone
from gemtally.sources.schemas import SCHEMAS

MAX_LOOKUP_BYTES = 8 * 2**20

# The file in which a warehouse records its source folder.
_SOURCE_FILE = "source.json"


class Inputs:
    """The input tables of a data folder or warehouse.

    A data folder contains the tables directly. A warehouse inherits the tables of its source folder, and its raw
    tables also include the rows in its own landing zone.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        warehouses = []
        while folder not in warehouses and (
            source_config := files.read_json_file(spark, f"{folder}/{_SOURCE_FILE}")
        ):
            warehouses.append(folder)
            folder = source_config["folder"]
        self.data_dir = folder
        roots = dict.fromkeys([*warehouses, folder])
        self.landing_roots = [root for root in roots if LandingZone(spark, root).exists]

    @classmethod
    def feeding(cls, spark: SparkSession, source: str, root: str) -> Inputs:
        """Register ``source`` as the source folder of the warehouse at ``root``, and return the warehouse's inputs."""
        path = f"{root}/{_SOURCE_FILE}"
        source_config = {"folder": files.qualify_path(spark, source)}
        if source_config["folder"] != files.qualify_path(
            spark, root
        ) and source_config != files.read_json_file(spark, path):
            files.write_note(spark, path, source_config)
        return cls(spark, root)

    def read(self, name: str) -> DataFrame:
        """Read a table from the data folder using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read a table from the data folder as a stream of existing and new files."""
        # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or folder.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )

    def lookup(self, name: str) -> DataFrame:
        """Read a game rules lookup table, with a broadcast hint if it is small. Larger tables use a shuffle join."""
        lookup_df = self.read(name)
        return (
            lookup_df.hint("broadcast")
            if files.size(self.spark, self._path(name)) <= MAX_LOOKUP_BYTES
            else lookup_df
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data folder."""
        return files.exists(self.spark, self._path(name))

    def raw(self, kinds: Sequence[EventKind] = EVENT_KINDS) -> DataFrame:
        """Union the raw tables for the given event kinds, adding an ``event_kind`` column."""
        zones = [LandingZone(self.spark, root) for root in self.landing_roots]

        def read_raw_table(name: str) -> DataFrame:
            history_dfs = [self.read(name)] if self._has_history(name) else []
            return union_all([*(zone.read_raw(name) for zone in zones), *history_dfs])

        return labelled({kind: read_raw_table(kind.raw_table) for kind in kinds})

    def history_stream(
        self, kinds: Sequence[EventKind], options: Mapping[str, str]
    ) -> DataFrame | None:
        """Stream the rows of ``raw`` that are stored in the data folder, or return None if it has none of these tables."""
        streams = {
            kind: self.stream(kind.raw_table, options)
            for kind in kinds
            if self._has_history(kind.raw_table)
        }
        return labelled(streams) if streams else None

    def _has_history(self, name: str) -> bool:
        """Return whether to read a raw table from the data folder. It is optional when events arrive through ingest."""
        return not self.landing_roots or self.has(name)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"


def labelled(raw_tables: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Union raw tables, adding ``event_kind`` as the first column."""
    return union_all(
        df.selectExpr(f"'{kind.name}' AS event_kind", "*")
        for kind, df in raw_tables.items()
    )
