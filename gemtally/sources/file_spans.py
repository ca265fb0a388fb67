"""A per-file min/max locator index for sorted tables, so that lookups open only the files that may contain their keys.

Parquet can only skip a file's rows after reading its footer, which costs a task and a request for every file in a
shard or period. A folder with many files therefore stores a small index table next to its partitions, with one row per
file. The index is written before the folder is published and is immutable.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import SparkSession

from gemtally.functions.sql import aliased_exprs, is_in
from gemtally.sources import files

# Up to this many files per partition, reading the footers is cheaper than using an index.
FEW_FILES = 4

_FILE_RANGES_DIR = "index=files"
_SCHEMA = "part STRING, file STRING, low BIGINT, high BIGINT"

# An inclusive (min, max) range of locators.
LocatorRange = tuple[int, int]


def write_file_ranges(spark: SparkSession, folder: str, parts: int) -> None:
    """Write the file index for a newly written folder with ``parts`` partitions, unless it has only a few files."""
    if files.count(spark, folder) > FEW_FILES * parts:
        locators_df = spark.read.schema("locator BIGINT").parquet(
            folder, recursiveFileLookup=True
        )
        ranges_df = locators_df.groupBy(*aliased_exprs(path="_metadata.file_path")).agg(
            *aliased_exprs(low="min(locator)", high="max(locator)")
        )
        index_df = ranges_df.selectExpr(
            "split_part(path, '/', -2) part",
            "split_part(path, '/', -1) file",
            "low",
            "high",
        )
        index_df.write.parquet(f"{folder}/{_FILE_RANGES_DIR}")


def prune_files(
    spark: SparkSession, path: str, parts: Iterable[str], wanted: Sequence[LocatorRange]
) -> list[str]:
    """Return the files in ``parts`` (given as ``FOLDER/PART`` under ``path``) that may contain a ``wanted`` locator.

    ``wanted`` must be sorted and non-overlapping. A partition without an index is returned as a whole. At most one row
    per file in these partitions is collected to the driver, which is less data than a file listing would return.
    """
    matching_paths = []
    for folder, folder_partitions in groupby(
        sorted(part.split("/") for part in parts if wanted), itemgetter(0)
    ):
        partition_names = [name for _, name in folder_partitions]
        if not files.exists(spark, f"{path}/{folder}/{_FILE_RANGES_DIR}"):
            matching_paths += [f"{folder}/{name}" for name in partition_names]
            continue
        index_df = spark.read.schema(_SCHEMA).parquet(
            f"{path}/{folder}/{_FILE_RANGES_DIR}"
        )
        candidates_df = index_df.filter(
            f"{is_in('part', partition_names)} AND high >= {wanted[0][0]}L AND low <= {wanted[-1][1]}L"
        )
        matching_paths += [
            f"{folder}/{part}/{file}"
            for part, file, low, high in candidates_df.collect()
            if _overlaps_any(wanted, low, high)
        ]
    return matching_paths


def _overlaps_any(wanted: Sequence[LocatorRange], low: int, high: int) -> bool:
    index = bisect_left(wanted, low, key=itemgetter(1))
    return index < len(wanted) and wanted[index][0] <= high
