"""Reconcile stored tables with a full rebuild and find unused table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemtally.concurrency import run_concurrently
from gemtally.functions.sql import (
    aliased_exprs,
    create_empty_df,
    create_local_df,
    total,
    union_all,
)
from gemtally.operators.differences import count_added_and_removed
from gemtally.plans.catalog import PUBLISHED_TABLES, build_silver_plan
from gemtally.plans.rebuild import rebuild
from gemtally.sources import files
from gemtally.sources.inputs import Inputs
from gemtally.sources.warehouse import StoredTable, Warehouse

_VERSIONED_LAYERS = ("silver", "gold", "state")


def diff_against_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Count the missing and surplus rows in each silver or gold table stored under ``root``.

    The tables are rebuilt from all raw rows in the shared folder. Both counts are 0 for an up-to-date warehouse;
    any other value indicates deliveries that have not been applied yet, or data corruption.
    """
    warehouse = Warehouse(spark, root)
    tables = [table for table in PUBLISHED_TABLES.values() if warehouse.has(table)]
    if not tables:
        return create_empty_df(
            spark, "table_name STRING, missing_rows BIGINT, surplus_rows BIGINT"
        )
    plan = build_silver_plan(tables)
    rebuilt = Warehouse(spark, arranged=False)
    rebuild(rebuilt, plan, Inputs(spark, root).raw(plan.kinds))

    def diff_table(table: StoredTable) -> DataFrame:
        counts = count_added_and_removed(
            warehouse.read(table),
            rebuilt.read(table),
            table.keys if table.partitioned else (),
        )
        return counts.selectExpr(
            f"'{table.name}' AS table_name",
            "gained AS missing_rows",
            "lost AS surplus_rows",
        )

    return union_all(run_concurrently(spark, diff_table, tables))


def unused_folders(warehouse: Warehouse) -> DataFrame:
    """List each ``folder`` outside its table's published version, with its ``data_files`` count and total ``bytes``."""
    spark = warehouse.spark
    layer_paths = [
        path
        for layer in _VERSIONED_LAYERS
        if files.exists(spark, path := f"{warehouse.root}/{layer}")
    ]
    tables = [
        StoredTable(name=name, schema="")
        for layer_path in layer_paths
        for name in files.list_child_names(spark, layer_path)
    ]
    unused = [
        (table.name, folder)
        for table in tables
        for folder in warehouse.unused_folders(table)
    ]
    files_df = spark.read.load(
        [folder for _, folder in unused], "binaryFile", recursiveFileLookup=True
    )
    sizes_df = files_df.selectExpr(
        "length", "regexp_extract(path, '([^/=]+)/([^/]+=[^/]+/)?[^/]+$') AS name"
    )
    folders_df = create_local_df(spark, unused, "table_name STRING, folder STRING")
    return (
        folders_df.selectExpr("*", "substring_index(folder, '/', -1) AS name")
        .join(sizes_df, "name", "left")
        .groupBy("table_name", "folder")
        .agg(*aliased_exprs(data_files="count(length)", bytes=total("length")))
    )
