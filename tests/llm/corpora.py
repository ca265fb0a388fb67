"""Builders for small test corpora. All texts, labels, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ ü".split()
_WORDS = ["the", "of", "and"] * 150 + [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "s")
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "found",
        "more",
        "score",
        "rank",
        "start",
        "length",
        "offset",
        "digest",
        "count",
        "key",
        "value",
    ),
    *(
        "values",
        "path",
        "labels",
        "draw",
        "text_hash",
        "new_text",
        "first",
        "block",
        "host",
        "site",
        "good",
        "x",
    ),
)


def prose(seed: object, words: int = 60) -> str:
    """Generate deterministic text with the given number of words."""
    return " ".join(random.Random(str(seed)).choices(_WORDS, k=words))


LONG_TEXT = prose("long", 500_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Two words",
    "Éé ß İ 語😀 nul\x00byte, it's <|endoftext|> J̌.",
    "x" * 5_000,
    "again " * 300,
]


def make_edge_case_rows(
    first_id: int = 1_000_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, short and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    dup_text = prose("twice")
    other_text = prose("other")
    duplicates = [
        (-1, dup_text),
        (-1, dup_text),
        (-2, other_text),
        (-2, dup_text + " more"),
        (None, other_text),
        (None, prose("no id")),
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT], first_id),
        *duplicates,
        (None, None),
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions and an extra column for each conflicting column name."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    ]
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text[, source[, language]]) rows. Omitted fields are null."""
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
    return table(spark, rows, **columns).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
