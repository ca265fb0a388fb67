"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtally.functions.sql import with_pushdown_barrier, total
from gemtally.llm.text import iter_text_slices
from gemtally.operators.joins import find_hot_keys, salted_join
from gemtally.sources.scratch import resolve_output_folder

MAX_SAMPLE_BYTES = 128 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Leave headroom: buffers grow in powers of two, and a batch includes the row that exceeds this limit.
_MAX_ARROW_BATCH_BYTES = 7_500_000
# ``monotonically_increasing_id`` starts each partition at a multiple of this value.
_IDS_PER_TASK = 2**33


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    The default allows batches of up to 64 MB, and every task holds several copies outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES)


def materialize(
    df: DataFrame, folder: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder, or to an empty ``folder``, and read it back.

    Like a checkpoint, the result survives executor loss. Unlike one, it is compressed and supports column pruning.
    """
    spark = df.sparkSession
    folder = resolve_output_folder(spark, folder)
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.option("parquet.compression.codec.zstd.level", 1).parquet(
        folder, "append", compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(folder)


def with_sort_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize ``df`` and add each row's zero-based ``position`` in a distributed sort, with nulls first.

    Tied rows can span partitions, which avoids skew. Only per-partition row counts are collected to the driver.
    """
    tiebreak_df = materialize(
        df.withColumn("tiebreak", F.monotonically_increasing_id())
    )
    sorted_df = tiebreak_df.orderBy(*order_by, "tiebreak").drop("tiebreak")
    numbered_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_expr = f"int(position DIV {_IDS_PER_TASK})"
    counts = dict(numbered_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return numbered_df.withColumn(
        "position", F.expr(f"{offset_expr} + position % {_IDS_PER_TASK}")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def apply_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, in size-bounded slices that never split a text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.col(column).cast("string")
    )


def replace_text(docs: DataFrame, text_expr: str) -> DataFrame:
    """Flatten the ``row`` struct with ``text`` set to ``text_expr``, recomputing any ``n_chars`` where the text changes."""
    row_schema = docs.schema["row"].dataType
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.expr("new_text <=> row.text"), F.col("row.n_chars")).otherwise(
                length
            ),
        )
    return (
        docs.selectExpr("row", with_pushdown_barrier(new_text=text_expr))
        .select(row.alias("row"))
        .select("row.*")
    )


def attach(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    *,
    weight: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` many-to-one to a materialized ``lookup`` whose ``weight`` column holds the fact count per key.

    Fact rows with hot keys are salted by ``spread_by``.
    """
    return salted_join(
        facts,
        lookup,
        join_key,
        salts=find_hot_keys(lookup, join_key, weight),
        spread_by=spread_by,
        how=how,
    )


def sample_labels(
    labels: DataFrame, columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labelled documents as ``doc_id`` and a ``labels`` array.

    Labels are encoded as 1, 0, or -1 for null. If a document has several values for a label, the maximum is used.
    """
    label_columns = [
        F.coalesce(F.max((F.col(name).cast("double") > 0).cast("int")), F.lit(-1))
        for name in columns
    ]
    doc_labels_df = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.array(*label_columns).alias("labels"))
    )
    return (
        doc_labels_df.filter("array_max(labels) >= 0")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def sample_within_bytes(
    examples: DataFrame, size_expr: str, max_bytes: int
) -> DataFrame:
    """Downsample materialized training examples to about ``max_bytes`` if their total size exceeds it.

    ``size_expr`` gives each row's size in bytes. Rows are selected by the hash column ``draw``.
    """
    total_bytes = examples.selectExpr(total(size_expr)).first()[0]
    fraction = max_bytes / max(total_bytes, 1)
    return examples.filter(F.pmod("draw", F.lit(2**30)) < fraction * 2**30)


def collect_sample(examples: DataFrame, size_expr: str, max_bytes: int) -> pa.Table:
    """Collect the result of ``sample_within_bytes`` as an Arrow table sorted by ``draw``."""
    return sample_within_bytes(examples, size_expr, max_bytes).toArrow().sort_by("draw")
