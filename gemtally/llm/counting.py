"""Corpus-wide counts, and per-document sums over models built from them, computed without shuffling any text.

A model that grows with the corpus cannot be broadcast, and joining every token to it would shuffle more data than the
corpus itself. However, a bounded set of the most frequent entries covers nearly all tokens, including every hot key.
Tasks look those up locally, and only the remaining rare tokens are joined to the full model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import aliased_exprs, total
from gemtally.llm.arrays import group_into_lists
from gemtally.llm.frames import materialize
from gemtally.llm.text import iter_text_slices

MAX_TOP_ENTRIES_BYTES = 16 * 2**20
_MAX_PENDING_KEYS = 1_500_000

Counts = tuple[pa.Array, np.ndarray]


def count_keys(
    docs: DataFrame, count_fn: Callable[[pa.Array], Counts], key_type: str
) -> DataFrame:
    """Return the ``count`` of each ``key`` that ``count_fn`` finds in slices of ``text``, pre-aggregating map-side."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[Counts] = []
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                pending.append(count_fn(batch["text"][text_slice]))
                if sum(len(keys) for keys, _ in pending) > _MAX_PENDING_KEYS:
                    pending = [_merge_counts(pending)]
                    if len(pending[0][0]) > _MAX_PENDING_KEYS // 2:
                        yield pa.record_batch(list(pending.pop()), ["key", "count"])
        if pending:
            yield pa.record_batch(list(_merge_counts(pending)), ["key", "count"])

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_partition, f"key {key_type}, count LONG"
    )
    # Each task has already aggregated by key, so Spark's own partial aggregation would only cost time and memory.
    return (
        partial_counts.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def get_top_entries(
    model: DataFrame, entry_bytes_expr: str, max_bytes: int
) -> DataFrame:
    """Return the highest-``count`` entries of a materialized model whose measured total size fits in ``max_bytes``."""
    bucket = F.floor(8 * F.log2("count"))
    bucket_sizes = (
        model.groupBy(bucket.alias("band"))
        .agg(*aliased_exprs(size=total(entry_bytes_expr)))
        .collect()
    )
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return model.filter(bucket > bucket_id)
    return model


def count_rare_keys(
    text_indices: np.ndarray, keys: pa.Array, text_count: int
) -> pa.ListArray:
    """Count the occurrences of ``keys`` per text, returning a list of ``(key, times)`` structs for each text."""
    encoded = keys.dictionary_encode()
    packed_pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(packed_pairs & 0xFFFFFFFF), counts], ["key", "times"]
    )
    return group_into_lists(packed_pairs >> 32, entries, text_count)


def add_rare_keys(
    partial_sums: DataFrame, model: DataFrame, term_exprs: Mapping[str, str]
) -> DataFrame:
    """Complete the partial sums with the keys in the ``rare`` column, which holds the output of ``count_rare_keys``.

    For each occurrence of a key in ``model``, every column named in ``term_exprs`` is incremented by its expression
    over the model's columns. Keys missing from the model contribute nothing.
    """
    with_row_id = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    matched = with_row_id.select("row", F.inline("rare")).join(model, "key")
    sum_exprs = {
        f"rare_{name}": f"sum(times * ({term}))" for name, term in term_exprs.items()
    }
    joined = with_row_id.drop("rare").join(
        matched.groupBy("row").agg(*aliased_exprs(**sum_exprs)), "row", "left"
    )
    totals = {name: F.expr(f"{name} + coalesce(rare_{name}, 0)") for name in term_exprs}
    return joined.withColumns(totals).drop("row", *sum_exprs)


def _merge_counts(partial_counts: list[Counts]) -> Counts:
    encoded = pa.concat_arrays([keys for keys, _ in partial_counts]).dictionary_encode()
    sums = np.bincount(
        encoded.indices.to_numpy(),
        np.concatenate([counts for _, counts in partial_counts]),
    )
    return encoded.dictionary, sums.astype(np.int64)
