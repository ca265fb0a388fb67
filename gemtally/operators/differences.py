"""Count the rows that differ between two large tables, using checksums to avoid shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, total
from gemtally.operators.joins import (
    ROWS_ADDED,
    ROWS_REMOVED,
    fits_broadcast,
    semi_join_hashes,
    signed_difference,
)
from gemtally.sources.scratch import checkpointed


def count_added_and_removed(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row counting added (``gained``) and removed (``lost``) rows. Nulls compare equal; duplicates count.

    With ``keys``, which need not be unique or non-null, only a row count and a 128-bit checksum of the full rows are
    shuffled per key. Keys present on only one side are resolved from their counts, and keys with matching checksums
    are treated as unchanged. Rows for the remaining keys are re-read and compared in full.
    """
    if not keys:
        return signed_difference(old, new).selectExpr(
            f"{ROWS_ADDED} AS gained", f"{ROWS_REMOVED} AS lost"
        )

    # Spark's hash functions skip nulls, so add null flags and serialise nested types to preserve each value's position.
    hash_inputs = ", ".join(
        f"isnull({name}), {f'to_json({name})' if '<' in dtype else name}"
        for name, dtype in old.dtypes
    )
    hash_exprs = [
        f"CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(19, 0)) AS hash{seed}"
        for seed in (1, 2)
    ]
    combined = old.selectExpr("*", "false AS is_new").unionByName(
        new.selectExpr("*", "true AS is_new")
    )
    hashed = combined.selectExpr(
        f"xxhash64({', '.join(keys)}) AS key_hash", "is_new", *hash_exprs
    )
    differs = " OR ".join(
        f"sum(IF(is_new, {term}, -{term})) != 0" for term in ("1", "hash1", "hash2")
    )
    agg_exprs = aliased_exprs(
        gained="count_if(is_new)", lost="count_if(NOT is_new)", differs=differs
    )
    changed_keys = hashed.groupBy("key_hash").agg(*agg_exprs).filter("differs")
    by_unresolved_key = changed_keys.groupBy(
        *aliased_exprs(key_hash="IF(gained > 0 AND lost > 0, key_hash, NULL)")
    )
    counts = checkpointed(
        by_unresolved_key.agg(*aliased_exprs(gained="sum(gained)", lost="sum(lost)"))
    )

    resolved_counts = counts.filter("key_hash IS NULL")
    unresolved_keys = counts.filter("key_hash IS NOT NULL").select("key_hash")
    can_broadcast = fits_broadcast(unresolved_keys)
    row_diff_counts = count_added_and_removed(
        *(
            semi_join_hashes(df, keys, unresolved_keys, broadcast=can_broadcast)
            for df in (old, new)
        )
    )
    partial_counts = row_diff_counts.unionByName(resolved_counts.drop("key_hash"))
    return partial_counts.select(
        *aliased_exprs(gained=total("gained"), lost=total("lost"))
    )
