"""Consistent sharding with a Maglev lookup table (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized table, and the shards take turns claiming their next
free slot. Slot counts of equally weighted shards therefore differ by at most one. A permutation depends only on the
shard's name, so adding or removing a shard reassigns few other slots. Assigning a row takes one hash and one lookup.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**22


def make_equal_weight_shards(num_shards: int) -> dict[str, float]:
    """Return a name-to-weight mapping of ``num_shards`` equally weighted shards."""
    return {f"shard-{index:05d}": 1.0 for index in range(num_shards)}


def build_lookup_table(
    weights: Mapping[str, float], num_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Return the shard name for each slot. Shards claim slots in proportion to their weight, with ties broken by name."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("There must be a shard, and every weight must be positive.")
    if not max(2, len(weights)) <= num_slots <= MAX_SLOTS or any(
        num_slots % n == 0 for n in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime between the number of shards and {MAX_SLOTS}."
        )
    # The table size is prime, so any stride visits every slot.
    next_slot = {
        name: xxhash.xxh64_intdigest(name.encode(), seed=0) % num_slots
        for name in weights
    }
    stride = {
        name: xxhash.xxh64_intdigest(name.encode(), seed=1) % (num_slots - 1) + 1
        for name in weights
    }
    turn_heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
    shard_by_slot: dict[int, str] = {}
    while len(shard_by_slot) < num_slots:
        _, name, turn = turn_heap[0]
        while next_slot[name] in shard_by_slot:
            next_slot[name] = (next_slot[name] + stride[name]) % num_slots
        shard_by_slot[next_slot[name]] = name
        heapq.heapreplace(turn_heap, ((turn + 1) / weights[name], name, turn + 1))
    return [shard_by_slot[slot] for slot in range(num_slots)]


def assign_shards(
    df: DataFrame, lookup_table: Sequence[str], key_col: str = "doc_id"
) -> DataFrame:
    """Add the ``slot`` that ``key_col`` hashes to and the ``shard`` that ``lookup_table`` maps that slot to.

    The lookup table is broadcast to avoid a shuffle. Assignment depends only on the key, so rows with equal keys,
    including null, share a shard regardless of their text. Existing ``slot`` and ``shard`` columns are replaced; all
    rows and other columns are preserved. Empty input returns an empty DataFrame.
    """
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(len(lookup_table)), "shard": list(lookup_table)})
    )
    slot = F.pmod(F.xxhash64(key_col), F.lit(len(lookup_table))).alias("slot")
    joined_df = df.select(F.struct("*").alias("row"), slot).join(
        F.broadcast(lookup_df), "slot"
    )
    input_cols = [
        F.col("row")[name].alias(name) for name in df.drop("slot", "shard").columns
    ]
    return joined_df.select(*input_cols, "slot", "shard")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Spark splits a shard that is too large for one task across multiple files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
