"""Item co-occurrence counts across owners, computed as a blocked matrix product."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, over
from gemtally.operators.joins import HOT_KEY_ROWS
from gemtally.operators.kernels import MASK_BITS, chunks, mask_products

# Well below 2**24, so per-chunk counts are exact in float32.
_ROWS_PER_CHUNK = 100_000


def count_co_occurrences(
    holdings: DataFrame, pairs_per_salt: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count the ``owners`` of both items for each co-occurring pair with ``item_a`` <= ``item_b``.

    ``holdings`` has ``owner`` and a zero-based integer ``item``; duplicates are ignored. Instead of collecting or
    pairing an owner's items, this encodes them as one bitmask per tile of 64 ids and multiplies the masks of many
    owners in a batch. Assign the lowest ids to the most common items so that most owners span few tiles. The
    self-join on tiles is salted for owners that span very many.
    """
    masks = holdings.groupBy("owner", *aliased_exprs(tile=f"item DIV {MASK_BITS}")).agg(
        *aliased_exprs(mask=f"bit_or(shiftleft(1L, CAST(item % {MASK_BITS} AS INT)))")
    )
    salted = masks.selectExpr(
        "*", f"ceil(pow(count(*) {over(['owner'])}, 2) / {pairs_per_salt}) AS salts"
    )
    left = salted.selectExpr(
        "owner", "pmod(hash(tile), salts) AS salt", "tile AS tile_a", "mask AS mask_a"
    )
    right = salted.selectExpr(
        "owner",
        "explode(sequence(0, salts - 1)) AS salt",
        "tile AS tile_b",
        "mask AS mask_b",
    )
    return (
        left.join(right, ["owner", "salt"])
        .filter("tile_a <= tile_b")
        .drop("owner", "salt")
        .mapInArrow(
            lambda batches: map(mask_products, chunks(batches, _ROWS_PER_CHUNK)),
            "item_a BIGINT, item_b BIGINT, owners BIGINT",
        )
        .groupBy("item_a", "item_b")
        .agg(*aliased_exprs(owners="sum(owners)"))
    )
