"""Join helpers that broadcast small inputs and salt hot keys, and remain correct when neither applies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import aliased_exprs, is_in, total

MAX_BROADCAST_BYTES = 128 * 2**20
# A broadcast hash table is several times the size of its keys, and a job may hold one per table on the driver.
MAX_KEY_BYTES = 4 * 2**20
HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096

# Aggregate expressions over the output of ``signed_difference``.
ROWS_ADDED = total("greatest(change, 0)")
ROWS_REMOVED = total("greatest(-change, 0)")


def fits_broadcast(keys: DataFrame, max_bytes: int = MAX_KEY_BYTES) -> bool:
    """Measure a DataFrame of string and fixed-width columns and return whether it is small enough to broadcast."""
    string_lengths = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in keys.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{8 * (len(keys.columns) + 1)}L", *string_lengths])
    return keys.selectExpr(total(row_bytes)).first()[0] <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within ``max_bytes``."""
    return F.broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def null_safe_join_condition(
    keys: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    return F.expr(
        " AND ".join(f"{left_alias}.{key} <=> {right_alias}.{key}" for key in keys)
    )


def having_keys(rows: DataFrame, keys: DataFrame, *, broadcast: bool) -> DataFrame:
    """Return rows with a match in ``keys`` (null-safe semi join). Broadcasting ``keys`` avoids shuffling ``rows``."""
    return _filter_by_keys(rows, keys, broadcast, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame, *, broadcast: bool) -> DataFrame:
    """Return rows with no match in ``keys`` (null-safe anti join), the complement of ``having_keys``."""
    return _filter_by_keys(rows, keys, broadcast, "left_anti")


def semi_join_hashes(
    rows: DataFrame, keys: Sequence[str], key_hashes: DataFrame, *, broadcast: bool
) -> DataFrame:
    """Return rows whose ``xxhash64`` of ``keys`` is in ``key_hashes``, a compact single-column key list.

    If ``broadcast`` is false, a shuffle hash hint prevents auto-broadcast, because Spark can severely underestimate
    the size of a checkpoint.
    """
    hinted_hashes = key_hashes.toDF("_hash").hint(
        "broadcast" if broadcast else "shuffle_hash"
    )
    return rows.join(
        hinted_hashes, F.expr(f"xxhash64({', '.join(keys)}) = _hash"), "left_semi"
    )


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, broadcast: bool, how: str
) -> DataFrame:
    aliased_keys = (F.broadcast(keys) if broadcast else keys).alias("chosen")
    return rows.alias("candidate").join(
        aliased_keys, null_safe_join_condition(keys.columns, "candidate", "chosen"), how
    )


def signed_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between two DataFrames, with ``change`` = new count - old count."""
    combined = old.selectExpr("*", "-1 AS change").unionByName(
        new.selectExpr("*", "1 AS change")
    )
    return (
        combined.groupBy(*old.columns)
        .agg(*aliased_exprs(change="sum(change)"))
        .filter("change != 0")
    )


def find_hot_keys(
    counts: DataFrame, key: str, rows: str, rows_per_salt: int = HOT_KEY_ROWS
) -> dict[str | None, int]:
    """Given row counts per string key, return the number of salts for each key with too many rows for one task.

    Only the top ``MAX_HOT_KEYS`` keys are returned. Any hot key beyond that limit holds less than 0.1% of all rows,
    and ``salted_join`` joins it without salting.
    """
    hot_keys = counts.selectExpr(key, f"{rows} AS key_rows").filter(
        f"key_rows > {rows_per_salt}"
    )
    top_keys = hot_keys.orderBy(F.desc("key_rows")).limit(MAX_HOT_KEYS).collect()
    return {
        value: min(-(-row_count // rows_per_salt), MAX_SALTS)
        for value, row_count in top_keys
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    salts: dict[str | None, int],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which must have one row per ``key``, using null-safe equality.

    Fact rows for each key in ``salts`` are distributed across its salt buckets by a hash of ``spread_by``, and the
    key's lookup row is replicated to every bucket.
    """
    output_cols = [f"fact.{name}" for name in facts.columns] + [
        f"found.{name}" for name in lookup.columns if name != key
    ]
    join_keys = [key]
    if salts:
        salt_count = _salt_count_sql(key, salts)
        facts = facts.selectExpr("*", f"pmod(hash({spread_by}), {salt_count}) AS _salt")
        lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
        )
        join_keys.append("_salt")
    return (
        facts.alias("fact")
        .join(
            lookup.alias("found"),
            null_safe_join_condition(join_keys, "fact", "found"),
            how,
        )
        .selectExpr(*output_cols)
    )


def _salt_count_sql(key: str, salts: dict[str | None, int]) -> str:
    """Build SQL for a key's salt count. Rounding up to powers of two limits it to about a dozen set lookups."""
    keys_by_salt_count: dict[int, list[str]] = {}
    for value, count in salts.items():
        if value is not None:
            keys_by_salt_count.setdefault(1 << (count - 1).bit_length(), []).append(
                value
            )
    branches = " ".join(
        f"WHEN {is_in(key, values)} THEN {count}"
        for count, values in keys_by_salt_count.items()
    )
    return f"CASE WHEN {key} IS NULL THEN {salts.get(None, 1)} {branches} ELSE 1 END"
