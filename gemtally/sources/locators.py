"""Locators: numeric sort keys for stored tables that let Parquet statistics skip most rows during a lookup.

A locator is a key hash, a date, or a date followed by a hash. It is never null or negative. Different keys may share a
locator, so a lookup can return false positives but never misses a row.
"""

from __future__ import annotations

from gemtally.functions.times import date_of

# The number of low-order locator bits reserved for the hash, below the date.
HASH_BITS = 40
# Parquet skips data at page granularity, so a single lookup reads about this many rows.
ROWS_PER_PAGE = 256

SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
# Most lookup keys are new. Each row group is probed for thousands at once, so its Bloom filter uses 64 bits per row.
BLOOM_FILTER_WRITE_OPTIONS = SORTED_WRITE_OPTIONS | {
    "parquet.block.row.count.limit": 8_192,
    "parquet.bloom.filter.enabled#locator": True,
    "parquet.bloom.filter.fpp#locator": 1e-6,
    "parquet.bloom.filter.max.bytes": 65_536,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def by_key(key: str) -> str:
    """Return a locator expression that clusters rows by key, regardless of date."""
    return f"shiftrightunsigned(xxhash64({key}), 1)"


def by_date(timestamp: str) -> str:
    """Return a locator expression that clusters rows by date. Null dates and those outside this century map to 1970-01-01."""
    return f"shiftleft(bigint(IF({is_in_current_century(timestamp)}, unix_date({date_of(timestamp)}), 0)), {HASH_BITS})"


def by_date_and_key(timestamp: str, key: str) -> str:
    """Return a locator expression that clusters rows by date, then by key."""
    return f"({by_date(timestamp)} + shiftrightunsigned(xxhash64({key}), {64 - HASH_BITS}))"


def extract_date(locator: str) -> str:
    """Return SQL that extracts the date from a locator's high-order bits."""
    return f"date_from_unix_date(int(shiftright({locator}, {HASH_BITS})))"


def shard_index(locator: str, num_shards: int) -> str:
    """Return SQL that maps a ``by_key`` locator to one of ``num_shards`` equal-width ranges."""
    return f"int(shiftright(shiftright({locator}, 32) * {num_shards}, 31))"


def is_in_current_century(timestamp: str) -> str:
    """Return a SQL predicate for the years 2000-2099, so that bad client clocks cannot spread a table over millennia."""
    return f"year({date_of(timestamp)}) DIV 100 = 20"
