"""UTC timestamp arithmetic that does not depend on the session time zone.

Timestamps are ``TIMESTAMP_NTZ`` values in UTC. Spark's ``date_trunc``, ``timestampdiff`` and ``unix_millis``
would convert them using the session time zone, so these functions use only intervals and dates.
"""

from __future__ import annotations

from datetime import date

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
EVENT_DATE = "CAST(event_timestamp AS DATE)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The largest offset from the epoch that a timestamp can represent, in milliseconds (about 292,000 years).
_MAX_MS = (2**63 - 1) // 1000


def from_epoch_ms(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, even an implausible one. Returns null on overflow."""
    in_range = f"{millis} >= {-_MAX_MS} AND {millis} <= {_MAX_MS}"
    return f"IF({in_range}, timestampadd(MILLISECOND, {millis}, {_EPOCH}), NULL)"


def from_instant(instant: str) -> str:
    """Convert a time-zone-aware ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``. An interval would overflow for distant timestamps."""
    return f"({to_epoch_ms(end)} - {to_epoch_ms(start)})"


def to_epoch_ms(time: str) -> str:
    """Convert a timestamp to epoch milliseconds."""
    return f"CAST(CAST({time} - {_EPOCH} AS DECIMAL(16, 3)) * 1000 AS BIGINT)"


def start_of_day(day: date) -> str:
    """Return a timestamp literal for midnight UTC at the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def date_of(time: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({time} AS DATE)"


def days_between(start: str, end: str) -> str:
    """Return the number of calendar days between two timestamps or dates."""
    return f"datediff({date_of(end)}, {date_of(start)})"


def monday_of(time: str) -> str:
    """Truncate a timestamp or date to the Monday that starts its week."""
    return f"trunc({date_of(time)}, 'WEEK')"


def time_bucket(time: str, minutes: int = 60) -> str:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``time``."""
    return f"floor({to_epoch_ms(time)} / {MS_PER_MINUTE * minutes})"


def time_bucket_start(bucket: str, minutes: int = 60) -> str:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return from_epoch_ms(f"{bucket} * {MS_PER_MINUTE * minutes}")
