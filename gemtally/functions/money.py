"""Exact currency arithmetic, rounding and spend segmentation.

Tables store dollar amounts as doubles rounded to whole cents. Sums are computed in integer cents, so they
do not depend on Spark's summation order.
"""

from __future__ import annotations

# Each paying segment and its exclusive lower bound on lifetime spend, in dollars.
SEGMENT_THRESHOLDS = (("WHALE", 500), ("DOLPHIN", 50), ("MINNOW", 1))
DEFAULT_SEGMENT = "FREE_TO_PLAY"
SEGMENTS = (*(name for name, _ in SEGMENT_THRESHOLDS), DEFAULT_SEGMENT)


def round_to_cents(amount: str) -> str:
    """Round dollars to cents, half away from zero. Returns null from 10^13 up, where doubles start to lose cents."""
    return f"CAST(try_cast({amount} AS DECIMAL(15, 2)) AS DOUBLE)"


def cents(amount: str) -> str:
    """Convert a dollar amount that is already rounded to cents to integer cents."""
    return f"CAST(rint({amount} * 100) AS BIGINT)"


def cents_to_dollars(amount_cents: str) -> str:
    """Convert integer cents to dollars."""
    return f"(({amount_cents}) / 100D)"


def rounded_ratio(numerator: str, denominator: str, decimal_places: int) -> str:
    """Divide two integers and round exactly, half away from zero. Returns null if the denominator is 0."""
    decimal_ratio = f"try_divide(CAST({numerator} AS DECIMAL(19, 0)), CAST({denominator} AS DECIMAL(19, 0)))"
    return f"CAST(round({decimal_ratio}, {decimal_places}) AS DOUBLE)"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def spend_segment(
    spend_cents: str, thresholds: tuple[tuple[str, int], ...] = SEGMENT_THRESHOLDS
) -> str:
    """Map lifetime spend to a segment. Thresholds are exclusive, so exactly 50.00 dollars is still a MINNOW."""
    when_clauses = " ".join(
        f"WHEN {spend_cents} > {100 * threshold} THEN '{name}'"
        for name, threshold in thresholds
    )
    return f"CASE {when_clauses} ELSE '{DEFAULT_SEGMENT}' END"


PRICE_CENTS = cents("usd_price")
