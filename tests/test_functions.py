"""Test the scalar SQL expressions against exact arithmetic in Python."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa

from gemtally.functions.money import (
    cents,
    cents_to_dollars,
    rounded_ratio,
    spend_segment,
)
from gemtally.functions.sql import quoted
from gemtally.functions.times import (
    days_between,
    from_epoch_ms,
    monday_of,
    time_bucket_start,
    time_bucket,
    to_epoch_ms,
)
from tests.comparing import collect_rows
from tests.games import at


def evaluate_expressions(spark, values, *expressions):
    """Evaluate the expressions over a column ``x`` and return one tuple per input value."""
    return collect_rows(
        spark.createDataFrame(pa.table({"x": list(values)})).selectExpr(*expressions)
    )


def test_ratios_round_exactly_half_away_from_zero(spark):
    def expected_ratio(numerator, denominator):
        magnitude = math.floor(
            abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2)
        )
        return math.copysign(magnitude, numerator) / 100

    numerators = range(-1100, 1100)
    denominators = (3, 8, 200, 1000)
    results = evaluate_expressions(
        spark,
        numerators,
        *(rounded_ratio("x", str(denom), 2) for denom in (*denominators, 0)),
    )
    assert results == [
        (*(expected_ratio(num, denom) for denom in denominators), None)
        for num in numerators
    ]


def test_cents_to_dollars_round_trip_is_lossless(spark):
    amounts = [*range(-500, 3000), 10**15 - 1, 1 - 10**15]
    assert evaluate_expressions(spark, amounts, cents(cents_to_dollars("x"))) == [
        (amount,) for amount in amounts
    ]


def test_spend_segment_starts_one_cent_above_threshold(spark):
    segments = {
        None: "FREE_TO_PLAY",
        -60_000: "FREE_TO_PLAY",
        100: "FREE_TO_PLAY",
        101: "MINNOW",
        5_000: "MINNOW",
        5_001: "DOLPHIN",
        50_000: "DOLPHIN",
        50_001: "WHALE",
    }
    assert evaluate_expressions(spark, segments, spend_segment("x")) == [
        (name,) for name in segments.values()
    ]


def test_time_arithmetic_is_utc_across_dst_transitions_and_before_epoch(spark):
    timestamps = [
        "2025-03-09 02:30",
        "2025-03-09 23:59:59.999",
        "2025-03-10",
        "2025-11-02 01:30",
        "1969-12-31 23:59:59.999",
    ]
    time_expr = from_epoch_ms("x")
    results = evaluate_expressions(
        spark,
        map(at, timestamps),
        to_epoch_ms(time_expr),
        monday_of(time_expr),
        time_bucket_start(time_bucket(time_expr)),
        days_between("DATE '2025-03-09'", time_expr),
    )
    for timestamp, result in zip(timestamps, results, strict=True):
        parsed = datetime.fromisoformat(timestamp)
        day = parsed.date()
        hour = parsed.replace(minute=0, second=0, microsecond=0)
        assert result == (
            at(timestamp),
            day - timedelta(day.weekday()),
            hour,
            (day - date(2025, 3, 9)).days,
        )


def test_quoted_string_literals_round_trip(spark):
    strings = ("it's", "back\\slash\\", "\\'; --", "é\n")
    assert evaluate_expressions(spark, [0], *map(quoted, strings)) == [strings]
