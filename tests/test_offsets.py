"""Test Kafka offset range operations against Python sets of (topic, partition, offset) positions."""

import random

from gemtally.functions.sql import create_local_df
from gemtally.operators.offsets import (
    merge_ranges,
    compute_offset_ranges,
    filter_outside_ranges,
)
from tests.comparing import assert_same_rows

POSITION_SCHEMA = "topic STRING, kafka_partition INT, kafka_offset BIGINT"
ALL_POSITIONS = [
    (topic, 0, offset)
    for topic in "ab"
    for offset in (*range(4_050, 4_150), 0, 2**63 - 1)
]


def runs_of(positions):
    ranges = []
    for *topic_partition, offset in sorted(set(positions)):
        if (
            ranges
            and ranges[-1][:2] == topic_partition
            and ranges[-1][3] == offset - 1
            and offset % 4_096
        ):
            ranges[-1][3] = offset
        else:
            ranges.append([*topic_partition, offset, offset])
    return ranges


def test_ranges_cover_exactly_the_input_offsets(spark):
    first, second = (
        random.Random(seed).choices(ALL_POSITIONS, k=200) for seed in (1, 2)
    )
    first_ranges_df, second_ranges_df = (
        compute_offset_ranges(create_local_df(spark, positions, POSITION_SCHEMA))
        for positions in (first, second)
    )
    assert_same_rows(first_ranges_df, runs_of(first))
    assert_same_rows(
        merge_ranges(first_ranges_df.union(second_ranges_df).union(first_ranges_df)),
        runs_of(first + second),
    )
    assert_same_rows(
        filter_outside_ranges(
            create_local_df(spark, ALL_POSITIONS, POSITION_SCHEMA), first_ranges_df
        ),
        set(ALL_POSITIONS) - set(first),
    )
