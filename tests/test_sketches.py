"""Test sketch-based estimates against exact values."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pyarrow as pa
import pytest

from gemtally.analytics import jobs, sketches
from tests.comparing import run_reference_sql, collect_rows


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[0]: row[1:4]
        for row in collect_rows(run_reference_sql("rolling_active_users", data_dir))
    }
    estimates = collect_rows(jobs.approx_active_users(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(exact)
    for day, *counts in estimates:
        assert counts == pytest.approx(exact[day], rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_merge_over_date_range(spark):
    events = spark.range(600_000).selectExpr(
        "CAST(id % 250000 AS STRING) AS player_id",
        "timestampadd(DAY, id DIV 200000, TIMESTAMP_NTZ '2025-01-01') AS event_timestamp",
    )
    daily_sketches = spark.createDataFrame(
        sketches.build_daily_player_sketches(events).toArrow()
    )
    assert max(len(row[1]) for row in collect_rows(daily_sketches)) < 17_000
    ((player_count,),) = collect_rows(
        sketches.estimate_active_users_between(
            daily_sketches, date(2025, 1, 2), date(2025, 1, 9)
        )
    )
    assert player_count == pytest.approx(250_000, rel=0.05)


def assert_ranks_are_close(estimates, profiles):
    spends_by_group = defaultdict(list)
    for profile in profiles.sort_by("total_spend_usd").to_pylist():
        if profile["player_id"] is not None:
            for group in ("ALL", profile["player_segment"]):
                spends_by_group[group].append(profile["total_spend_usd"])
    rows = collect_rows(estimates)
    assert sorted(row[:2] for row in rows) == [
        (group, p) for group in sorted(spends_by_group) for p in (25, 50, 75, 90, 99)
    ]
    for group, percentile, player_count, spend in rows:
        spends = spends_by_group[group]
        min_rank = bisect_left(spends, spend) + 1
        max_rank = bisect_right(spends, spend)
        target_rank = percentile * player_count / 100
        tolerance = 0.005 * player_count + 1
        assert player_count == len(spends)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_spend_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    profiles = run_reference_sql("silver_player_profiles", data_dir)
    assert_ranks_are_close(jobs.approx_spend_quantiles(spark, data_dir), profiles)


def test_spend_quantiles_are_accurate_beyond_sketch_capacity(spark):
    rng = random.Random(1)
    profiles = pa.Table.from_pylist(
        [
            {
                "player_id": str(n),
                "player_segment": rng.choice("AAB"),
                "total_spend_usd": rng.paretovariate(1),
            }
            for n in range(100_000)
        ]
    )
    assert_ranks_are_close(
        sketches.estimate_spend_quantiles(
            spark.createDataFrame(profiles).repartition(8)
        ),
        profiles,
    )


def assert_heavy_hitters_found(estimates, deliveries):
    exact_counts = Counter(
        collect_rows(deliveries.select(["event_kind", "player_id"]).drop_null())
    )
    totals = Counter(kind for kind, _ in exact_counts.elements())
    reported = collect_rows(estimates)
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    } <= {row[:2] for row in reported}
    for kind, player, estimate, kind_total in reported:
        assert kind_total == totals[kind]
        assert (
            abs(estimate - exact_counts[kind, player])
            <= 0.001 * kind_total
            <= exact_counts[kind, player]
        )


def test_finds_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_found(
        jobs.approx_heavy_players(spark, data_dir),
        run_reference_sql("every_delivery", data_dir),
    )


def test_finds_heavy_hitters_beyond_sketch_capacity(spark):
    player_id_expr = """CASE WHEN id % 500 = 1 THEN 'just heavy' WHEN id % 1001 = 2 THEN 'too light'
        WHEN id % 3 = 0 THEN 'bot' ELSE CAST(id AS STRING) END"""
    deliveries = spark.range(300_000).selectExpr(
        "'chests' AS event_kind", f"{player_id_expr} AS player_id"
    )
    assert_heavy_hitters_found(
        sketches.find_heavy_hitters(deliveries), deliveries.toArrow()
    )
