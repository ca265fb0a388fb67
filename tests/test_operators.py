"""Test the distributed operators against brute-force references, with settings that force the large-data code paths."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pyarrow as pa
import pytest

from gemtally.analytics import jobs
from gemtally.functions.sql import aliased_exprs
from gemtally.operators.components import connected_components
from gemtally.operators.cooccurrence import count_co_occurrences
from gemtally.operators.cycles import find_three_cycles
from gemtally.operators.joins import fits_broadcast, find_hot_keys, salted_join
from gemtally.operators.least_squares import fit_differences
from gemtally.operators.pagerank import pagerank
from gemtally.operators.quantiles import exact_percentile, twice_median, with_ranks
from gemtally.operators.sequences import (
    with_row_number,
    with_running_maxima,
    with_running_totals,
    with_slice_id,
    with_previous,
)
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows


@pytest.fixture
def frame(spark):
    return lambda rows, columns: spark.createDataFrame(
        pa.table(list(zip(*rows)), names=columns.split())
    )


def generate_skewed_graph(seed):
    """Generate weighted edges, about a third of which touch one hub vertex. Some vertices have no outgoing edges."""
    rng = random.Random(seed)
    vertices = ["hub"] * 5 + [f"v{n}" for n in range(25)]
    edge_counts = Counter(
        (rng.choice(vertices[:-5]), rng.choice(vertices)) for _ in range(250)
    )
    return [
        (source, target, weight)
        for (source, target), weight in edge_counts.items()
        if source != target
    ]


@pytest.mark.parametrize("slice_by", [None, "time DIV 10"])
def test_running_totals_and_lag_carry_across_slices(frame, many_tasks, slice_by):
    rng = random.Random(1)
    groups = {
        key: sorted(rng.sample(range(200), size))
        for key, size in [("hot", 120), ("sparse", 9), (None, 1)]
    }
    df = frame(
        [(key, time) for key, times in groups.items() for time in times], "key time"
    )
    window_kwargs = {"keys": ["key"], "order": ["time"], "slice_by": slice_by}
    assert_same_rows(
        with_previous(
            with_running_totals(df, **window_kwargs, so_far="time"),
            **window_kwargs,
            before="time",
        ),
        [
            (key, time, running_total, sum(times), previous)
            for key, times in groups.items()
            for time, running_total, previous in zip(
                times, accumulate(times), [None, *times]
            )
        ],
    )


def test_skewed_timestamp_is_distributed_across_tasks(frame, many_tasks):
    values = [number if number % 30_000 == 400 else None for number in range(100_000)]
    skewed_df = frame(
        [("hot", 0, number, value) for number, value in enumerate(values)],
        "key time number mark",
    )
    running_max_df = with_running_maxima(
        skewed_df, keys=["key"], order=["time", "number"], latest="mark"
    )
    rows = collect_rows(
        running_max_df.selectExpr("number", "latest", "spark_partition_id()")
    )
    assert_same_rows(
        [row[:2] for row in rows],
        enumerate(accumulate(values, lambda acc, x: x or acc)),
    )
    assert max(Counter(row[2] for row in rows).values()) < len(values) / 3


def test_slice_count_scales_with_square_root_of_row_count(spark, many_tasks):
    def collect_slice_stats(num_rows):
        sliced_df = with_slice_id(
            spark.range(num_rows).selectExpr("-id AS time"), [], ["time"]
        )
        return sorted(
            collect_rows(
                sliced_df.groupBy("slice").agg(
                    *aliased_exprs(first="min(time)", last="max(time)", rows="count(*)")
                )
            )
        )

    small_stats = collect_slice_stats(40_000)
    large_stats = collect_slice_stats(4_000_000)
    assert len(large_stats) <= 12 * len(small_stats)
    assert max(row_count for *_, row_count in large_stats) < 4_000_000 / 50
    assert all(
        previous[2] + 1 == current[1] for previous, current in pairwise(large_stats)
    )


def test_row_numbers_are_consecutive_across_range_partitions(frame, many_tasks):
    words = [f"card {n % 150}" for n in range(200)]
    df = frame([(word,) for word in [None, *words]], "word").repartition(3)
    expected = enumerate([*sorted(words, reverse=True), None], start=1)
    assert_same_rows(with_row_number(df, ["word DESC NULLS LAST"], "place"), expected)


def test_percentiles_are_exact_at_any_magnitude(frame, many_tasks):
    rng = random.Random(2)
    groups = {
        "spread": [
            rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 15))
            for _ in range(301)
        ],
        "close": [10**12 + rng.randrange(50) for _ in range(200)],
        "tied": [0] * 98 + [7, 9],
        "two": [-5, 10],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    histogram_df = frame(rows, "key value").groupBy("key", "value").count()
    ranked_df = with_ranks(histogram_df, keys=["key"], value="value", weight="count")
    assert_same_rows(
        ranked_df.groupBy("key").agg(
            *aliased_exprs(
                middle=twice_median("value"), p99=exact_percentile("value", 99)
            )
        ),
        [("none", None, None)]
        + [
            (
                key,
                2 * statistics.median(values),
                sorted(values)[(99 * len(values) - 1) // 100],
            )
            for key, values in groups.items()
        ],
    )


def test_salted_join_distributes_hot_keys_and_preserves_rows(frame, many_tasks):
    keys = ["o'hot"] * 400 + [None] * 200 + ["cold", "unlisted"]
    labels = {"o'hot": 1, None: 2, "cold": 3}
    facts_df = frame(enumerate(keys), "number key")
    salts = find_hot_keys(
        facts_df.groupBy("key").count(), "key", "count", rows_per_salt=10
    )
    assert salts == {"o'hot": 40, None: 20}

    joined_df = salted_join(
        facts_df,
        frame(labels.items(), "key label"),
        "key",
        salts=salts,
        spread_by="number",
        how="left",
    )
    rows = collect_rows(joined_df.selectExpr("*", "spark_partition_id()"))
    assert_same_rows(
        [row[:3] for row in rows],
        [(number, key, labels.get(key)) for number, key in enumerate(keys)],
    )
    assert max(Counter(row[3] for row in rows).values()) < 200


def test_broadcast_check_counts_bytes_not_rows(frame):
    assert fits_broadcast(frame([("short",), (None,)], "key"), max_bytes=100)
    assert not fits_broadcast(frame([("long" * 30,)], "key"), max_bytes=100)


def test_connected_components_of_chain_star_and_pair(frame, many_tasks):
    edges = (
        [(f"c{n}", f"c{n + 1}") for n in range(150)]
        + [("h", f"h{n}") for n in range(200)]
        + [("p", "p2")] * 2
    )
    members = defaultdict(list)
    for vertex, component in collect_rows(
        connected_components(frame(edges, "source target"), edges_per_chunk=25)
    ):
        members[component].append(vertex)
    component_sizes = sorted(
        ("".join({name[0] for name in names}), len(names)) for names in members.values()
    )
    assert component_sizes == [("c", 151), ("h", 201), ("p", 2)]


def test_finds_three_cycles_with_salted_hub_vertex(frame, many_tasks):
    edges = generate_skewed_graph(3)
    edge_weights = {(source, target): count for source, target, count in edges}
    expected = [
        (a, b, c, ab, bc, edge_weights[c, a])
        for a, b, ab in edges
        for middle, c, bc in edges
        if middle == b and (c, a) in edge_weights and a < min(b, c)
    ]
    assert_same_rows(
        find_three_cycles(frame(edges, "source target weight"), rows_per_salt=8),
        expected,
    )


def compute_reference_pagerank(edges, iterations):
    """Return (vertex, outgoing weight, incoming weight, PageRank score) for each vertex."""
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    scores = dict.fromkeys(out_weights + in_weights, 1.0)
    for _ in range(iterations):
        dangling_share = sum(
            score / len(scores)
            for vertex, score in scores.items()
            if not out_weights[vertex]
        )
        contributions = dict.fromkeys(scores, dangling_share)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            vertex: 0.15 + 0.85 * contribution
            for vertex, contribution in contributions.items()
        }
    return [
        (vertex, out_weights[vertex], in_weights[vertex], score)
        for vertex, score in scores.items()
    ]


def test_pagerank_with_salted_shuffle_joins(frame, many_tasks):
    edges = generate_skewed_graph(4)
    expected = compute_reference_pagerank(edges, iterations=6)
    vertices_df = frame([row[:2] for row in expected], "vertex out_weight")
    scores_df = pagerank(
        frame(edges, "source target weight"),
        vertices_df,
        6,
        rows_per_salt=8,
        max_broadcast_bytes=0,
    )
    assert_same_rows(scores_df, [(row[0], row[3]) for row in expected])


def test_trader_influence_matches_reference_pagerank(spark, data_dir):
    trades = run_reference_sql("linking_trades", data_dir).to_pylist()
    edges = [
        (trade["player_id"], trade["counterparty_player_id"], 1) for trade in trades
    ]
    assert_same_rows(
        jobs.trader_influence_rank(spark, data_dir),
        compute_reference_pagerank(edges, iterations=20),
    )


def test_card_value_index_has_zero_loss_gradient(spark, data_dir):
    result = collect_rows(
        jobs.card_value_index(spark, data_dir).selectExpr(
            "card_id", "trade_count", "ln(value_index)"
        )
    )
    log_values = {card: log_value for card, _, log_value in result}
    gradient = dict(log_values)
    trade_counts = Counter()
    for trade in run_reference_sql("card_swaps", data_dir).to_pylist():
        offered = trade["offered_card_id"]
        requested = trade["requested_card_id"]
        ratio = trade["offered_card_quantity"] / trade["requested_card_quantity"]
        residual = log_values[offered] - log_values[requested] + math.log(ratio)
        gradient[offered] += residual
        gradient[requested] -= residual
        trade_counts.update([offered, requested])
    assert {card: count for card, count, _ in result} == trade_counts
    assert all(abs(value) < 1e-9 for value in gradient.values())


def test_trade_value_flow_counts_both_sides_of_each_trade(spark, data_dir):
    card_values = {
        card: index
        for card, _, index in collect_rows(jobs.card_value_index(spark, data_dir))
    }
    given = defaultdict(list)
    received = defaultdict(list)
    for trade in run_reference_sql("card_swaps", data_dir).to_pylist():
        player = trade["player_id"]
        counterparty = trade["counterparty_player_id"]
        if None not in (player, counterparty) and player != counterparty:
            for side, sender, receiver in (
                ("offered", player, counterparty),
                ("requested", counterparty, player),
            ):
                side_value = (
                    card_values[trade[f"{side}_card_id"]]
                    * trade[f"{side}_card_quantity"]
                )
                given[sender].append(side_value)
                received[receiver].append(side_value)
    assert_same_rows(
        jobs.trade_value_flow(spark, data_dir),
        [
            (
                p,
                len(given[p]),
                sum(given[p]),
                sum(received[p]),
                sum(received[p]) - sum(given[p]),
            )
            for p in given
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_fit_differences_solves_normal_equations(frame, broadcast_bytes):
    rows = [
        ("a", "b", 50, 30.0),
        ("b", "c", 1, -2.0),
        ("a", "c", 3, 0.5),
        ("x", "y", 2, 4.0),
    ]
    fitted = collect_rows(
        fit_differences(
            frame(rows, "item_a item_b observations difference"), broadcast_bytes
        )
    )
    assert {item: count for item, count, _ in fitted} == {
        "a": 53,
        "b": 51,
        "c": 4,
        "x": 2,
        "y": 2,
    }
    coefficients = {item: value for item, _, value in fitted}
    gradient = Counter(coefficients)
    for a, b, count, difference in rows:
        residual = count * (coefficients[a] - coefficients[b]) - difference
        gradient.update({a: residual, b: -residual})
    assert list(gradient.values()) == pytest.approx([0] * 5, abs=1e-10)
    assert coefficients["x"] == pytest.approx(0.8)


def test_co_occurrence_across_tiles(frame, many_tasks):
    rng = random.Random(5)
    decks = {
        f"o{n}": rng.choices([0, 1, 62, 63, 64, 127, 128, 5000], k=rng.randrange(1, 7))
        for n in range(80)
    }
    decks["hoarder"] = list(range(140))
    expected = Counter(
        pair
        for deck in decks.values()
        for pair in combinations_with_replacement(sorted(set(deck)), 2)
    )
    owner_items_df = frame(
        [(owner, item) for owner, deck in decks.items() for item in deck], "owner item"
    )
    counts_df = count_co_occurrences(owner_items_df, pairs_per_salt=4)
    assert_same_rows(
        counts_df, [(*pair, owner_count) for pair, owner_count in expected.items()]
    )
