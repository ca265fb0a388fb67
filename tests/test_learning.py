"""Test the ML models against post-cutoff outcomes and on sparse or degenerate training data."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from gemtally.learning import jobs
from gemtally.model import DEFAULT_CUT_OFF, EVENT_KINDS, PURCHASES, UPGRADES
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows
from tests.games import CARDS, make_event, generate_deliveries

CUT_OFF = pd.Timestamp(DEFAULT_CUT_OFF)
HORIZON = pd.Timedelta(days=14)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, sample_data, odd_data, empty_data):
    """Return each test dataset in turn. Only the largest sample is big enough to evaluate accuracy."""
    return {"sample": sample_data("0.1"), "odd": odd_data, "empty": empty_data}[
        request.param
    ]


@pytest.fixture
def is_large(data_dir, sample_data):
    return data_dir == sample_data("0.1")


@cache
def events_of(data_dir):
    columns = [
        "event_kind",
        "player_id",
        "event_timestamp",
        "cents",
        "card_id",
        "requested_card_id",
    ]
    return (
        run_reference_sql("every_event", data_dir)
        .select(columns)
        .to_pandas()
        .dropna(subset="player_id")
    )


def compute_player_outcomes(data_dir):
    """Return each recently active player's pre-cutoff purchase count and activity within the prediction horizon."""
    events = events_of(data_dir)
    event_time = events.event_timestamp
    is_purchase = events.event_kind == PURCHASES.name
    in_horizon = event_time.between(CUT_OFF, CUT_OFF + HORIZON, "left")
    metrics = {
        "recent": event_time.between(CUT_OFF - HORIZON, CUT_OFF, "left"),
        "paid": is_purchase & (event_time < CUT_OFF),
        "events": in_horizon,
        "purchases": is_purchase & in_horizon,
        "cents": events.cents.where(in_horizon),
    }
    return pd.DataFrame(metrics).groupby(events.player_id).sum().query("recent > 0")


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_scores(spark, data_dir, is_large):
    result = jobs.churn_scores(spark, data_dir).toArrow().to_pandas()
    assert_same_rows(
        zip(result.player_id, result.churned),
        (compute_player_outcomes(data_dir).events == 0).items(),
    )
    assert result.churn_score.between(0, 1).all()
    if is_large:
        assert compute_roc_auc(result.churn_score, result.churned) >= 0.8


def test_conversion_scores(spark, data_dir, is_large):
    result = jobs.payer_conversion_scores(spark, data_dir).toArrow().to_pandas()
    converted = compute_player_outcomes(data_dir).query("paid == 0").purchases > 0
    assert_same_rows(zip(result.player_id, result.converted), converted.items())
    assert result.conversion_score.between(0, 1).all()
    if is_large:
        assert compute_roc_auc(result.conversion_score, result.converted) >= 0.75


def test_spend_forecast(spark, data_dir, is_large):
    result = jobs.spend_forecast(spark, data_dir).toArrow().to_pandas()
    spend_usd = compute_player_outcomes(data_dir).cents.clip(lower=0) / 100
    assert_same_rows(zip(result.player_id, result.actual_usd), spend_usd.items())
    assert result.forecast_usd.between(0, np.inf, "left").all()
    if is_large:
        log_actual = np.log1p(result.actual_usd)
        assert np.sqrt(
            np.mean((np.log1p(result.forecast_usd) - log_actual) ** 2)
        ) <= 0.7 * log_actual.std(ddof=0)


def test_player_behavior_clusters(spark, data_dir, is_large):
    result = jobs.player_behavior_clusters(spark, data_dir).toArrow()
    expected = []
    for player, events in events_of(data_dir).groupby("player_id"):
        kind_counts = Counter(events.event_kind)
        active_days = {
            timestamp.date()
            for timestamp in events.event_timestamp
            if not pd.isna(timestamp)
        }
        expected.append(
            (
                player,
                *(kind_counts[kind.name] for kind in EVENT_KINDS),
                len(active_days),
                events.cents.sum() / 100,
            )
        )
    assert_same_rows(result.drop("cluster_id"), expected)

    features = result.to_pandas().set_index("player_id")
    cluster_ids = features.pop("cluster_id")
    assert cluster_ids.between(0, 4).all()
    if is_large:
        log_features = np.log1p(features.clip(lower=0))
        standardized = (log_features - log_features.mean()) / log_features.std()
        residuals = standardized - standardized.groupby(cluster_ids).transform("mean")
        assert np.sum(residuals.to_numpy() ** 2) <= 0.38 * np.sum(
            standardized.to_numpy() ** 2
        )


def test_card_recommendations(spark, data_dir, is_large):
    cards = sorted(
        pq.read_table(f"{data_dir}/card_catalog.parquet")["card_id"].to_pylist()
    )
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for row in events_of(data_dir).dropna(subset="event_timestamp").itertuples():
        if (card := row.card_id or row.requested_card_id) in cards:
            (history if row.event_timestamp < CUT_OFF else holdout)[row.player_id].add(
                card
            )
    for player, rank, card in collect_rows(jobs.card_recommendations(spark, data_dir)):
        recommendations[player][card] = rank

    assert recommendations.keys() <= history.keys()
    for player, seen in history.items():
        assert recommendations[player].keys() <= set(cards) - seen
        assert sorted(recommendations[player].values()) == list(
            range(1, min(5, len(cards) - len(seen)) + 1)
        )
    if is_large:
        popularity = Counter(card for seen in history.values() for card in seen)
        ranked_cards = sorted(cards, key=lambda card: -popularity[card])
        baseline = {
            player: [card for card in ranked_cards if card not in seen][:5]
            for player, seen in history.items()
        }
        hits, baseline_hits = (
            sum(not holdout[p].isdisjoint(recs[p]) for p in history)
            for recs in (recommendations, baseline)
        )
        assert hits >= 1.4 * baseline_hits


def test_events_at_or_after_cutoff_do_not_leak_into_scores(spark, folder):
    def compute_scores():
        return collect_rows(jobs.churn_scores(spark, folder.path).drop("churned"))

    folder.deliver(*generate_deliveries(seed=7, per_kind=60))
    before = compute_scores()
    players = ["newcomer", *(player for player, _ in before[::2])]
    folder.deliver(
        *(
            make_event(PURCHASES, f"later {p}", p, str(DEFAULT_CUT_OFF), usd_price=99.0)
            for p in players
        )
    )
    assert_same_rows(compute_scores(), before)


@pytest.mark.parametrize(
    "first_seen", ["2025-03-01", "2025-02-16"], ids=["no history", "one example"]
)
def test_scores_single_player_dataset(spark, folder, first_seen):
    folder.deliver(
        *(make_event(UPGRADES, card, "p", "2025-03-02", card_id=card) for card in CARDS)
    )
    folder.deliver(make_event(UPGRADES, "first", "p", first_seen))
    for job in (jobs.churn_scores, jobs.spend_forecast):
        ((_, score, _),) = collect_rows(job(spark, folder.path))
        assert 0 <= score <= 1


def test_identical_players_share_a_cluster_and_full_collections_get_no_recommendations(
    spark, folder
):
    folder.deliver(
        *(
            make_event(UPGRADES, p + card, p, "2025-03-02", card_id=card)
            for card in CARDS
            for p in "pqr"
        )
    )
    assert [
        row[-1]
        for row in collect_rows(jobs.player_behavior_clusters(spark, folder.path))
    ] == [0, 0, 0]
    assert collect_rows(jobs.card_recommendations(spark, folder.path)) == []


def test_recommendations_support_large_catalog(spark, folder):
    folder.add("card_catalog", [(f"c{n:04}", "RARE", 1) for n in range(3_000)])
    decks = {
        "p": ["c2999", "c2500"],
        "q": ["c2999"],
        "r": ["c0007"],
        "s": ["c0007"],
        "t": ["c0007"],
    }
    folder.deliver(
        *(
            make_event(UPGRADES, p + card, p, "2025-03-02", card_id=card)
            for p in decks
            for card in decks[p]
        )
    )
    recommendations_df = (
        jobs.card_recommendations(spark, folder.path)
        .where("player_id = 'q'")
        .drop("player_id")
    )
    assert_same_rows(
        recommendations_df, enumerate(["c2500", "c0007", "ant", "bat", "c0000"], 1)
    )
