"""Job entry points for the machine learning models.

``data_dir`` is either a warehouse, whose stored tables are read, or a data folder, from which the tables are derived.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gemtally.learning import forecasts, play_styles, recommendations
from gemtally.learning.snapshots import SNAPSHOT_EVENTS, build_player_snapshots
from gemtally.model import DEFAULT_CUT_OFF
from gemtally.plans import catalog
from gemtally.plans.tables import Tables


def _load_snapshots(spark: SparkSession, data_dir: str, cut_off: date) -> DataFrame:
    return build_player_snapshots(
        Tables(spark, data_dir).read(SNAPSHOT_EVENTS), cut_off
    )


def churn_scores(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict which recently active players will churn in the two weeks from the cut-off."""
    return forecasts.predict_churn(_load_snapshots(spark, data_dir, cut_off))


def payer_conversion_scores(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict which active players who have never paid will purchase in the two weeks from the cut-off."""
    return forecasts.predict_conversion(_load_snapshots(spark, data_dir, cut_off))


def spend_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Forecast each active player's spend over the two weeks from the cut-off."""
    return forecasts.forecast_spend(_load_snapshots(spark, data_dir, cut_off))


def player_behavior_clusters(
    spark: SparkSession, data_dir: str, styles: int = play_styles.NUM_CLUSTERS
) -> DataFrame:
    """Cluster players into play styles by behavior, as a richer grouping than the spend segments."""
    features_df = play_styles.build_behavior_features(
        Tables(spark, data_dir).read(catalog.ACTIVITY)
    )
    return play_styles.assign_play_style_clusters(features_df, styles)


def card_recommendations(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = DEFAULT_CUT_OFF,
    offers: int = recommendations.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend new cards to each player based on what similar players upgrade and request."""
    tables = Tables(spark, data_dir)
    events = tables.read(recommendations.INTERACTION_EVENTS)
    return recommendations.recommend_cards(
        events, tables.inputs.read("card_catalog"), cut_off, offers
    )
