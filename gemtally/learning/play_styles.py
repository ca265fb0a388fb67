"""Cluster players into play styles based on their activity and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtally.functions.money import PRICE_CENTS, cents_to_dollars
from gemtally.functions.sql import aliased_exprs, total
from gemtally.functions.times import EVENT_DATE
from gemtally.model import CHESTS, PURCHASES, TRADES, UPGRADES
from gemtally.sources.scratch import checkpointed

NUM_CLUSTERS = 5

_EVENT_KIND_BY_COUNT_COLUMN = {
    "purchases": PURCHASES,
    "upgrades": UPGRADES,
    "chests": CHESTS,
    "trades": TRADES,
}
_FEATURE_COLUMNS = (*_EVENT_KIND_BY_COUNT_COLUMN, "active_days", "total_spend_usd")


def build_behavior_features(events: DataFrame) -> DataFrame:
    """Aggregate event counts by kind, active days and total spend for each player."""
    count_exprs = {
        name: f"count_if(event_kind = '{kind.name}')"
        for name, kind in _EVENT_KIND_BY_COUNT_COLUMN.items()
    }
    return (
        events.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            *aliased_exprs(
                **count_exprs,
                active_days=f"count(DISTINCT {EVENT_DATE})",
                total_spend_usd=cents_to_dollars(total(PRICE_CENTS)),
            )
        )
    )


def assign_play_style_clusters(
    features_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a ``cluster_id`` to the output of ``build_behavior_features``, using k-means on standardised log features."""
    players = checkpointed(features_df)
    log_exprs = [f"log1p(greatest({column}, 0))" for column in _FEATURE_COLUMNS]
    # Round the standard deviation so that it is exactly zero for a constant feature.
    moments = players.selectExpr(
        *(f"array(avg({expr}), round(stddev_pop({expr}), 12))" for expr in log_exprs)
    ).first()
    if not any(stddev for _, stddev in moments):
        return players.selectExpr("*", "0 AS cluster_id")
    scaled_exprs = [
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(log_exprs, moments)
    ]
    vectorized_df = players.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id").fit(
        vectorized_df
    )
    return model.transform(vectorized_df).drop("features")
