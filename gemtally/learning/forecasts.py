"""Predict churn, first purchases and spend over the next two weeks with generalised linear models.

Each model is trained on the historical snapshots from ``build_player_snapshots`` and scores the snapshot at the
cut-off. The actual outcome is returned alongside the score for evaluation; it does not affect any score.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from gemtally.sources.scratch import checkpointed

_RIDGE_PENALTY = 0.01

# Round scores so that they do not depend on the order in which partial results from tasks are summed.
_SCORE_DECIMAL_PLACES = 6


def predict_churn(snapshots: DataFrame) -> DataFrame:
    """Predict each recently active player's probability of having no events within the horizon."""
    predictions = _fit_predict(snapshots, "churned", "binomial", untrained=0.5)
    return predictions.selectExpr(
        "player_id",
        f"round(prediction, {_SCORE_DECIMAL_PLACES}) AS churn_score",
        "churned",
    )


def predict_conversion(snapshots: DataFrame) -> DataFrame:
    """Predict the probability of a purchase within the horizon for recently active players who have never paid."""
    predictions = _fit_predict(
        snapshots.filter("NOT has_paid"), "converted", "binomial", untrained=0.5
    )
    return predictions.selectExpr(
        "player_id",
        f"round(prediction, {_SCORE_DECIMAL_PLACES}) AS conversion_score",
        "converted",
    )


def forecast_spend(snapshots: DataFrame) -> DataFrame:
    """Forecast each recently active player's typical spend within the horizon.

    The model is trained on a log scale to limit the influence of high spenders.
    """
    predictions = _fit_predict(snapshots, "log1p(actual_usd)", "gaussian", untrained=0)
    return predictions.selectExpr(
        "player_id",
        "round(expm1(greatest(prediction, 0)), 2) AS forecast_usd",
        "actual_usd",
    )


def _fit_predict(
    snapshots: DataFrame, label: str, family: str, untrained: float
) -> DataFrame:
    """Add a ``prediction`` to the cut-off snapshot, falling back to ``untrained`` if there is no training data."""
    labeled_df = checkpointed(
        snapshots.selectExpr("*", f"CAST({label} AS DOUBLE) AS label")
    )
    labeled_df = labeled_df.withColumn("features", array_to_vector("inputs"))
    train_df = labeled_df.filter("lag_days > 0")
    scoring_df = labeled_df.filter("lag_days = 0")
    if train_df.isEmpty():
        return scoring_df.selectExpr("*", f"{untrained}D AS prediction")
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, maxIter=10, tol=1e-3
    ).fit(train_df)
    return model.transform(scoring_df)
