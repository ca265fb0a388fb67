"""Estimate item levels on a common scale from noisy pairwise differences, using regularised least squares."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation

from gemtally.functions.sql import aliased_exprs, total
from gemtally.operators.joins import fits_broadcast, find_hot_keys, salted_join
from gemtally.sources.scratch import checkpointed

MAX_BROADCAST_BYTES = 32 * 2**20

# All eigenvalues of the system are at least 1, so the residual norm bounds the error in the fitted levels.
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 10_000
_SCALED_RESIDUAL_SQL = "residual / (observations + 1)"


def fit_differences(
    pairs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each ``item`` with its number of ``observations`` and its fitted ``level``.

    ``pairs`` has ``item_a``, ``item_b``, the number of ``observations`` of level a minus level b, and their sum as
    ``difference``. The levels minimise the sum of squared errors plus an L2 penalty, so they solve (L + I) x = r,
    where L is the graph Laplacian. The solver is Jacobi-preconditioned conjugate gradient, in the variant that needs
    one join and one reduction per iteration (Chronopoulos and Gear, 1989).
    """
    edges = checkpointed(
        pairs.selectExpr(
            "stack(2, item_a, item_b, difference, item_b, item_a, -difference) AS (item, other, difference)",
            "observations AS weight",
        )
    )
    items = edges.groupBy("item").agg(
        *aliased_exprs(
            observations="sum(weight)", residual="sum(difference)", links="count(*)"
        )
    )
    if edges.isEmpty():
        return items.selectExpr("item", "observations", "0D AS level")
    can_broadcast = fits_broadcast(edges, max_broadcast_bytes)
    salts = {} if can_broadcast else find_hot_keys(items, "item", "links")

    def apply_system_matrix(state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the preconditioned residual."""
        neighbour_values = state.selectExpr(
            "item AS other", f"{_SCALED_RESIDUAL_SQL} AS sent"
        )
        if can_broadcast:
            messages = neighbour_values.join(edges.hint("broadcast"), "other")
        else:
            messages = salted_join(
                edges, neighbour_values, "other", salts=salts, spread_by="item"
            )
        off_diagonal_terms = messages.selectExpr("item", "-weight * sent AS image")
        terms = state.selectExpr("*", "residual AS image").unionByName(
            off_diagonal_terms, allowMissingColumns=True
        )
        return terms.groupBy("item").agg(
            *aliased_exprs(**{name: f"sum({name})" for name in terms.columns[1:]})
        )

    state = items.drop("links").selectExpr(
        "*", "0D AS level", "0D AS direction", "0D AS direction_image"
    )
    previous_residual_dot, step_size = math.inf, 1.0
    for _ in range(_MAX_ITERATIONS):
        metrics = Observation()
        dot_products = aliased_exprs(
            energy=total(f"residual * {_SCALED_RESIDUAL_SQL}"),
            bend=total(f"image * {_SCALED_RESIDUAL_SQL}"),
        )
        state = checkpointed(
            apply_system_matrix(state).observe(
                metrics,
                *dot_products,
                *aliased_exprs(squares=total("residual * residual")),
            )
        )
        if math.sqrt(metrics.get["squares"]) <= _TOLERANCE:
            return state.select("item", "observations", "level")
        residual_dot = metrics.get["energy"]
        beta = residual_dot / previous_residual_dot
        previous_residual_dot = residual_dot
        step_size = residual_dot / (
            metrics.get["bend"] - beta * residual_dot / step_size
        )
        direction = f"({_SCALED_RESIDUAL_SQL} + {beta!r}D * direction)"
        direction_image = f"(image + {beta!r}D * direction_image)"
        solution_updates = aliased_exprs(
            level=f"level + {step_size!r}D * {direction}",
            residual=f"residual - {step_size!r}D * {direction_image}",
        )
        direction_updates = aliased_exprs(
            direction=direction, direction_image=direction_image
        )
        state = state.select(
            "item", "observations", *solution_updates, *direction_updates
        )
    raise ArithmeticError(
        f"The levels did not converge in {_MAX_ITERATIONS} iterations."
    )
