"""Weighted PageRank over a fixed number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs
from gemtally.operators.joins import (
    HOT_KEY_ROWS,
    fits_broadcast,
    find_hot_keys,
    salted_join,
)
from gemtally.sources.scratch import checkpointed

MAX_BROADCAST_GRAPH_BYTES = 32 * 2**20
_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges_df: DataFrame,
    vertices_df: DataFrame,
    iterations: int,
    damping: float = 0.85,
    rows_per_salt: int = HOT_KEY_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_GRAPH_BYTES,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex``. Scores start at 1 and always sum to the vertex count.

    ``edges_df`` has ``source``, ``target`` and ``weight``; ``vertices_df`` has ``vertex`` and ``out_weight``.
    Both are read several times. A dangling vertex (no outgoing edges) distributes its score evenly to all vertices.
    """
    vertex_count = max(vertices_df.count(), 1)
    transitions_df = checkpointed(
        _build_transition_weights(edges_df, vertices_df, vertex_count, rows_per_salt)
    )
    if fits_broadcast(transitions_df, max_broadcast_bytes):
        transitions_df = transitions_df.hint("broadcast")
        salts = {}
    else:
        salts = find_hot_keys(
            transitions_df.groupBy("source").count(), "source", "count", rows_per_salt
        )

    scores_df = vertices_df.selectExpr("vertex AS source", "1D AS score")
    scores_df = scores_df.unionByName(
        vertices_df.sparkSession.sql(
            "SELECT CAST(NULL AS STRING) AS source, 0D AS score"
        )
    )
    next_score = aliased_exprs(
        score=f"IF(target IS NULL, 0, 1 - {damping}D) + {damping}D * sum(share * score)"
    )
    for iteration in range(1, iterations + 1):
        contributions_df = salted_join(
            transitions_df, scores_df, "source", salts=salts, spread_by="target"
        )
        scores_df = (
            contributions_df.groupBy("target")
            .agg(*next_score)
            .withColumnRenamed("target", "source")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores_df = checkpointed(scores_df)

    dangling_mass = scores_df.filter("source IS NULL").select("score").scalar()
    vertex_scores_df = scores_df.filter("source IS NOT NULL").withColumn(
        "pooled", dangling_mass
    )
    return vertex_scores_df.selectExpr(
        "source AS vertex", f"score + pooled / {vertex_count} AS score"
    )


def _build_transition_weights(
    edges_df: DataFrame, vertices_df: DataFrame, vertex_count: int, rows_per_salt: int
) -> DataFrame:
    """Compute the ``share`` of its score that each ``source`` passes to each ``target`` per iteration.

    Dangling mass goes to a virtual null vertex. A vertex's true score is its own plus an equal fraction of that
    mass, so the null vertex gets the transitions those fractions would follow. Each iteration then needs only one
    join and one sum, with no global aggregate in between.
    """
    sources_df = vertices_df.selectExpr("vertex AS source", "out_weight")
    salts = find_hot_keys(sources_df, "source", "out_weight", rows_per_salt)
    joined_df = salted_join(
        edges_df, sources_df, "source", salts=salts, spread_by="target"
    )
    direct_df = joined_df.selectExpr(
        "source", "target", "weight / out_weight AS share"
    ).unionByName(
        sources_df.filter("out_weight = 0").selectExpr(
            "source", "CAST(NULL AS STRING) AS target", "1D AS share"
        )
    )
    all_targets_df = vertices_df.selectExpr(
        "explode(array(vertex, NULL)) AS target", "0D AS share"
    )
    incoming_df = direct_df.drop("source").unionByName(all_targets_df)
    redistributed_df = incoming_df.groupBy("target").agg(
        *aliased_exprs(share=f"sum(share) / {vertex_count}")
    )
    return direct_df.unionByName(redistributed_df, allowMissingColumns=True)
