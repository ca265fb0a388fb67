"""Connected components by iterative graph contraction, using O(log n) passes for n vertices.

Implements randomised contraction (Bögeholz, Brand and Todor, ICDE 2020) with one addition: each task first merges
the vertices connected by its local edges. Long chains and high-degree vertices do not require extra passes.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame

from gemtally.functions.sql import over
from gemtally.operators.joins import find_hot_keys, salted_join
from gemtally.operators.kernels import chunks, local_roots
from gemtally.sources.scratch import checkpointed

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``vertex`` of undirected (``source``, ``target``) edges with its ``component``, a member vertex id."""
    levels, num_partitions = [], None
    for seed in count():
        contracted = checkpointed(
            _contract_edges(edges, seed, edges_per_chunk, num_partitions)
        )
        levels.append(
            contracted.filter("is_first").selectExpr("vertex", "parent AS component")
        )
        remaining_edges = contracted.filter("root != parent")
        # Full chunks merge the most vertices, so reduce the partition count as the graph shrinks.
        num_partitions = math.ceil(2 * remaining_edges.count() / edges_per_chunk)
        if not num_partitions:
            break
        edges = remaining_edges.selectExpr(
            "least(root, parent) AS source", "greatest(root, parent) AS target"
        ).distinct()

    labels = levels.pop()
    for fine_labels in reversed(levels):
        coarse_labels = labels.selectExpr(
            "vertex AS component", "component AS merged_into"
        )
        salts = find_hot_keys(
            fine_labels.groupBy("component").count(), "component", "count"
        )
        joined = salted_join(
            fine_labels,
            coarse_labels,
            "component",
            salts=salts,
            spread_by="vertex",
            how="left",
        )
        labels = checkpointed(
            joined.selectExpr("vertex", "coalesce(merged_into, component) AS component")
        )
    return labels


def _contract_edges(
    edges: DataFrame, seed: int, edges_per_chunk: int, num_partitions: int | None
) -> DataFrame:
    """Return each vertex with its local ``root`` in every chunk that contains it, and the ``parent`` it merges into.

    Edges are partitioned by source, with skewed sources split across tasks. The output has one row per vertex and
    chunk rather than per edge, and each root that differs from the parent is an edge of the contracted graph.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )
    edges_by_source = symmetric_edges.hint("rebalance", "source")
    roots = (
        (
            edges_by_source.coalesce(num_partitions)
            if num_partitions
            else edges_by_source
        )
        .selectExpr(
            "*",
            *(
                f"xxhash64({endpoint}, {seed}) AS {endpoint}_priority"
                for endpoint in ("source", "target")
            ),
        )
        # Sort so that chunk boundaries are deterministic across task retries.
        .sortWithinPartitions("source_priority", "target_priority")
        .mapInArrow(
            lambda batches: map(local_roots, chunks(batches, edges_per_chunk)),
            "vertex STRING, root STRING, is_source BOOLEAN",
        )
    )
    vertex_window = over(["vertex"], ["is_source DESC", "root"])
    return roots.selectExpr(
        "vertex",
        "root",
        f"first(root) {vertex_window} AS parent",
        f"row_number() {vertex_window} = 1 AS is_first",
    )
