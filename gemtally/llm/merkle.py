"""Merkle manifests for datasets, with row inclusion proofs built from Octopus multiproofs.

Each source has a tree over its rows, and a top tree combines their roots. A node is the SHA-256 of up to 16 hex-encoded
child digests, and is addressed by (tree, level, index). Each level is a DataFrame computed with a single aggregation.

Building each leaf's proof separately would fetch the same upper nodes repeatedly. Following the Octopus scheme
(Aumasson and Endignoux, 2018), each partition of leaves finds the minimal set of nodes that it cannot derive, fetches
each of them once, computes the interior nodes that its leaves share, and only then expands the per-leaf proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtally.functions.sql import aliased_exprs, union_all
from gemtally.llm.arrays import to_list_array, lengths_to_offsets
from gemtally.llm.frames import (
    attach,
    with_sort_position,
    get_shuffle_partitions,
    materialize,
)
from gemtally.operators.joins import (
    fits_broadcast,
    having_keys,
    find_hot_keys,
    salted_join,
    signed_difference,
)
from gemtally.sources import files

FANOUT = 16
LEAVES_PER_PARTITION = 1_024
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Source tree ids start at 0 and also serve as the indexes of their roots in the top tree.
TOP_TREE_ID = -1

NodeCoordinates = tuple[int, int, int]

_PROOF_SCHEMA = "ARRAY<STRUCT<before: STRING, after: STRING>>"
_LEAF_POSITION_COLUMNS = ["tree", "tree_size", "index"]
_MANIFEST_FILE = "manifest.json"


class Manifest(NamedTuple):
    """Materialized ``leaves`` and ``nodes``, the number of source trees, and the root (None for an empty dataset).

    Each leaf has its ``row``, its digest ``leaf``, its global ``position``, and ``tree``, ``tree_size`` and ``index``.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as its UTF-8 byte length, a colon and its full text ('-' if null)."""
    string_columns = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        F.coalesce(F.concat(F.octet_length(column), F.lit(":"), column), F.lit("-"))
        for column in string_columns
    ]
    return F.sha2(F.concat(*length_prefixed), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    keep: Sequence[Column | str] = ("doc_id",),
) -> Manifest:
    """Build a manifest with one leaf per row of ``docs``, storing the ``keep`` columns as its ``row``.

    Texts are hashed once and not shuffled. Sources are sorted by their UTF-8 bytes and their leaves by ``doc_id``, both
    with nulls first; ties are broken by digest. Duplicate rows become separate leaves. If a source has a single leaf,
    that leaf is its root; if there is a single source, its root is the overall root. Null and empty texts hash
    differently, there is no length limit, and other columns are ignored.
    """
    hashed = docs.select(
        *aliased_exprs(source="string(source)"),
        "doc_id",
        leaf_digest(fields).alias("leaf"),
        F.struct(*keep).alias("row"),
    )
    ordered = with_sort_position(hashed, ["source", "doc_id", "leaf"])
    source_ranges = ordered.groupBy("source").agg(
        *aliased_exprs(start="min(position)", tree_size="count(*)")
    )
    sources = with_sort_position(source_ranges, ["source"]).withColumnRenamed(
        "position", "tree"
    )
    trees, max_tree_size = sources.selectExpr(
        "count(*)", "coalesce(max(tree_size), 0)"
    ).first()
    with_tree = attach(
        ordered, sources, "source", weight="tree_size", spread_by="position"
    )
    leaves = materialize(
        with_tree.selectExpr(
            "row", "leaf", "position", "tree", "tree_size", "position - start AS index"
        )
    )

    source_nodes, subroots = _build_trees(
        leaves.selectExpr(*_LEAF_POSITION_COLUMNS, "leaf AS digest"), max_tree_size
    )
    top_nodes, roots = _build_trees(
        subroots.select(
            *aliased_exprs(tree=f"{TOP_TREE_ID}L", tree_size=f"{trees}L", index="tree"),
            "digest",
        ),
        trees,
    )
    return Manifest(
        leaves,
        source_nodes.unionByName(top_nodes),
        trees,
        roots.first()["digest"] if trees else None,
    )


def save_manifest(manifest: Manifest, directory: str) -> None:
    """Write a manifest to a new directory. The metadata file is written last, so a partial write cannot be loaded."""
    manifest.leaves.write.parquet(f"{directory}/leaves")
    manifest.nodes.write.parquet(f"{directory}/nodes")
    metadata = {"root": manifest.root, "trees": manifest.trees}
    files.write_note(
        manifest.leaves.sparkSession, f"{directory}/{_MANIFEST_FILE}", metadata
    )


def load_manifest(
    spark: SparkSession, directory: str, trusted_root: str | None = None
) -> Manifest:
    """Load a saved manifest, raising if a separately published ``trusted_root`` is given and differs from its root."""
    metadata = files.read_json_file(spark, f"{directory}/{_MANIFEST_FILE}")
    if metadata is None:
        raise FileNotFoundError(f"There is no complete manifest in {directory}.")
    if trusted_root not in (None, metadata["root"]):
        raise ValueError(
            f"The manifest in {directory} has the root {metadata['root']}, not {trusted_root}."
        )
    return Manifest(
        *(spark.read.parquet(f"{directory}/{table}") for table in ("leaves", "nodes")),
        **metadata,
    )


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``row`` and ``leaf`` whose count differs between two dataset versions, with the signed ``change``.

    A modified row appears twice: with -1 for its old digest and 1 for its new one. The trees are compared top-down, so
    the leaves of sources and sibling groups with matching digests are not shuffled. Both manifests must have been
    built with the same ``keep`` columns.
    """

    def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return having_keys(df, keys, broadcast=fits_broadcast(keys))

    def find_changed_nodes(sides: Sequence[DataFrame]) -> list[DataFrame]:
        changed_digests = materialize(
            signed_difference(*(side.select("digest") for side in sides)).select(
                "digest"
            )
        )
        return [
            materialize(semi_join(side, changed_digests).drop("digest"))
            for side in sides
        ]

    def get_leaf_groups(manifest: Manifest) -> DataFrame:
        single_leaves = manifest.leaves.filter("tree_size = 1").select(
            "tree", "index", "leaf"
        )
        return (
            manifest.nodes.filter(f"tree != {TOP_TREE_ID} AND level = 1")
            .select("tree", "index", "digest")
            .union(single_leaves)
        )

    manifests = (old, new)
    subroots = [
        manifest.nodes.filter(f"tree = {TOP_TREE_ID} AND level = 0").selectExpr(
            "index AS tree", "digest"
        )
        for manifest in manifests
    ]
    changed_groups = find_changed_nodes(
        [
            semi_join(get_leaf_groups(manifest), trees)
            for manifest, trees in zip(manifests, find_changed_nodes(subroots))
        ]
    )
    leaves = [
        manifest.leaves.selectExpr(
            "row", "leaf", "tree", f"index DIV {FANOUT} AS index"
        )
        for manifest in manifests
    ]
    return signed_difference(
        *(
            semi_join(*side).select("row", "leaf")
            for side in zip(leaves, changed_groups)
        )
    )


def find_leaves(
    manifest: Manifest, docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Return the manifest leaves whose digest matches a row of ``docs``."""
    return manifest.leaves.join(
        docs.select(leaf_digest(fields).alias("leaf")).distinct(), "leaf", "left_semi"
    )


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, per_partition: int = LEAVES_PER_PARTITION
) -> DataFrame:
    """Return each ``node`` and ``digest`` that each ``partition`` of ``leaves`` needs to recompute the root."""
    trees = manifest.trees

    def find_required_nodes(
        key: tuple[pa.Scalar], partition_leaves: pa.Table
    ) -> pa.Table:
        nodes = pa.array(
            [
                _format_node_id(node)
                for node in find_proof_siblings(_places(partition_leaves), trees)
            ],
            pa.string(),
        )
        return pa.table({"partition": pa.repeat(key[0], len(nodes)), "node": nodes})

    groups = _partition_leaves(
        leaves.select("position", *_LEAF_POSITION_COLUMNS), per_partition
    ).groupBy("partition")
    required_nodes = materialize(
        groups.applyInArrow(find_required_nodes, "partition BIGINT, node STRING")
    )
    nodes = manifest.nodes.selectExpr(
        "concat_ws(':', tree, level, index) AS node", "digest"
    )
    # Every partition needs the nodes just below the root, so salt those hot keys to avoid a skewed join.
    salts = find_hot_keys(required_nodes.groupBy("node").count(), "node", "count")
    return salted_join(
        required_nodes, nodes, "node", salts=salts, spread_by="partition"
    )


def build_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame, per_partition: int = LEAVES_PER_PARTITION
) -> DataFrame:
    """Return ``row``, ``leaf``, the source's ``subroot``, ``root`` and ``proof`` for each of the given manifest leaves.

    A proof has one step per level, holding the sibling digests ``before`` and ``after`` the node on the path to the
    root. Empty input returns no rows. The roots are recomputed from the given leaves, so this fails if those leaves or
    the stored nodes have been modified.
    """
    trees, root = manifest.trees, manifest.root

    def expand_proofs(partition_leaves: pa.Table, multiproof: pa.Table) -> pa.Table:
        leaf_positions = _places(partition_leaves)
        sibling_digests = dict(
            zip(multiproof["node"].to_pylist(), multiproof["digest"].to_pylist())
        )
        subroots, derived_root, proofs = _expand_multiproof(
            leaf_positions, partition_leaves["leaf"].to_pylist(), sibling_digests, trees
        )
        if derived_root != root:
            raise ValueError(
                f"The leaves from position {partition_leaves['position'][0]} on do not lead to the manifest's root."
            )
        columns = {
            "subroot": subroots,
            "root": [root] * len(partition_leaves),
            "proof": proofs,
        }
        return pa.table(
            {
                "row": partition_leaves["row"],
                "leaf": partition_leaves["leaf"],
                **columns,
            }
        )

    schema_template = leaves.select(
        "row",
        "leaf",
        *aliased_exprs(
            subroot="leaf", root="leaf", proof=f"CAST(NULL AS {_PROOF_SCHEMA})"
        ),
    )
    multiproofs = build_multiproofs(manifest, leaves, per_partition).groupBy(
        "partition"
    )
    return (
        _partition_leaves(leaves, per_partition)
        .groupBy("partition")
        .cogroup(multiproofs)
        .applyInArrow(expand_proofs, schema_template.schema)
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a row's digest and proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def find_proof_siblings(
    leaf_positions: Sequence[NodeCoordinates], trees: int
) -> list[NodeCoordinates]:
    """Return the siblings along the root paths of the given (tree, size, index) leaves, excluding nodes on any path."""
    children_by_parent = dict(_iter_ancestors_with_children(leaf_positions, trees))
    path_nodes = {
        *children_by_parent,
        *(
            _canonical_coordinates(tree, size, 0, index)
            for tree, size, index in leaf_positions
        ),
    }
    return [
        child
        for children in children_by_parent.values()
        for child in children
        if child not in path_nodes
    ]


def _build_trees(
    leaf_nodes: DataFrame, max_tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees bottom-up from their leaf level, and return all nodes and the roots."""
    levels = [leaf_nodes.selectExpr("*", "0 AS level")]
    while (leaves_per_node := FANOUT ** (len(levels) - 1)) < max_tree_size:
        sibling_groups = (
            levels[-1]
            .filter(f"tree_size > {leaves_per_node}")
            .groupBy("tree", "tree_size", *aliased_exprs(run=f"index DIV {FANOUT}"))
        )
        child_digests_expr = "sort_array(collect_list(struct(index, digest))).digest"
        parents = sibling_groups.agg(
            *aliased_exprs(digest=f"sha2(concat_ws('', {child_digests_expr}), 256)")
        )
        levels.append(
            materialize(parents.withColumnRenamed("run", "index")).selectExpr(
                "*", f"{len(levels)} AS level"
            )
        )
    roots = union_all(
        nodes.filter(f"tree_size <= {FANOUT**level}")
        for level, nodes in enumerate(levels)
    )
    return union_all(levels).select("tree", "level", "index", "digest"), roots


def _partition_leaves(leaves: DataFrame, per_partition: int) -> DataFrame:
    """Repartition leaves by position. Proofs are about 100x larger than leaves, so AQE must not coalesce by input size."""
    with_partition = leaves.selectExpr(
        "*", f"position DIV {per_partition} AS partition"
    )
    return with_partition.repartition(get_shuffle_partitions(leaves), "partition")


def _expand_multiproof(
    leaf_positions: Sequence[NodeCoordinates],
    leaf_digests: Sequence[str],
    sibling_digests: Mapping[str, str],
    trees: int,
) -> tuple[list[str], str, pa.ListArray]:
    """Return each leaf's subroot, the root, and each leaf's proof. Shared nodes and proof steps are computed once."""
    leaf_nodes = [
        _canonical_coordinates(tree, size, 0, index)
        for tree, size, index in leaf_positions
    ]
    digests = dict(zip(leaf_nodes, leaf_digests))
    ancestors = list(_iter_ancestors_with_children(leaf_positions, trees))
    steps: dict[NodeCoordinates, tuple[str, str]] = {}
    for parent, children in ancestors:
        child_digests = [
            digests.get(child) or sibling_digests[_format_node_id(child)]
            for child in children
        ]
        digests[parent] = hashlib.sha256("".join(child_digests).encode()).hexdigest()
        for i, child in enumerate(children):
            if child in digests:
                steps[child] = "".join(child_digests[:i]), "".join(
                    child_digests[i + 1 :]
                )

    root_node = ancestors[-1][0] if ancestors else leaf_nodes[0]
    step_ids = {node: step_id for step_id, node in enumerate(steps)}
    paths = {root_node: []}
    for parent, children in reversed(ancestors):
        paths |= {
            child: [step_ids[child], *paths[parent]]
            for child in children
            if child in step_ids
        }
    flat_step_ids = pa.array(
        [step_id for leaf_node in leaf_nodes for step_id in paths[leaf_node]],
        pa.int32(),
    )
    flat_steps = pa.array(
        steps.values(), pa.struct({"before": pa.string(), "after": pa.string()})
    ).take(flat_step_ids)
    proofs = to_list_array(
        lengths_to_offsets([len(paths[leaf_node]) for leaf_node in leaf_nodes]),
        flat_steps,
    )
    return (
        [digests[TOP_TREE_ID, 0, tree] for tree, _, _ in leaf_positions],
        digests[root_node],
        proofs,
    )


def _iter_ancestors_with_children(
    leaf_positions: Sequence[NodeCoordinates], trees: int
) -> Iterator[tuple[NodeCoordinates, list[NodeCoordinates]]]:
    """Yield each ancestor of the given leaves with all its children, in bottom-up order."""
    indexes_by_tree: dict[tuple[int, int], set[int]] = {}
    for tree, size, index in leaf_positions:
        indexes_by_tree.setdefault((tree, size), set()).add(index)
    indexes_by_tree[TOP_TREE_ID, trees] = {tree for tree, _ in indexes_by_tree}
    for (tree, size), indexes in indexes_by_tree.items():
        level, width = 0, size
        while width > 1:
            indexes = {index // FANOUT for index in indexes}
            for parent in indexes:
                children = range(parent * FANOUT, min((parent + 1) * FANOUT, width))
                yield _canonical_coordinates(tree, size, level + 1, parent), [
                    (tree, level, child) for child in children
                ]
            level, width = level + 1, -(-width // FANOUT)


def _canonical_coordinates(
    tree: int, size: int, level: int, index: int
) -> NodeCoordinates:
    """Return a node's coordinates, addressing a source tree's root by its position in the top tree."""
    return (
        (TOP_TREE_ID, 0, tree)
        if tree != TOP_TREE_ID and size <= FANOUT**level
        else (tree, level, index)
    )


def _format_node_id(node: NodeCoordinates) -> str:
    return ":".join(map(str, node))


def _places(leaves: pa.Table) -> list[NodeCoordinates]:
    return list(zip(*(leaves[name].to_pylist() for name in _LEAF_POSITION_COLUMNS)))
