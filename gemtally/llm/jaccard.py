"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Deduplicate documents with identical shingle sets.
2. A corpus does not fit in one R-tree, so assign the sets to blocks such that any two similar sets share a block.
   Similar sets share one of their rarest shingles (prefix filtering), and all sets containing such a shingle go to the
   block keyed by their minimum hash. Near-duplicates have the same minimums, so they are compared in a few blocks
   rather than once per shingle.
3. Split large blocks into tiles of bounded size. In each tile, an R-tree over the count vectors prunes candidate pairs.
4. Fetch text only for sets in a remaining candidate pair, and verify the pairs on the full sets. For each set, a tile
   emits its link count and one set that it is connected to.

A cluster of distinct but similar texts has a quadratic number of links, and only ``jaccard_join`` counts them all. When
only connected components are needed, a large block is first joined in overlapping sub-blocks, which connects such a
cluster in linear time. A second pass then pairs only the slices that are not already in the same component, so no link
between components is missed.

Shingles are compared by their length and a 58-bit hash, and sets by 128-bit digests; nothing else is approximate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gemtally.functions.sql import aliased_exprs, over
from gemtally.llm import shingles, tiles
from gemtally.llm.frames import (
    attach,
    apply_text_udf,
    get_shuffle_partitions,
    materialize,
)
from gemtally.operators.components import connected_components
from gemtally.operators.joins import (
    fits_broadcast,
    having_keys,
    find_hot_keys,
    anti_join_keys,
    salted_join,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SETS_PER_SLICE = 512
SHINGLES_PER_SLICE = 500_000
MAX_KEY_LIST_BYTES = 64 * 2**20

# A shingle is frequent once its document count exceeds the median by this much; each doubling adds a frequency level.
_MIN_FREQUENT_COUNT = 16
# A rare shingle is a hot key if its count in a 1-in-N document sample exceeds this limit (about 130,000 in total).
_HOT_IN_SAMPLE, _SAMPLED_ONE_IN = 32, 4_096
# One in N members of a sub-block is also assigned to a second, randomly chosen sub-block.
_OVERLAP_ONE_IN = 6
_POINT_COLUMNS = ("digest", "clique", "n_shingles", "counts")
_SLICE_ASSIGNMENT_COLUMNS = ("block", "clique", "first_slice", "own_slices", "slices")
# Composite key that identifies a document even when ids are null or duplicated.
_IDENTITY_COLUMNS = ("doc_id", "text_hash")
# The same key as a struct, ordered so that its minimum has the smallest non-null id.
_DOCUMENT_KEY_EXPR = "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash)"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    The full ``text`` is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set holds
    its distinct n-grams of ``shingle_words`` words; a shorter document is a single shingle. Two rows are linked if
    their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component.

    Null or blank texts have no shingles or links. Duplicate rows are linked like any other copies. Rows with a null id
    are linked too, but ``component_id`` is null only if the component has no other id. Empty input returns no rows,
    and other columns are ignored.
    """
    clustered = _cluster_documents(
        docs, shingle_words, threshold, sets_per_slice, count_links=True
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def find_similar_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sets_per_slice: int = SETS_PER_SLICE,
) -> DataFrame:
    """Return the ``jaccard_join`` result without ``n_links``, at a cost linear in near-duplicate cluster size."""
    clustered = _cluster_documents(docs, shingle_words, threshold, sets_per_slice)
    return clustered.selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row with the smallest id from each ``jaccard_join`` component, preserving all columns.

    Rows without links, such as those with no words, are always kept.
    """
    is_first_expr = (
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first"
    )
    clustered = _cluster_documents(docs, shingle_words, threshold, SETS_PER_SLICE)
    linked = materialize(
        clustered.where("n_links > 0")
        .selectExpr(*_IDENTITY_COLUMNS, is_first_expr)
        .distinct()
    )
    can_broadcast = fits_broadcast(linked, MAX_KEY_LIST_BYTES)
    rows = docs.selectExpr("struct(*) AS row", "doc_id", "xxhash64(text) AS text_hash")
    unlinked = anti_join_keys(
        rows, linked.select(*_IDENTITY_COLUMNS), broadcast=can_broadcast
    )
    representatives = having_keys(
        rows,
        linked.where("is_first").select(*_IDENTITY_COLUMNS),
        broadcast=can_broadcast,
    )
    return unlinked.unionByName(
        representatives.dropDuplicates(list(_IDENTITY_COLUMNS))
    ).select("row.*")


def _cluster_documents(
    docs: DataFrame,
    size: int,
    threshold: float,
    sets_per_slice: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``n_links``, and the key of the ``first`` row in its component.

    Unless ``count_links`` is set, ``n_links`` only indicates whether the row has any links.
    """
    if size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "string(text) AS text"
    )
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequency(texts, size)
    )
    sketch = apply_text_udf(
        lambda batch: shingles.compute_sketches(
            batch, size, exact_threshold, frequency_levels.value
        ),
        shingles.SKETCH_SCHEMA,
    )
    sketches = materialize(
        texts.select(*_IDENTITY_COLUMNS, sketch.alias("sketch")).select(
            *_IDENTITY_COLUMNS, "sketch.*"
        )
    )
    frequency_levels.destroy()

    non_empty = sketches.where("n_shingles > 0")
    set_aggs = aliased_exprs(n_shingles="first(n_shingles)", counts="first(counts)")
    sets = materialize(
        non_empty.groupBy("digest").agg(
            *aliased_exprs(first=f"min({_DOCUMENT_KEY_EXPR})", copies="count(*)"),
            *set_aggs,
        )
    )
    points = _blocks(non_empty).join(sets, F.expr("member = xxhash64(digest)"))
    points = points.withColumn("clique", F.expr("string(NULL)")).select(
        "block", *_POINT_COLUMNS
    )

    def find_links(members: DataFrame) -> DataFrame:
        point_tiles = _replicate_to_tiles(
            _assign_slices(members, f"count(*) / {sets_per_slice}"), _POINT_COLUMNS
        )
        candidates = point_tiles.mapInArrow(
            lambda batches: tiles.filter_candidates(batches, exact_threshold),
            from_arrow_schema(tiles.CANDIDATES_SCHEMA),
        )
        text_tiles = _build_tiles_with_texts(
            candidates.distinct(), sets, texts, sets_per_slice
        )
        return materialize(
            text_tiles.mapInArrow(
                lambda batches: tiles.find_verified_links(
                    batches, size, exact_threshold
                ),
                from_arrow_schema(tiles.LINKS_SCHEMA),
            )
        )

    if count_links:
        links = find_links(points)
        labels = _find_components(links)
    else:
        links, labels = _find_spanning_edges(points, find_links, sets_per_slice)

    members = non_empty.select(*_IDENTITY_COLUMNS, "n_shingles", "digest")
    salts = find_hot_keys(sets, "digest", "copies")
    clustered = salted_join(
        members,
        _summarize_shingle_sets(sets, links, labels),
        "digest",
        salts=salts,
        spread_by="doc_id",
    )
    blank_docs = sketches.where("n_shingles = 0").select(
        *_IDENTITY_COLUMNS,
        "n_shingles",
        *aliased_exprs(first=_DOCUMENT_KEY_EXPR, n_links="0L"),
    )
    return clustered.select(*blank_docs.columns).unionByName(blank_docs)


def _estimate_shingle_frequency(texts: DataFrame, size: int) -> np.ndarray:
    """Estimate a frequency level per hash bucket. Levels only order shingles and do not affect the links found."""
    partial_counts = texts.select("text").mapInArrow(
        lambda batches: shingles.count_repeated_shingles(batches, size),
        "cell LONG, texts LONG",
    )
    bucket_totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("texts").alias("texts"))
        .where(f"texts >= {_MIN_FREQUENT_COUNT}")
        .toArrow()
    )
    counts = bucket_totals["texts"].to_numpy()
    levels = np.zeros(shingles.FREQUENCY_BUCKETS, np.uint8)
    median = np.sort(counts)[-len(levels) // 2] if 2 * len(counts) >= len(levels) else 0
    levels[bucket_totals["cell"].to_numpy()] = np.log2(
        np.maximum(2 * (counts - median) / _MIN_FREQUENT_COUNT, 1)
    )
    return levels


def _blocks(sketches: DataFrame) -> DataFrame:
    """Return (``block``, ``member``) pairs, identifying sets by digest hash. A collision only adds an extra member."""

    def explode_tokens(token_column: str, condition: str = "true") -> DataFrame:
        members = sketches.where(condition).selectExpr(
            token_column, "xxhash64(digest) AS member"
        )
        return members.select(F.explode(token_column).alias("token"), "member")

    # A shingle that is rare in any few thousand texts can still be a hot key in a large corpus. Detect these by
    # sampling and route them through the salted join used for frequent shingles, which yields the same blocks.
    sampled = explode_tokens(
        "rare", f"pmod(xxhash64({', '.join(_IDENTITY_COLUMNS)}), {_SAMPLED_ONE_IN}) = 0"
    )
    hot_tokens = materialize(
        sampled.groupBy("token")
        .count()
        .where(f"count > {_HOT_IN_SAMPLE}")
        .select("token")
    )
    rare = explode_tokens("rare")
    frequent = explode_tokens("popular")
    if not hot_tokens.isEmpty():
        can_broadcast = fits_broadcast(hot_tokens, MAX_KEY_LIST_BYTES)
        frequent = frequent.union(
            having_keys(rare, hot_tokens, broadcast=can_broadcast)
        )
        rare = anti_join_keys(rare, hot_tokens, broadcast=can_broadcast)

    min_max_exprs = aliased_exprs(
        block=f"min(member) {over(['token'])}", last=f"max(member) {over(['token'])}"
    )
    rare_blocks = rare.select("member", *min_max_exprs).where("block != last")
    distinct_frequent = materialize(
        frequent.distinct().selectExpr("string(token) AS token", "member")
    )
    shared_tokens = materialize(
        distinct_frequent.groupBy("token")
        .agg(*aliased_exprs(block="min(member)", holders="count(*)"))
        .where("holders > 1")
    )
    frequent_blocks = attach(
        distinct_frequent, shared_tokens, "token", weight="holders", spread_by="member"
    )
    blocks = (
        rare_blocks.select("block", "member")
        .union(frequent_blocks.select("block", "member"))
        .distinct()
    )
    return blocks.selectExpr("string(block) AS block", "member")


def _find_spanning_edges(
    points: DataFrame, find_links: Callable[[DataFrame], DataFrame], sets_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Return enough links to span every connected component, along with the component labels.

    Within a large block, each large group of members connected by the first pass is marked as a ``clique``.
    """
    sliced = _assign_slices(
        points, f"IF(count(*) > {sets_per_slice}, 2 * count(*) / {sets_per_slice}, 1)"
    )
    primary_expr, secondary_expr = (
        f"pmod(xxhash64(block, digest, {seed}), slices)" for seed in (1, 2)
    )
    sub_blocks_expr = f"array_distinct(array({primary_expr}, IF(pmod(hash(block, digest), {_OVERLAP_ONE_IN}) = 0, {secondary_expr}, {primary_expr})))"
    sub_blocks = sliced.selectExpr("*", f"explode({sub_blocks_expr}) AS part")
    links = find_links(
        sub_blocks.selectExpr("block || ':' || part AS block", *_POINT_COLUMNS)
    )
    labels = _find_components(links)
    large_blocks = sliced.where("slices > 1")
    if large_blocks.isEmpty():
        return links, labels

    labelled = large_blocks.join(labels, "digest", "left").selectExpr(
        "*", "block || coalesce(component, digest) AS party"
    )
    clique_sizes = materialize(
        labelled.groupBy("party").count().where(f"count > {sets_per_slice // 2}")
    )
    with_sizes = attach(
        labelled, clique_sizes, "party", weight="count", spread_by="digest", how="left"
    )
    extra_links = find_links(
        with_sizes.withColumn("clique", F.expr("IF(count > 0, party, NULL)")).select(
            "block", *_POINT_COLUMNS
        )
    )
    return (
        (links, labels)
        if extra_links.isEmpty()
        else (links.union(extra_links), _find_components(links.union(extra_links)))
    )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.where("digest != root").selectExpr(
        "digest AS source", "root AS target"
    )
    return connected_components(edges).selectExpr("vertex AS digest", "component")


def _assign_slices(members: DataFrame, slices: str) -> DataFrame:
    """Add the slice count of each member's block and the range of slices reserved for its group.

    A group is either one clique or all of a block's members outside any clique. Its slice count is the aggregate
    expression ``slices``, rounded up.
    """
    members = materialize(members).selectExpr("*", "coalesce(clique, block) AS party")
    groups = members.groupBy("block", "party").agg(
        *aliased_exprs(members="count(*)", own_slices=f"ceil({slices})")
    )
    slice_range_exprs = aliased_exprs(
        first_slice=f"sum(own_slices) {over(['block'], ['party'])} - own_slices",
        slices=f"sum(own_slices) {over(['block'])}",
    )
    slice_ranges = materialize(
        groups.select("party", "members", "own_slices", *slice_range_exprs).where(
            "slices > 1"
        )
    )
    assigned = attach(
        members, slice_ranges, "party", weight="members", spread_by="digest", how="left"
    )
    return assigned.drop("party").fillna(
        {"first_slice": 0, "own_slices": 1, "slices": 1}
    )


def _replicate_to_tiles(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replicate each member to the tiles that pair its slice with every slice of its block, and repartition by tile.

    Slices of the same clique are not paired with each other.
    """
    own_slice_expr = "first_slice + pmod(hash(digest), own_slices) AS own"
    skip_count_expr = "IF(clique IS NULL, 0, own_slices)"
    explode_expr = f"explode(sequence(0, slices - {skip_count_expr} - 1)) AS n"
    replicated = members.where(f"slices > {skip_count_expr}").selectExpr(
        "*", explode_expr
    )
    paired = replicated.selectExpr(
        "*", own_slice_expr, f"IF(n < first_slice, n, n + {skip_count_expr}) AS other"
    )
    tile_exprs = aliased_exprs(
        tile="bigint(least(own, other)) * slices + greatest(own, other)",
        side="CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END",
    )
    # Tiles are small but expensive to process, so set the partition count to stop AQE from coalescing them by size.
    partitioned = paired.select("block", *tile_exprs, *columns).repartition(
        get_shuffle_partitions(members), "block", "tile"
    )
    return partitioned.sortWithinPartitions("block", "tile", "side")


def _build_tiles_with_texts(
    candidates: DataFrame, sets: DataFrame, texts: DataFrame, sets_per_slice: int
) -> DataFrame:
    """Build tiles of the candidate sets, joining each set to the text of one representative document."""
    sliced = _assign_slices(
        candidates,
        f"greatest(count(*) / {sets_per_slice}, sum(n_shingles) / {SHINGLES_PER_SLICE})",
    )
    # The collected list is bounded: a set is in at most one block per shingle in its prefix.
    assignments = sliced.groupBy("digest").agg(
        *aliased_exprs(
            seats=f"sort_array(collect_list(struct({', '.join(_SLICE_ASSIGNMENT_COLUMNS)})))"
        )
    )
    candidate_sets = materialize(
        assignments.join(sets, "digest").select(
            "digest", "seats", "copies", "counts", "first"
        )
    )
    keys = candidate_sets.select("first.*").select(*_IDENTITY_COLUMNS)
    if fits_broadcast(keys, MAX_KEY_LIST_BYTES):
        texts = having_keys(texts, keys, broadcast=True)
    with_text = (
        texts.selectExpr(f"{_DOCUMENT_KEY_EXPR} AS first", "text")
        .dropDuplicates(["first"])
        .join(candidate_sets, "first")
    )
    exploded = with_text.selectExpr("*", "posexplode(seats) AS (place, seat)").select(
        "*", "seat.*"
    )
    columns = ["digest", "copies", "counts", "earlier_blocks", "text"]
    return _replicate_to_tiles(
        exploded.selectExpr("*", "slice(seats.block, 1, place) AS earlier_blocks"),
        columns,
    )


def _summarize_shingle_sets(
    sets: DataFrame, links: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each set's ``copies``, the ``n_links`` per copy, and the key of the ``first`` row in its component."""
    degrees = links.groupBy("digest").agg(F.sum("links").alias("links"))
    joined = sets.select("digest", "copies", "first").join(
        labels.join(degrees, "digest"), "digest", "left"
    )
    labelled = materialize(
        joined.selectExpr("*", "copies - 1 + coalesce(links, 0) AS n_links").drop(
            "links"
        )
    )
    linked = labelled.where("component IS NOT NULL")
    unlinked = labelled.where("component IS NULL")
    representatives = materialize(
        linked.groupBy("component").agg(
            *aliased_exprs(first="min(first)", sets="count(*)")
        )
    )
    with_representative = attach(
        linked.drop("first"),
        representatives,
        "component",
        weight="sets",
        spread_by="digest",
    )
    return with_representative.drop("sets").unionByName(unlinked).drop("component")
