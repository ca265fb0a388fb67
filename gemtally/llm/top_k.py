"""Exact top-k inner-product search by distributed histogram selection.

The score matrix is never stored or shuffled. Each pass scores every query block against every vector block and emits
only a histogram per query. The merged histogram identifies the bin containing the k-th score, and the next pass
subdivides that bin. Once the bin width is 1, a final pass keeps the rows at or above that threshold. Queries and their
bins stay in a DataFrame, so each pass is a single Spark query regardless of the number of blocks.

Vectors are quantized to integers, so scores are deterministic across passes and machines.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gemtally.llm.arrays import concat_ranges
from gemtally.llm.frames import materialize

DEFAULT_BINS = 64
QUERY_BLOCK_BYTES = 8 * 2**20
SCORES_PER_CHUNK = 2**20

# Matrix multiplication is fastest on doubles, which represent integers exactly up to this value.
_MAX_EXACT_DOUBLE = 2.0**53
# Scores at or beyond either end of the int64 range are clamped to that end.
_INT64_MAX = 2**63 - 1
_QUERY_BLOCKS_SCHEMA = (
    "block LONG, query_ids BINARY, queries BINARY, low BINARY, needed BINARY"
)
_MATCHES_SCHEMA = "block LONG, slot LONG, query_id LONG, vec_id LONG, score LONG"


class _Tile(NamedTuple):
    """A query block paired with a vector block.

    For each query, ``low`` is the lower bound of its current bin and ``needed`` is the number of matches it still
    needs from that bin.
    """

    block: int
    query_ids: np.ndarray
    queries: np.ndarray
    low: np.ndarray
    needed: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


def to_fixed_point(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``: ``embedding`` multiplied by ``scale`` and floored, with no magnitude limit.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Other columns are ignored.
    The query fails if scaling a component overflows a double.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    overflow_error = (
        "raise_error('A component of vector ' || vec_id || ' cannot be scaled.')"
    )
    floor_expr = f"CASE WHEN abs(x) < {_MAX_EXACT_DOUBLE}D THEN floor(x) WHEN abs(x) < double('inf') THEN x ELSE {overflow_error} END"
    vector_expr = f"transform(transform(embedding, x -> double(x) * {scale}), x -> {floor_expr}) AS vector"
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id", vector_expr
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    bins: int = DEFAULT_BINS,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``to_fixed_point``. A query never matches rows with its own id, and
    matches all other rows if there are fewer than ``k``. Ties are broken by ascending ``vec_id``. Shorter vectors are
    zero-padded. Duplicate rows are kept in ``vectors`` but deduplicated in ``queries``; distinct queries that share an
    id are ranked separately. The result is empty if either input is. The query fails if a top-k score overflows a long.

    Queries are packed into blocks of about ``block_bytes``, including their histograms; ``vectors`` is never shuffled.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2.")
    vectors = materialize(vectors.select("vec_id", "vector"))
    queries = materialize(queries.select("vec_id", "vector").distinct())
    max_norm_expr = (
        "coalesce(sqrt(max(aggregate(vector, 1D, (sum, x) -> sum + x * x))), 1)"
    )
    num_queries, dim, max_query_norm = queries.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)", max_norm_expr
    ).first()
    score_bound = math.ceil(
        min(
            1.001 * max_query_norm * vectors.selectExpr(max_norm_expr).first()[0],
            _INT64_MAX,
        )
    )

    def init_query_block(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        state = {
            "low": np.full(len(rows), -score_bound),
            "needed": np.full(len(rows), k),
        }
        matrix = _to_padded_matrix(rows["vector"].combine_chunks(), dim)
        return pa.table(
            {
                "block": [key[0]],
                **_serialize_arrays(
                    query_ids=rows["vec_id"].to_numpy(), queries=matrix, **state
                ),
            }
        )

    block_id = F.pmod(
        F.xxhash64("vec_id", "vector"),
        F.lit(max(1, math.ceil(num_queries * 8 * (dim + bins) / block_bytes))),
    )
    query_blocks = materialize(
        queries.groupBy(block_id.alias("block")).applyInArrow(
            init_query_block, _QUERY_BLOCKS_SCHEMA
        ),
        rows_per_file=1,
    )
    vector_blocks = vectors.mapInArrow(
        lambda batches: _build_vector_blocks(batches, dim), "ids BINARY, vectors BINARY"
    )
    bin_widths = [1]
    while bin_widths[-1] * bins <= 2 * score_bound:
        bin_widths.append(bin_widths[-1] * bins)
    for bin_width in reversed(bin_widths):
        query_blocks = _refine_score_bounds(
            query_blocks,
            vector_blocks,
            np.uint64(bin_width),
            min(bins, 2 * score_bound // bin_width + 1),
        )

    rank = F.row_number().over(
        Window.partitionBy("block", "slot").orderBy(F.desc("score"), "vec_id")
    )
    ranked = (
        _cross_join_blocks(query_blocks, vector_blocks)
        .mapInArrow(_select_top_k_candidates, _MATCHES_SCHEMA)
        .withColumn("rank", rank)
        .filter(f"rank <= {k}")
    )
    overflow_error = "raise_error(concat('The score of vectors ', query_id, ' and ', vec_id, ' does not fit a long.'))"
    return ranked.selectExpr(
        "query_id",
        "rank",
        "vec_id",
        f"IF(abs(score) < {_INT64_MAX}, score, {overflow_error}) AS score",
    )


def _cross_join_blocks(query_blocks: DataFrame, vector_blocks: DataFrame) -> DataFrame:
    """Cross join query blocks with vector blocks. Tasks read both sides from their files; neither is broadcast."""
    return vector_blocks.crossJoin(query_blocks.hint("shuffle_replicate_nl"))


def _refine_score_bounds(
    query_blocks: DataFrame, vector_blocks: DataFrame, bin_width: np.uint64, bins: int
) -> DataFrame:
    """Advance each query's ``low`` to the bin containing its k-th score and update ``needed`` for that bin.

    A query with fewer than k candidates uses its lowest score. Offsets from ``low`` are unsigned, so they cannot
    overflow however wide the score range is.
    """

    def compute_partial_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms: dict[int, np.ndarray] = {}
        for tile, query_slice, scores, is_not_self in _iter_score_chunks(batches):
            if tile.block not in histograms:
                histograms[tile.block] = np.zeros((len(tile.low), bins), np.int64)
            score_offsets = (scores - tile.low[query_slice, None]).view(np.uint64)
            in_range = (
                is_not_self
                & (scores >= tile.low[query_slice, None])
                & (score_offsets <= min(int(bin_width) * bins, 2**64) - 1)
            )
            flat_bins = np.repeat(np.arange(len(scores)) * bins, in_range.sum(axis=1))
            flat_bins += (score_offsets[in_range] // bin_width).view(np.int64)
            histograms[tile.block][query_slice] += np.bincount(
                flat_bins, minlength=len(scores) * bins
            ).reshape(-1, bins)
        for block_id, counts in histograms.items():
            nonempty_bins = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "block": np.full(len(nonempty_bins), block_id),
                    "cell": nonempty_bins,
                    "n": counts.ravel()[nonempty_bins],
                }
            )

    def update_bounds(block: pa.Table, bin_counts: pa.Table) -> pa.Table:
        low, needed = (
            np.frombuffer(block[name][0].as_buffer(), np.int64)
            for name in ("low", "needed")
        )
        histograms = np.zeros((len(low), bins), np.int64)
        histograms.ravel()[bin_counts["cell"].to_numpy()] = bin_counts["n"].to_numpy()
        suffix_sums = histograms[:, ::-1].cumsum(axis=1)[:, ::-1]
        needed = np.minimum(needed, suffix_sums[:, 0])
        target_bins = (suffix_sums >= needed[:, None]).sum(axis=1) - 1
        needed = needed - (suffix_sums - histograms)[np.arange(len(low)), target_bins]
        state = _serialize_arrays(
            low=low + (target_bins.view(np.uint64) * bin_width).view(np.int64),
            needed=needed,
        )
        return pa.table({name: block[name] for name in block.column_names} | state)

    partial_counts = _cross_join_blocks(query_blocks, vector_blocks).mapInArrow(
        compute_partial_histograms, "block LONG, cell LONG, n LONG"
    )
    bin_counts = partial_counts.groupBy("block", "cell").agg(F.sum("n").alias("n"))
    cogrouped = query_blocks.groupBy("block").cogroup(bin_counts.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(update_bounds, _QUERY_BLOCKS_SCHEMA), rows_per_file=1
    )


def _select_top_k_candidates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows above each query's k-th score, plus up to ``needed`` ties per tile, smallest ids first."""
    for tile, query_slice, scores, is_not_self in _iter_score_chunks(batches):
        query_idx, vector_idx = np.nonzero(
            is_not_self & (scores >= tile.low[query_slice, None])
        )
        score = scores[query_idx, vector_idx]
        slot = query_idx + query_slice.start
        is_tie = score == tile.low[slot]
        ties_before = np.cumsum(is_tie) - is_tie
        keep_mask = ~is_tie | (
            ties_before - ties_before[np.searchsorted(query_idx, query_idx)]
            < tile.needed[slot]
        )
        columns = [
            np.full(len(slot), tile.block),
            slot,
            tile.query_ids[slot],
            tile.ids[vector_idx],
            score,
        ]
        yield pa.record_batch(
            [column[keep_mask] for column in columns],
            ["block", "slot", "query_id", "vec_id", "score"],
        )


def _iter_score_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Tile, slice, np.ndarray, np.ndarray]]:
    """Yield the score matrix in chunks of (tile, query slice, scores, mask excluding self-matches)."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        row |= {
            name: np.frombuffer(row[name], np.int64)
            for name in ("query_ids", "low", "needed", "ids")
        }
        for matrix_col, ids_col in (("queries", "query_ids"), ("vectors", "ids")):
            row[matrix_col] = np.frombuffer(row[matrix_col]).reshape(
                len(row[ids_col]), -1
            )
        tile = _Tile(**row)
        chunk_size = max(1, SCORES_PER_CHUNK // len(tile.ids))
        l1_norms = np.abs(tile.vectors).sum(axis=1)
        for start in range(0, len(tile.queries), chunk_size):
            query_slice = slice(start, start + chunk_size)
            scores = _exact_inner_products(
                tile.queries[query_slice, : tile.vectors.shape[1]],
                tile.vectors,
                l1_norms,
            )
            yield tile, query_slice, scores, tile.query_ids[
                query_slice, None
            ] != tile.ids


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, l1_norms: np.ndarray
) -> np.ndarray:
    """Compute inner products, falling back to Python integers where ``l1_norms`` shows doubles could lose precision."""
    with np.errstate(all="ignore"):
        scores = (queries @ vectors.T).astype(np.int64)
        max_abs = np.abs(queries).max(axis=1)
        for query_idx in np.flatnonzero(max_abs * l1_norms.max() >= _MAX_EXACT_DOUBLE):
            rows, to_int = np.flatnonzero(
                max_abs[query_idx] * l1_norms >= _MAX_EXACT_DOUBLE
            ), np.frompyfunc(int, 1, 1)
            scores[query_idx, rows] = np.clip(
                to_int(vectors[rows]) @ to_int(queries[query_idx]),
                -_INT64_MAX,
                _INT64_MAX,
            )
    return scores


def _build_vector_blocks(
    batches: Iterable[pa.RecordBatch], max_dim: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("vec_id")
        batch_dim = max(
            1, min(max_dim, pc.max(batch["vector"].value_lengths()).as_py())
        )
        yield pa.record_batch(
            _serialize_arrays(
                ids=batch["vec_id"].to_numpy(),
                vectors=_to_padded_matrix(batch["vector"], batch_dim),
            )
        )


def _serialize_arrays(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    return {name: [values.tobytes()] for name, values in arrays.items()}


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to ``dim`` components."""
    lengths = np.minimum(vectors.value_lengths().to_numpy(), dim)
    components = vectors.values.take(
        concat_ranges(vectors.offsets.to_numpy()[:-1], lengths)
    )
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = components.to_numpy()
    return matrix
