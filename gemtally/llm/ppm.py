"""Language-model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context seen in training. If the byte never followed that context, the model
escapes to the next shorter one, ultimately falling back to a uniform distribution. Escape probabilities use method C:
the escape count is the context's number of distinct successors. An escape rules out those successors, so they are
excluded from the shorter context.

The context trie is stored as a table. A byte string's key is its bytes prefixed with a 1 bit. An edge (a context and a
successor) uses the key of their concatenation, and a node uses the negated key of its context. Weights are defined so
that a byte's log probability is the uniform log probability plus the weights of all existing edges and nodes on its
path. A document's code length is therefore a sum whose terms can be looked up in any order and on any executor.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import aliased_exprs, over
from gemtally.llm.arrays import find_row_indices, row_sums
from gemtally.llm.counting import (
    MAX_TOP_ENTRIES_BYTES,
    Counts,
    add_rare_keys,
    count_keys,
    get_top_entries,
    count_rare_keys,
)
from gemtally.llm.frames import apply_text_udf, materialize
from gemtally.llm.text import sliding_64bit_view, concat_with_markers

DEFAULT_ORDER = 5
MAX_ORDER = 6
# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY = b"\xff"

_UNIFORM_LOG_PROB = math.log10(1 / 256)
_PARTIAL_SCORE_SCHEMA = "struct<n_symbols: long, score: double, rare: array<struct<key: long, times: long>>>"


class PpmModel(NamedTuple):
    """A materialized ``trie`` (``key``, ``count``, ``weight``, and ``log_probability`` for edges) and its settings."""

    trie: DataFrame
    order: int
    fold_case: bool


def train_ppm(
    docs: DataFrame, order: int = DEFAULT_ORDER, fold_case: bool = True
) -> PpmModel:
    """Train a PPM model by counting each byte of ``text`` in all contexts of up to ``order`` bytes, without pruning.

    ``fold_case`` applies to ASCII letters only. Null text is treated as empty, and duplicate rows are all counted.
    Empty input produces the uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def count_ngrams(texts: pa.Array) -> Counts:
        keys, counts = np.unique(
            _extract_ngram_keys(texts, order, fold_case)[0], return_counts=True
        )
        return pa.array(keys), counts

    def suffix_key_sql(size: int) -> str:
        return f"key % {256**size}L + {256**size}L"

    suffixes = ", ".join(
        f"struct({suffix_key_sql(size + 1)} AS key, {suffix_key_sql(size)} AS shorter)"
        for size in range(order + 1)
    )
    all_orders = count_keys(docs, count_ngrams, "LONG").selectExpr(
        f"inline(array({suffixes}))", "count"
    )
    counts = all_orders.groupBy("key", "shorter").agg(F.sum("count").alias("count"))
    # No skew in the windows or join below: a context has at most 256 successors, and an edge at most 256 extensions.
    context_window = over(["context"])
    edges = materialize(
        counts.selectExpr("*", "key DIV 256 AS context").selectExpr(
            "*", f"count / sum(count + 1) {context_window} AS chance"
        )
    )
    with_backoff = edges.join(
        edges.selectExpr("key AS shorter", "chance AS shorter_chance"),
        "shorter",
        "left",
    )
    excluded_mass_sql = f"sum(shorter_chance) {context_window}"
    # Exclusion renormalizes the shorter context's remaining probability. A context with all 256 successors never escapes.
    escape_sql = f"log10(count(*) {context_window} / sum(count + 1) {context_window}) - coalesce(log10(1 - {excluded_mass_sql}), 0)"
    with_escape = with_backoff.fillna({"shorter_chance": 1 / 256}).select(
        "*",
        *aliased_exprs(
            escape=escape_sql,
            visits=f"sum(count) {context_window}",
            is_first=f"key = min(key) {context_window}",
        ),
    )
    edge_fields = "key, count, log10(chance / shorter_chance) - escape AS weight, log10(chance) AS log_probability"
    node_fields = "-context AS key, visits AS count, escape AS weight, double(NULL) AS log_probability"
    trie = with_escape.selectExpr(
        f"inline(slice(array(struct({edge_fields}), struct({node_fields})), 1, if(is_first, 2, 1)))"
    )
    return PpmModel(materialize(trie), order, fold_case)


def score_ppm(
    docs: DataFrame, model: PpmModel, max_broadcast_bytes: int = MAX_TOP_ENTRIES_BYTES
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_symbols``, ``score`` (log10 probability) and ``bits_per_byte``.

    ``n_symbols`` counts the bytes plus the end-of-text symbol. Null text is treated as empty, so only that symbol is
    scored. Duplicate rows and null ids are preserved; other columns are ignored. The most frequent trie entries, up to
    ``max_broadcast_bytes``, are broadcast and the rest are joined, so this limit does not affect the scores.
    """
    order, fold_case = model.order, model.fold_case
    top_entries = (
        get_top_entries(model.trie, "16", max_broadcast_bytes)
        .selectExpr("key", "coalesce(log_probability, weight)")
        .toArrow()
    )
    keys, values = (column.to_numpy() for column in top_entries.columns)
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(keys), np.append(values, 0))
    )
    partial_score_col = apply_text_udf(
        lambda texts: _compute_partial_scores(
            *_extract_ngram_keys(texts, order, fold_case),
            order,
            *lookup_broadcast.value,
        ),
        _PARTIAL_SCORE_SCHEMA,
    )
    partial_scores = docs.select("doc_id", partial_score_col.alias("found")).select(
        "doc_id", "found.*"
    )
    scores = add_rare_keys(partial_scores, model.trie, {"score": "weight"})
    return scores.select(
        "doc_id",
        "n_symbols",
        "score",
        *aliased_exprs(bits_per_byte="-score / log10(2) / n_symbols"),
    )


def _extract_ngram_keys(
    texts: pa.Array, order: int, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest-context edge key of each byte and end-of-text symbol, and the per-text offsets."""
    data, offsets = concat_with_markers(texts, BOUNDARY * order, BOUNDARY, fold_case)
    is_within_text = np.ones(offsets[-1], bool)
    is_within_text[offsets[1:, None] - 1 - np.arange(order)] = False
    keys = (sliding_64bit_view(data, ">u8")[: offsets[-1]] >> 8 * (7 - order)).view(
        np.int64
    )[is_within_text]
    keys |= 256 ** (order + 1)
    return keys, offsets - order * np.arange(len(offsets))


def _compute_partial_scores(
    keys: np.ndarray,
    offsets: np.ndarray,
    order: int,
    top_keys: pd.Index,
    top_values: np.ndarray,
) -> pa.StructArray:
    """Back off to shorter contexts until an edge is in ``top_keys``, recording missing keys for the later join."""
    indices = top_keys.get_indexer(keys)
    scores = top_values[indices]
    pending = np.flatnonzero(indices < 0)
    keys = keys[pending]
    rare_positions = []
    rare_keys = []
    for size in range(order, -1, -1):
        node_keys = -(keys >> 8)
        indices = top_keys.get_indexer(node_keys)
        scores[pending] += top_values[indices]
        rare_positions += [pending, pending[indices < 0]]
        rare_keys += [keys, node_keys[indices < 0]]
        keys = keys % 256**size + 256**size
        indices = top_keys.get_indexer(keys)
        scores[pending] += top_values[indices]
        pending = pending[indices < 0]
        keys = keys[indices < 0]
    scores[pending] += _UNIFORM_LOG_PROB
    rare_counts = count_rare_keys(
        find_row_indices(np.concatenate(rare_positions), offsets),
        pa.array(np.concatenate(rare_keys)),
        len(offsets) - 1,
    )
    columns = [np.diff(offsets), row_sums(scores, offsets), rare_counts]
    return pa.StructArray.from_arrays(columns, ["n_symbols", "score", "rare"])
