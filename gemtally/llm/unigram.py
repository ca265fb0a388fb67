"""A smoothed word-unigram model, used as a baseline for language model scores.

Text is split on ASCII whitespace, ASCII letters are case-folded, and an end token is appended to every document.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gemtally.functions.sql import aliased_exprs, total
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
from gemtally.llm.text import NON_SPACE, split_words

_PARTIAL_SCORE_SCHEMA = "struct<n_tokens: long, n_known: long, gain: double, rare: array<struct<key: binary, times: long>>>"


class UnigramModel(NamedTuple):
    """Materialized per-token training ``counts``, with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct: int


def train_unigram(docs: DataFrame) -> UnigramModel:
    """Count the tokens in the ``text`` column. Null text is treated as empty, and rows are not deduplicated."""
    counts = materialize(count_keys(docs, _count_tokens, "BINARY"))
    return UnigramModel(counts, *counts.selectExpr(total("count"), "count(*)").first())


def score_unigram(
    docs: DataFrame,
    model: UnigramModel,
    max_broadcast_bytes: int = MAX_TOP_ENTRIES_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``score`` (log10 probability) per row.

    A token seen c times has probability (c + 0.5) / (N + 0.5 * (V + 1)), where N is the number of training tokens and
    V is the vocabulary size. Null text is treated as empty. Duplicate rows and null ids are preserved; other columns
    are ignored.
    """
    top_tokens = get_top_entries(
        model.counts, "length(key) + 16", max_broadcast_bytes
    ).toArrow()
    # Each token's log probability relative to that of an unseen token.
    gains = np.append(np.log10(2 * top_tokens["count"].to_numpy() + 1), 0)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (top_tokens["key"].cast(pa.large_binary()).combine_chunks(), gains)
    )

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        (vocab, gains), (tokens, offsets) = broadcast_vocab.value, _tokenize(texts)
        vocab_indices = pc.index_in(tokens, vocab).fill_null(-1).to_numpy()
        missing = np.flatnonzero(vocab_indices < 0)
        rare_counts = count_rare_keys(
            find_row_indices(missing, offsets),
            tokens.take(missing).cast(pa.binary()),
            len(texts),
        )
        n_known = np.diff(offsets - np.searchsorted(missing, offsets))
        columns = [
            np.diff(offsets),
            n_known,
            row_sums(gains[vocab_indices], offsets),
            rare_counts,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "n_known", "gain", "rare"]
        )

    partial_scores = docs.select(
        "doc_id",
        apply_text_udf(compute_partial_scores, _PARTIAL_SCORE_SCHEMA).alias("found"),
    ).select("doc_id", "found.*")
    totals = add_rare_keys(
        partial_scores, model.counts, {"n_known": "1", "gain": "log10(2 * count + 1)"}
    )
    unseen_log_prob = math.log10(0.5 / (model.tokens + 0.5 * (model.distinct + 1)))
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        *aliased_exprs(score=f"gain + n_tokens * {unseen_log_prob}D"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the per-text offsets. The end token is the empty string."""
    words = split_words(texts, NON_SPACE)
    insert_indices = words.offsets[1:]
    text_ends = words.text_offsets[1:] - 1
    with_end_tokens = words._replace(
        starts=np.insert(words.starts, insert_indices, text_ends),
        ends=np.insert(words.ends, insert_indices, text_ends),
    )
    return with_end_tokens.to_arrow(), words.offsets + np.arange(len(words.offsets))


def _count_tokens(texts: pa.Array) -> Counts:
    tokens, counts = pc.value_counts(_tokenize(texts)[0]).flatten()
    return tokens.cast(pa.binary()), counts.to_numpy()
