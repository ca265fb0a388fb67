"""Toxicity classification with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2009).

Each category has a logistic regression model. Its features are the discriminative words and word prefixes a text
contains, which of those it uses frequently, and the probabilities of the preceding categories. During training those
probabilities are out-of-fold: they come from models that never saw the document, so later models weight them by how
well they generalize to unseen text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gemtally.llm.arrays import (
    iter_batch_slices,
    distinct,
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    to_binary,
)
from gemtally.llm.frames import (
    MAX_SAMPLE_BYTES,
    sample_within_bytes,
    apply_text_udf,
    sample_labels,
    materialize,
)
from gemtally.llm.linear import SparseRows, fit_logistic, sigmoid
from gemtally.llm.text import ALPHANUMERIC, split_words
from gemtally.llm.themes import cluster_themes

FEATURE_HASH_BITS = 22
STEM_BYTES = (4, 6)
# A word or prefix is frequent in a text if it occurs at least twice, and at least once per this many words.
FREQUENT_TERM_INTERVAL = 200
# G-test critical value at p = 0.001: a feature independent of the label exceeds it once in a thousand times.
MIN_G_STATISTIC = 10.83
# Minimum ratio of a feature's rate in positives to its rate in negatives. Excludes common words of their language.
MIN_RATE_RATIO = 2.5

_FEATURE_HASH_MASK = 2**FEATURE_HASH_BITS - 1
_ENTRIES_PER_CHUNK = 2**20
_EXAMPLES_SCHEMA = pa.schema(
    {"draw": pa.int64(), "labels": pa.list_(pa.int32()), "cells": pa.binary()}
)
_WEIGHTS_TYPE = pa.list_(pa.float64())
_CATEGORY_MODELS_SCHEMA = pa.schema(
    dict(
        cells=pa.list_(pa.int64()),
        cell_weights=_WEIGHTS_TYPE,
        earlier_weights=_WEIGHTS_TYPE,
        bias=pa.float64(),
    )
)

# Keywords that assign a training category to documents labelled only as toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}


class CategoryModel(NamedTuple):
    """Logistic model for one category, over hashed features (``cells``) and the preceding categories' probabilities."""

    cells: np.ndarray
    cell_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, features: SparseRows, upstream_probs: np.ndarray) -> np.ndarray:
        """Return the category's probability for each row."""
        weights = np.zeros(2**FEATURE_HASH_BITS, np.float32)
        weights[self.cells] = self.cell_weights
        return sigmoid(
            features.dot(weights)
            + (upstream_probs * self.earlier_weights).sum(axis=1)
            + self.bias
        )


ClassifierChain = dict[str, CategoryModel]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    *,
    themes: int = 0,
    cues: Mapping[str, Sequence[str]] | None = None,
    folds: int = 5,
    max_labelled: int = 20_000,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ClassifierChain:
    """Fit one model for each of ``categories``, in order. These are 0/1 columns of ``labels``, keyed by ``doc_id``.

    Two options prepend subcategories to the chain, derived from the training documents that are positive for the last
    of ``categories``. ``themes`` clusters those documents, in any language, into that many groups by their
    discriminative words: ``theme_1`` is the largest, and documents with no such word are unassigned. ``cues`` maps
    category names to keywords, and assigns a document to a category if it contains one of them. Both options only
    generate labels; each model does its own feature selection.

    Training uses at most ``max_labelled`` documents and ``max_sample_bytes`` of features. Identical texts are
    deduplicated, keeping the maximum of each label. A null label excludes a document from that category's training,
    and labels with no matching document are ignored. A category with no positive examples gets an always-negative
    model, which gives later models no signal and never flags a document as toxic.
    """
    sample = docs.select("doc_id", "text").join(
        F.broadcast(sample_labels(labels, categories, max_labelled)), "doc_id"
    )
    overall_label = F.element_at("labels", -1)
    keyword_labels = [
        F.least(overall_label, _contains_any_word(words).cast("int"))
        for words in (cues or {}).values()
    ]
    examples = sample.select(
        F.xxhash64("text").alias("draw"),
        F.concat(F.array(*keyword_labels).cast("array<int>"), "labels").alias("labels"),
        apply_text_udf(_extract_packed_features, "binary").alias("cells"),
    )
    label_names = [*(cues or {}), *categories]
    max_labels = F.array(
        *(F.max(F.col("labels")[index]) for index in range(len(label_names)))
    ).alias("labels")
    deduplicated = materialize(
        examples.groupBy("draw").agg(max_labels, F.first("cells").alias("cells"))
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(_EXAMPLES_SCHEMA) for batch in batches), _EXAMPLES_SCHEMA
        ).sort_by("draw")
        if not len(table):
            return
        pa.default_memory_pool().release_unused()
        targets = (
            table["labels"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), len(label_names))
        )
        features = _build_binary_matrix(*from_binary(table["cells"], "<u4"))
        models = fit_chain(features, targets, table["draw"].to_numpy() % folds, themes)
        # The Python worker is reused, and Arrow's memory pool would otherwise retain this memory.
        del table, features
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist(
            [model._asdict() for model in models], _CATEGORY_MODELS_SCHEMA
        )

    # Fit the bounded sample on an executor, which has more spare memory than the Spark driver.
    training_df = sample_within_bytes(
        deduplicated, "length(cells)", max_sample_bytes
    ).coalesce(1)
    model_rows = training_df.mapInArrow(
        fit_partition, from_arrow_schema(_CATEGORY_MODELS_SCHEMA)
    ).collect()
    models = [
        CategoryModel(np.array(feature_ids, np.int64), *map(np.array, weights), bias)
        for feature_ids, *weights, bias in model_rows
    ]
    chain_order = [
        *(f"theme_{number}" for number in range(1, themes + 1)),
        *label_names,
    ]
    return dict(
        zip(
            chain_order,
            models
            or [
                _make_always_negative_model(position)
                for position in range(len(chain_order))
            ],
        )
    )


def fit_chain(
    features: SparseRows, targets: np.ndarray, fold_ids: np.ndarray, themes: int = 0
) -> list[CategoryModel]:
    """Fit one model per column of ``targets``, each using the out-of-fold probabilities of the preceding models.

    The chain starts with one model for each of ``themes`` clusters of the last column's positive rows.
    """
    models = []
    upstream_probs = np.empty((len(targets), 0))
    if themes:
        models, upstream_probs = _fit_theme_models(
            features, targets[:, -1], fold_ids, themes
        )
    for column in targets.T:
        models.append(_fit_category_model(features, upstream_probs, column))
        if len(models) < themes + targets.shape[1]:
            upstream_probs = np.column_stack(
                [
                    upstream_probs,
                    predict_out_of_fold(features, upstream_probs, column, fold_ids),
                ]
            )
    return models


def predict_out_of_fold(
    features: SparseRows,
    upstream_probs: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Return each row's probability from a model whose features and weights were learned on the other folds."""
    return sum(
        _predict_held_out(features, upstream_probs, targets, fold_ids == fold)
        for fold in np.unique(fold_ids)
    )


def predict_toxicity(chain: ClassifierChain) -> Column:
    """Return a struct column with each category's probability, computed over the full ``text`` value.

    A null or empty text gets the same probabilities as any text with no discriminative words.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        feature_mask = np.zeros(2**FEATURE_HASH_BITS, bool)
        feature_mask[np.concatenate([model.cells for model in chain.values()])] = True
        features = _extract_hashed_features(texts, feature_mask)
        probabilities = np.empty((len(texts), 0))
        for model in chain.values():
            probabilities = np.column_stack(
                [probabilities, model.predict(features, probabilities)]
            )
        return pa.StructArray.from_arrays(list(probabilities.T), list(chain))

    return apply_text_udf(
        predict_batch, f"struct<{', '.join(f'`{name}`: double' for name in chain)}>"
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``is_toxic`` and a ``NAME_probability`` column per category for each row.

    A document is toxic if the probability of the chain's last category is at least ``threshold``. Rows are scored
    independently without a shuffle, so duplicate rows and null ids are preserved, and empty input gives empty output.
    The probability is null for a category with no positive training examples. Other columns of ``docs`` are ignored.
    """
    scored = docs.select("doc_id", predict_toxicity(chain).alias("found"))
    is_trained = {
        name: F.lit(bool(np.isfinite(model.bias))) for name, model in chain.items()
    }
    probability_cols = [
        F.when(is_trained[name], F.col("found")[name]).alias(f"{name}_probability")
        for name in chain
    ]
    return scored.select(
        "doc_id",
        (F.col("found")[list(chain)[-1]] >= threshold).alias("is_toxic"),
        *probability_cols,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score_toxicity`` flags as toxic, keeping all columns."""
    return docs.where(predict_toxicity(chain)[list(chain)[-1]] < threshold)


def _predict_held_out(
    features: SparseRows,
    upstream_probs: np.ndarray,
    targets: np.ndarray,
    held_out: np.ndarray,
) -> np.ndarray:
    """Predict the ``held_out`` rows with a model fitted on the remaining rows, whose probabilities are left at 0."""
    model = _fit_category_model(
        features, upstream_probs, np.where(held_out, -1, targets)
    )
    probabilities = np.zeros(len(targets))
    probabilities[held_out] = model.predict(
        _filter_features(features, model.cells).take(held_out), upstream_probs[held_out]
    )
    return probabilities


def _fit_theme_models(
    features: SparseRows,
    overall_labels: np.ndarray,
    fold_ids: np.ndarray,
    num_themes: int,
) -> tuple[list[CategoryModel], np.ndarray]:
    """Cluster the positive rows into themes, and return one model per theme and their out-of-fold probabilities.

    Theme models use only features that are predictive of ``overall_labels``; otherwise they would learn the common
    words of a language or topic. This feature selection is repeated for each fold without that fold's rows.
    """

    def select_features(targets: np.ndarray) -> SparseRows:
        return _filter_features(
            features,
            (
                _select_features_by_g_test(features, targets)[0]
                if (targets == 1).any()
                else np.empty(0, np.int64)
            ),
        )

    selected = select_features(overall_labels)
    fold_masks = [fold_ids == fold for fold in np.unique(fold_ids)]
    selected_by_fold = [
        select_features(np.where(held_out, -1, overall_labels))
        for held_out in fold_masks
    ]
    positive_rows = selected.take(overall_labels == 1)
    theme_ids = np.full(len(overall_labels), -1)
    feature_ids, reindexed_columns = np.unique(
        positive_rows.columns, return_inverse=True
    )
    theme_ids[overall_labels == 1] = cluster_themes(
        positive_rows._replace(columns=reindexed_columns), len(feature_ids), num_themes
    )

    models, upstream_probs = [], np.empty((len(overall_labels), 0))
    for theme in range(num_themes):
        targets = np.minimum(overall_labels, theme_ids == theme)
        models.append(_fit_category_model(selected, upstream_probs, targets))
        oof_probs = sum(
            _predict_held_out(rows, upstream_probs, targets, held_out)
            for rows, held_out in zip(selected_by_fold, fold_masks)
        )
        upstream_probs = np.column_stack([upstream_probs, oof_probs])
    return models, upstream_probs


def _contains_any_word(words: Sequence[str]) -> Column:
    return F.coalesce(
        F.lower("text").rlike(rf"\b(?:{'|'.join(map(re.escape, words))})\b"),
        F.lit(False),
    )


def _build_binary_matrix(feature_ids: np.ndarray, offsets: np.ndarray) -> SparseRows:
    return SparseRows(
        offsets, feature_ids, np.broadcast_to(np.float32(1), len(feature_ids))
    )


def _extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseRows:
    """Hash each text's words and prefixes into binary features. Frequent terms also set the bitwise-complement index.

    Any long text contains some discriminative prefix by chance; the complement feature distinguishes texts that use it
    repeatedly. If ``feature_mask`` is given, a feature is kept only if it or its complement is in the mask.
    """
    words = split_words(texts, ALPHANUMERIC)
    row_indices = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    is_required = (
        np.ones(2**FEATURE_HASH_BITS, bool)
        if feature_mask is None
        else feature_mask | feature_mask[::-1]
    )

    def encode_entries(hashes: np.ndarray, min_bytes: int) -> np.ndarray:
        feature_ids = (hashes >> (64 - FEATURE_HASH_BITS)).view(np.int64)
        keep_mask = is_required[feature_ids] & (lengths >= min_bytes)
        return row_indices[keep_mask] << FEATURE_HASH_BITS | feature_ids[keep_mask]

    occurrences = np.concatenate(
        [
            encode_entries(words.hashes(), 1),
            *(encode_entries(words.beginnings(n), n) for n in STEM_BYTES),
        ]
    )
    occurrences.sort()
    run_starts = np.flatnonzero(run_start_mask(occurrences))
    unique_entries = occurrences[run_starts]
    counts = np.diff(run_starts, append=len(occurrences))
    is_frequent = (counts > 1) & (
        counts * FREQUENT_TERM_INTERVAL
        >= np.diff(words.offsets)[unique_entries >> FEATURE_HASH_BITS]
    )
    entries = distinct(
        np.concatenate(
            [unique_entries, unique_entries[is_frequent] ^ _FEATURE_HASH_MASK]
        )
    )
    offsets = lengths_to_offsets(
        np.bincount(entries >> FEATURE_HASH_BITS, minlength=len(texts))
    )
    return _build_binary_matrix((entries & _FEATURE_HASH_MASK).astype("<u4"), offsets)


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features = _extract_hashed_features(texts)
    return to_binary(features.columns, features.offsets)


def _fit_category_model(
    features: SparseRows, upstream_probs: np.ndarray, targets: np.ndarray
) -> CategoryModel:
    """Fit the model for one category, ignoring rows whose target is -1."""
    if not (targets == 1).any():
        return _make_always_negative_model(upstream_probs.shape[1])
    feature_ids, g_statistics = _select_features_by_g_test(features, targets)
    # Scale the features so that those with a lower G statistic are regularized more strongly.
    scale = np.log(g_statistics / MIN_G_STATISTIC)
    selected = _filter_features(features, feature_ids)
    columns = np.searchsorted(feature_ids, selected.columns)
    rows = SparseRows(selected.offsets, columns, scale[columns])
    rows = rows.beside(SparseRows.of(upstream_probs), len(feature_ids))
    is_labelled = targets >= 0
    weights, bias = fit_logistic(
        rows.take(is_labelled),
        targets[is_labelled],
        len(feature_ids) + upstream_probs.shape[1],
        penalty=1.0,
    )
    return CategoryModel(
        feature_ids,
        weights[: len(feature_ids)] * scale,
        weights[len(feature_ids) :],
        bias,
    )


def _make_always_negative_model(num_upstream_models: int) -> CategoryModel:
    return CategoryModel(
        np.empty(0, np.int64), np.empty(0), np.zeros(num_upstream_models), -np.inf
    )


def _iter_row_chunks(features: SparseRows) -> Iterator[tuple[slice, slice]]:
    """Yield a (row slice, entry slice) pair per chunk, so that no step needs to copy the whole sample."""
    for rows in iter_batch_slices(np.diff(features.offsets), _ENTRIES_PER_CHUNK):
        yield rows, slice(features.offsets[rows.start], features.offsets[rows.stop])


def _filter_features(features: SparseRows, feature_ids: np.ndarray) -> SparseRows:
    """Keep only ``feature_ids`` in each row. ``features`` must have at least one row."""
    feature_mask = np.zeros(2**FEATURE_HASH_BITS, bool)
    feature_mask[feature_ids] = True
    entry_indices = np.concatenate(
        [
            chunk.start + np.flatnonzero(feature_mask[features.columns[chunk]])
            for _, chunk in _iter_row_chunks(features)
        ]
    )
    return _build_binary_matrix(
        features.columns[entry_indices],
        np.searchsorted(entry_indices, features.offsets),
    )


def _select_features_by_g_test(
    features: SparseRows, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids of the features significantly more common in positive rows, and their G statistics."""
    lengths = np.diff(features.offsets)
    negative_counts, positive_counts = counts = np.zeros(
        (2, 2**FEATURE_HASH_BITS), np.int32
    )
    for rows, entries in _iter_row_chunks(features):
        for label, label_counts in enumerate(counts):
            np.add.at(
                label_counts,
                features.columns[entries][
                    np.repeat(targets[rows] == label, lengths[rows])
                ],
                np.int32(1),
            )
    feature_ids = np.flatnonzero(positive_counts > 1)
    doc_counts = np.stack([positive_counts[feature_ids], negative_counts[feature_ids]])
    class_sizes = np.bincount(targets + 1)[:0:-1, None]
    observed = np.stack([doc_counts, class_sizes - doc_counts])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    g_statistics = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    rates = doc_counts / np.maximum(class_sizes, 1)
    selected = np.flatnonzero(
        (rates[0] >= MIN_RATE_RATIO * rates[1]) & (g_statistics > MIN_G_STATISTIC)
    )
    return feature_ids[selected], g_statistics[selected]
