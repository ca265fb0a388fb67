"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic model uses content features: words, suffixes and word repetition. The other uses only metadata and layout
features: source, language, size, and line and word lengths. In each round, both models score every unlabelled
document, and each model's most confident predictions become pseudo-labelled training examples for the other.
Held-out labels are used to calibrate the two views and fit the weights that combine them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gemtally.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    to_binary,
)
from gemtally.llm.frames import (
    MAX_SAMPLE_BYTES,
    collect_sample,
    sample_labels,
    materialize,
)
from gemtally.llm.linear import SparseRows, fit_logistic
from gemtally.llm.text import NON_SPACE, WordSpans, mix64, split_words, iter_text_slices

VIEWS = ("content", "metadata")
FEATURE_HASH_BITS = 16
_SPARSE_ENTRY_DTYPE = np.dtype([("cell", "<u2"), ("value", "<f2")])
_PENALTY_BY_VIEW = {"content": 0.01, "metadata": 1.0}
_PRESELECTION_GROUPS = 64
_FEATURE_BYTES = "length(content) + length(metadata)"


class ViewModel(NamedTuple):
    """A linear model that predicts the calibrated log odds of good quality."""

    weights: np.ndarray
    bias: float

    def log_odds(self, packed_features: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the log odds for each row of this view's packed features."""
        return _unpack_features(packed_features).dot(self.weights) + self.bias


class QualityModel(NamedTuple):
    """The per-view models, the weights and bias that combine their log odds, and the pseudo-label count per view."""

    views: dict[str, ViewModel]
    view_weights: np.ndarray
    bias: float
    pseudo_labels: dict[str, int]


def build_page_views(
    docs: DataFrame, metadata: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Compute and materialize both feature views for each row of ``docs``, so the full texts are read only once.

    ``metadata`` lists the columns that describe a page; null is treated as its own category. Null text is treated as
    empty. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    metadata_hashes = F.array(
        *(F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata)
    ).cast("array<long>")
    text = F.col("text").cast("string")
    pages = docs.select(
        "doc_id",
        F.xxhash64(text, metadata_hashes).alias("draw"),
        text,
        metadata_hashes.alias("tags"),
    )
    id_type = pages.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, draw LONG, n_words LONG, content BINARY, metadata BINARY"
    )
    return materialize(pages.mapInArrow(_extract_view_features, schema))


def co_train(
    views: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    rounds: int = 3,
    per_round: int = 500,
    confidence: float = 0.95,
    max_labelled: int = 6_000,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on the output of ``build_page_views`` and ``labels`` (``doc_id`` and a 0/1 ``label`` column, 1 is good).

    The seed set is capped at ``max_labelled`` documents and ``max_sample_bytes`` of features, with a quarter held out
    for calibration. All other documents, including those with a null label, form the unlabelled pool. In each round,
    each view pseudo-labels up to ``per_round`` of them for the other view, stratified by class, provided its
    calibrated probability is at least ``confidence``; ties are broken by hash. Duplicate pages always count as one
    example. With no labels or an empty input table, the model scores every document 0.5.
    """
    seed_labels = F.broadcast(
        materialize(
            sample_labels(labels, [label], max_labelled).selectExpr(
                "doc_id", "labels[0] AS good"
            )
        )
    )
    examples = materialize(
        views.join(seed_labels, "doc_id")
        .select("draw", *VIEWS, "good")
        .dropDuplicates(["draw", "good"])
    )
    labelled = collect_sample(examples, _FEATURE_BYTES, max_sample_bytes).sort_by(
        [("good", "ascending")]
    )
    is_held_out = np.arange(len(labelled)) % 4 == 3
    held_out = labelled.filter(is_held_out)
    seed_training = labelled.filter(~is_held_out)
    positive_rate = (labelled["good"].to_numpy().sum() + 1) / (len(labelled) + 2)
    quotas = [
        max(1, round(per_round * class_prior))
        for class_prior in (1 - positive_rate, positive_rate)
    ]

    unlabelled = views.filter("n_words > 0").join(
        F.broadcast(examples.select("draw")), "draw", "left_anti"
    )
    training = dict.fromkeys(VIEWS, seed_training)
    models = {view: _fit_view(view, training[view], held_out) for view in VIEWS}
    for _ in range(rounds):
        pseudo_labels = materialize(
            _select_most_confident(unlabelled, models, confidence, quotas)
        )
        pseudo_labelled = unlabelled.join(F.broadcast(pseudo_labels), "draw").select(
            *seed_training.column_names, "teacher"
        )
        pseudo_sample = collect_sample(
            materialize(pseudo_labelled.dropDuplicates(["draw", "teacher"])),
            _FEATURE_BYTES,
            max_sample_bytes,
        )
        if len(pseudo_sample) == 0:
            break
        for view in VIEWS:
            new_examples = pseudo_sample.filter(
                pc.field("teacher") != view
            ).drop_columns("teacher")
            training[view] = pa.concat_tables([training[view], new_examples])
            models[view] = _fit_view(view, training[view], held_out)
        unlabelled = unlabelled.join(F.broadcast(pseudo_labels), "draw", "left_anti")

    held_out_log_odds = np.column_stack(
        [models[view].log_odds(held_out[view]) for view in VIEWS]
    )
    pseudo_label_counts = {
        view: len(training[view]) - len(seed_training) for view in VIEWS
    }
    return QualityModel(
        models, *_fit_platt_scaling(held_out_log_odds, held_out), pseudo_label_counts
    )


def score_quality(
    views: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each ``build_page_views`` row, returning ``doc_id``, ``quality_score``, ``keep`` and per-view scores.

    Scores are probabilities of good quality, and ``quality_score`` combines both views. A document is kept if it has
    words and scores at least ``threshold``. Texts are never truncated. Empty input returns no rows.
    """
    log_odds = views.select(
        "doc_id",
        "n_words",
        *(_predict_log_odds(model.views[view], view) for view in VIEWS),
    )
    combined = (
        sum(
            F.col(view) * float(weight)
            for view, weight in zip(VIEWS, model.view_weights)
        )
        + model.bias
    )
    return log_odds.select(
        "doc_id",
        _probability(combined).alias("quality_score"),
        ((_probability(combined) >= threshold) & (F.col("n_words") > 0)).alias("keep"),
        *(_probability(F.col(view)).alias(f"{view}_score") for view in VIEWS),
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _predict_log_odds(model: ViewModel, view: str) -> Column:
    def predict_batch(packed_features: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(model.log_odds(packed_features[row_slice]))
                for row_slice in iter_text_slices(packed_features)
            ]
        )

    return F.arrow_udf(predict_batch, "double").asNondeterministic()(view).alias(view)


def _select_most_confident(
    unlabelled: DataFrame,
    models: dict[str, ViewModel],
    confidence: float,
    quotas: Sequence[int],
) -> DataFrame:
    """Select the most confident predictions per view (``teacher``) and class, up to ``quotas[good]`` each."""
    scored = unlabelled.select(
        "draw", *(_predict_log_odds(models[view], view) for view in VIEWS)
    )
    predictions = scored.unpivot("draw", list(VIEWS), "teacher", "log_odds")
    confident = predictions.filter(
        _probability(F.abs("log_odds")) >= confidence
    ).distinct()

    def select_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy("teacher", "good", *partition_cols).orderBy(
            F.abs("log_odds").desc(), "draw"
        )
        # The constant limit lets Spark apply the top-k filter in each task before the shuffle.
        within_quota = f"place <= {max(quotas)} AND place <= if(good = 1, {quotas[1]}, {quotas[0]})"
        return df.withColumn("place", F.row_number().over(window)).filter(within_quota)

    # Two-stage top-k: preselect within buckets so the final stage's input is bounded regardless of the task count.
    candidates = confident.selectExpr(
        "*",
        "int(log_odds > 0) AS good",
        f"spark_partition_id() % {_PRESELECTION_GROUPS} AS heat",
    )
    return select_top_k(select_top_k(candidates, "heat").repartition(1)).select(
        "draw", "teacher", "good"
    )


def _fit_view(view: str, training: pa.Table, held_out: pa.Table) -> ViewModel:
    uncalibrated = ViewModel(
        *fit_logistic(
            _unpack_features(training[view]),
            training["good"].to_numpy(),
            2**FEATURE_HASH_BITS,
            _PENALTY_BY_VIEW[view],
        )
    )
    (slope,), intercept = _fit_platt_scaling(
        uncalibrated.log_odds(held_out[view])[:, None], held_out
    )
    return ViewModel(
        (uncalibrated.weights * slope).astype(np.float32),
        float(uncalibrated.bias * slope + intercept),
    )


def _fit_platt_scaling(
    log_odds: np.ndarray, held_out: pa.Table
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling, smoothing the 0/1 targets to avoid overconfidence when there are few labels."""
    is_positive = held_out["good"].to_numpy() == 1
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    return fit_logistic(
        SparseRows.of(log_odds), targets, log_odds.shape[1], penalty=0.1
    )


def _extract_view_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            pages = batch[row_slice]
            words = split_words(pages["text"], NON_SPACE, fold_case=False)
            columns = [
                pages["doc_id"],
                pages["draw"],
                np.diff(words.offsets),
                _extract_content_features(words),
                _metadata(pages, words),
            ]
            yield pa.record_batch(columns, ["doc_id", "draw", "n_words", *VIEWS])


def _extract_content_features(words: WordSpans) -> pa.Array:
    """Compute the square root of the relative frequency of each word, each suffix, and consecutive word repeats."""
    hashes = words.hashes()
    page_indices = offsets_to_row_indices(words.offsets)
    repeat_page_indices = page_indices[
        ~(run_start_mask(hashes) | run_start_mask(page_indices))
    ]
    feature_hashes = np.concatenate(
        [hashes, words.endings(2), np.zeros(len(repeat_page_indices), np.uint64)]
    )
    return _pack_features(
        np.concatenate([page_indices, page_indices, repeat_page_indices]),
        feature_hashes,
        np.diff(words.offsets),
    )


def _metadata(pages: pa.RecordBatch, words: WordSpans) -> pa.Array:
    """Build indicator features for each metadata value and for the coarse and fine bins of each layout metric."""
    text_size = np.diff(words.text_offsets)
    word_count = np.diff(words.offsets) + 1
    line_count = pc.count_substring(pages["text"], "\n").fill_null(0).to_numpy() + 1
    log_metrics = np.log2(
        [text_size, line_count, word_count / line_count, (text_size / word_count) ** 4]
    )
    bins = np.floor(np.concatenate([log_metrics, 3 * log_metrics])).astype(np.int64)
    layout_keys = (bins + (np.arange(1, len(bins) + 1)[:, None] << 32)).T
    metadata_hashes = pages["tags"].flatten().to_numpy().reshape(len(pages), -1)
    feature_hashes = mix64(np.hstack([metadata_hashes, layout_keys]).astype(np.uint64))
    return _pack_features(
        np.repeat(np.arange(len(pages)), feature_hashes.shape[1]),
        feature_hashes.ravel(),
        np.ones(len(pages)),
    )


def _pack_features(
    page_indices: np.ndarray, feature_hashes: np.ndarray, totals: np.ndarray
) -> pa.Array:
    keys, counts = np.unique(
        page_indices << FEATURE_HASH_BITS
        | (feature_hashes >> (64 - FEATURE_HASH_BITS)).astype(np.int64),
        return_counts=True,
    )
    entries = np.empty(len(keys), _SPARSE_ENTRY_DTYPE)
    entries["cell"], entries["value"] = keys & (2**FEATURE_HASH_BITS - 1), np.sqrt(
        counts / totals[keys >> FEATURE_HASH_BITS]
    )
    return to_binary(
        entries.view("<u4"),
        lengths_to_offsets(
            np.bincount(keys >> FEATURE_HASH_BITS, minlength=len(totals))
        ),
    )


def _unpack_features(packed_features: pa.Array | pa.ChunkedArray) -> SparseRows:
    entries, offsets = from_binary(packed_features, _SPARSE_ENTRY_DTYPE)
    return SparseRows(
        offsets, entries["cell"].astype(np.intp), entries["value"].astype(np.float32)
    )
